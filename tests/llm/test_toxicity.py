"""Tests for the toxicity grammar and model training. The abusive sentences are synthetic."""

import zlib

import pytest

from feedlake.llm.queries import toxicity_scores
from feedlake.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from feedlake.llm.toxicity_grammar import ENGLISH, INSULT, PLAIN, Grammar
from feedlake.llm.transducers import Arc, Transducer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    read_sample_rows,
)
from tests.support import collect_records, get_sample_dir, table, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "readings"),
    [
        ("You are an IDIOT", {("idiot", ("targeted",)): 1}),
        ("What an idiot you are", {("idiot", ("targeted",)): 1}),
        ("Take out the trash. You may go.", {("trash", ()): 1}),
        ("You’re not stupid", {("stupid", ("negated", "targeted")): 1}),
        ("Not one of the many books here is stupid", {("stupid", ()): 1}),
        (
            'The word "moron" is old, moron',
            {("moron", ("reported",)): 1, ("moron", ()): 1},
        ),
        ("I will kill you", {("kill", ("targeted", "threatened")): 1}),
        ("I will never hurt you", {("hurt", ("negated", "targeted", "threatened")): 1}),
        (
            "A note said we will shoot them",
            {("shoot", ("reported", "targeted", "threatened")): 1},
        ),
        ("This will kill the process", {}),
        ("scum " * 5_000, {("scum", ()): 5_000}),
    ],
    ids=lambda value: str(value)[:30],
)
def test_grammar_extracts_terms_with_context_tags(text, readings):
    assert Grammar(ENGLISH).readings(text) == readings


def test_score_depends_on_clause_context():
    model = ToxicityModel()
    assert all(
        model.judge(text)[0] > 0.8 for text in ("You are trash", "We will hurt her")
    )
    non_toxic_texts = (
        "Take out the trash",
        "You are not trash",
        "The paper said he is trash",
    )
    assert all(model.judge(text)[0] < 0.5 for text in non_toxic_texts)


def test_composition_chains_outputs_and_multiplies_weights():
    def make_rewriter(old: str, new: str) -> Transducer:
        return Transducer.explore(
            "abc", 0, lambda _, symbol: [Arc(new, 0, (old,))] * (symbol == old)
        )

    composed = make_rewriter("a", "b").compose(make_rewriter("b", "c"))
    assert composed.arcs == [{"a": [Arc("c", 0, ("a", "b"))], "b": [], "c": []}]


def test_holdout_precision_and_recall(spark):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = collect_records(toxicity_scores(spark, get_sample_dir("sf0.1")))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    outcomes = [
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in rows
        if row["held_out"]
    ]
    assert outcomes.count((1, 1)) >= 9 * outcomes.count((1, 0))
    assert outcomes.count((1, 1)) >= 19 * outcomes.count((0, 1))


def test_training_learns_new_insults_and_overrides_lexicon_priors(spark):
    texts = [
        f"{random_text(n, 30)} {'blarg' if n % 5 == 0 else 'trash' * (n % 2)}"
        for n in range(200)
    ]
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(200)])
    model = fit_toxicity(make_documents(spark, texts), labels_df)
    assert model.judge(random_text(999, 9_000) + " blarg") == (
        pytest.approx(1, abs=0.1),
        "blarg",
    )
    assert model.judge("this is not blarg")[0] < 0.5
    assert model.judge("trash, trash and trash")[0] < 0.1


def test_lexicon_lookup_prefers_exact_match_then_longest_stem():
    grammar = Grammar(ENGLISH | {"blar*": INSULT, "blarg*": INSULT, "blarney": PLAIN})
    assert grammar.readings("You BLARGS. Blare. Blarney. Unblarg.") == {
        ("blarg*", ("targeted",)): 1,
        ("blar*", ()): 1,
    }


def test_training_learns_stem_from_inflections_seen_once(spark):
    texts = [
        random_text(n, 30) + f" blarg{random_text(-n, 1)}" * (n % 10 == 0)
        for n in range(200)
    ]
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n % 10 == 0)) for n in range(200)])
    model = fit_toxicity(make_documents(spark, texts), labels_df)
    unseen_df = make_documents(
        spark, ["such blargzz", "not blargzz", "unblargzz", random_text(999, 500)]
    )
    scores = collect_tuples(with_toxicity(unseen_df, model), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [True, False, False, False]


def test_edge_case_rows(spark, odd_docs):
    labels = [(None, 1), (1, 0), (2, 0), (4, None), (5, 0), (5, 0), (7, 1), (7, 0)]
    model = fit_toxicity(odd_docs, table(spark, LABELS_SCHEMA, labels))
    rows = collect_tuples(with_toxicity(odd_docs, model), "score", "reading", "word")
    assert rows == [(pytest.approx(0.2, abs=0.05), None, "mine")] * len(EDGE_CASE_ROWS)


def test_training_on_empty_tables_preserves_priors(spark, no_docs):
    model = fit_toxicity(no_docs, table(spark, LABELS_SCHEMA, []))
    assert model.judge("you idiot") == ToxicityModel().judge("you idiot")
    assert with_toxicity(no_docs, model).isEmpty()
