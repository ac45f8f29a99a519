"""Test language identification: code lengths against a reference coder, and held-out accuracy."""

import zlib
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from feedlake.llm import language
from feedlake.llm.language import fit_language_model, with_language
from feedlake.llm.queries import language_predictions, read_table
from tests.llm.corpus import random_text, read_sample_rows
from tests.support import (
    get_query_plan,
    collect_records,
    get_sample_dir,
    table,
    collect_tuples,
)

TRAINING = [("abracadabra", "aa"), ("cadabra bräd", "aa"), ("mississippi misses", "bb")]


def iter_ngram_contexts(text: str, order: int):
    padded = b"\xff" * order + text.lower().encode()
    for pos in range(order, len(padded)):
        yield [padded[pos - depth : pos] for depth in range(order, -1, -1)], padded[pos]


def reference_bits(corpus: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step for example in corpus for step in iter_ngram_contexts(example, order)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_ngram_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    model = fit_language_model(
        table(spark, "text string, lang string", TRAINING), order
    )
    texts = ["", "Abracadabra", "", "miss a bra", "zä日", "a", ""]
    corpora = [
        [text for text, label in TRAINING if label == lang] for lang in model.trees
    ]
    expected = [
        [reference_bits(corpus, text, order) for corpus in corpora] for text in texts
    ]
    assert model.code_lengths(texts) == pytest.approx(np.array(expected), abs=1e-5)
    monkeypatch.setattr(language, "_WINDOW_BYTES", 3)
    assert model.code_lengths(texts) == pytest.approx(np.array(expected), abs=1e-5)


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows()}
    rows = collect_records(language_predictions(spark, get_sample_dir("sf0.01")))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in rows
    )
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        >= 0.98
    )


def test_sampling_limits_model_size_and_keeps_rare_languages(spark):
    rows = [(random_text(seed, 50), "big") for seed in range(300)] + [
        (random_text(0, 900, "xyz"), "rare")
    ]
    model = fit_language_model(
        table(spark, "text string, lang string", rows), sample_bytes=2_000
    )
    assert len(model.trees["big"].levels[-1].grams) <= 1_300
    assert [lang for lang, _ in model.predict([random_text(999, 9), "zyxxy"])] == [
        "big",
        "rare",
    ]


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        table(spark, "text string, lang string", [("ab", "y"), ("ab", "x")])
    )
    assert model.predict(["ab"]) == [("x", 0.5)]


def test_unknown_language_scores_zero(spark):
    model = fit_language_model(read_table(spark, get_sample_dir("sf0.001")))
    texts = [
        "今天天气很好。" * 5,
        "Сегодня хорошая погода.",
        "مرحبا بالعالم",
        "xqzjkw vvbnq pzzxk",
    ]
    assert all(
        lang in model.trees and score == 0 for lang, score in model.predict(texts)
    )


def test_edge_case_rows(odd_docs):
    predictions_df = with_language(odd_docs, fit_language_model(odd_docs))
    assert "Exchange" not in get_query_plan(predictions_df)
    rows = collect_tuples(predictions_df, "lang_pred", "doc_id", "score", "result")
    assert [row[1:3] for row in rows if row[0] == "und"] == [
        (i, 0) for i in (None, 1, 2, 3, 7)
    ]
    assert [row[0] for row in rows] == ["en"] * 7 + ["ja"] + ["und"] * 5
    assert {row[3] for row in rows} == {"mine"}


def test_empty_table(no_docs, odd_docs):
    model = fit_language_model(no_docs)
    assert with_language(no_docs, model).isEmpty()
    assert set(
        collect_tuples(with_language(odd_docs, model), "lang_pred", "score")
    ) == {("und", 0)}
