"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedlake.llm.queries import load_default_vocabulary
from feedlake.sources.scratch import materialize
from tests.llm.brute_force import sha256
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_random_words, random_text
from tests.support import collect_records, table, collect_tuples


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [
        (n, random_text(n, 60), "aa", "books" if n % 2 else "web", 359)
        for n in range(40)
    ]
    rows += [
        (40, "12345 678", "aa", "books", 9),
        (41, random_text(1, 60), "aa", "books", 359),
        (42, replace_random_words(random_text(3, 60), 0, 1), "aa", "books", 364),
        # This is a fake password for testing.
        (43, random_text(43, 60) + " password=not-a-real-one", None, "books", 383),
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_records(corpus_pipeline.run(spark, str(tmp_path)))

    copy_counts = Counter(row["doc_id"] for row in result)
    assert {
        doc_id: n for doc_id, n in copy_counts.items() if doc_id % 2 or doc_id >= 40
    } == dict.fromkeys([*range(1, 40, 2), 43], 2)
    assert sum(copy_counts[doc_id] for doc_id in range(0, 40, 2)) == round(
        (1.5 * 2_461 - 2 * 1_261) / 60
    )
    redacted = random_text(43, 60) + " [REDACTED]"
    row = next(row for row in result if row["doc_id"] == 43)
    assert (row["lang"], row["n_chars"]) == ("aa", len(redacted))
    assert row["token_ids"] == load_default_vocabulary().encode(redacted).tolist()
    assert row["n_tokens"] == len(row["token_ids"])
    reference_tokenizer = Tokenizer.from_str(load_default_vocabulary().definition)
    assert row["decoded_sha256"] == sha256(
        reference_tokenizer.decode(row["token_ids"], False)
    )


@pytest.mark.parametrize("fixture", ["odd_docs", "no_docs"])
def test_stages_preserve_input_columns(spark, request, fixture):
    docs_df = input_df = request.getfixturevalue(fixture)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_df.dtypes
    encoded_rows = collect_records(corpus_pipeline.encode_tokens(spark, docs_df, ""))
    assert len(encoded_rows) == docs_df.count() and bool(encoded_rows) == (
        fixture == "odd_docs"
    )
    assert all(
        row["score"] == row["size"] == row["row"] == "mine" for row in encoded_rows
    )


def test_identify_language_drops_text_in_unknown_script(spark):
    rows = [(n, random_text(n, 60), "aa", "web", 359) for n in range(10)]
    rows += [
        (10, random_text(10, 60), None, "web", 359),
        (11, "Хорошая погода.", None, "web", 15),
    ]
    result_df = corpus_pipeline.identify_language(
        spark, table(spark, DOCUMENTS_SCHEMA, rows), ""
    )
    assert collect_tuples(result_df, "doc_id", "lang") == [(n, "aa") for n in range(11)]


def test_identify_language_drops_only_empty_texts_from_unlabelled_corpus(spark):
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, "words", None, "web", 5), (1, None, None, "web", 0)],
    )
    assert collect_tuples(
        corpus_pipeline.identify_language(spark, docs_df, ""), "doc_id"
    ) == [(0,)]
