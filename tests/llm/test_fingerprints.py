"""Test I-Match fingerprints against lexicons and term sets computed in plain Python."""

import re
from collections import Counter
from math import log

import numpy as np
from pyspark.sql import functions as F

from feedlake.llm.fingerprints import (
    MIN_TERMS,
    format_fingerprint,
    compute_fingerprints,
    build_idf_lexicon,
    fingerprint_similarity,
)
from feedlake.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    read_sample_rows,
)
from tests.support import get_query_plan, get_sample_dir, table, collect_tuples


def collect_fingerprints(docs_df, lexicon_df) -> list[tuple]:
    fingerprints_df = compute_fingerprints(docs_df, lexicon_df)
    return collect_tuples(
        fingerprints_df.withColumn(
            "fingerprint", format_fingerprint(F.col("fingerprint"))
        )
    )


def test_fingerprints_match_iff_lexicon_terms_match(spark, either_scale):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows()}
    doc_terms = {
        doc_id: set(re.findall(r"[^\W_]+", text.lower()))
        for doc_id, text in texts.items()
    }
    doc_freqs = Counter(term for terms in doc_terms.values() for term in terms)
    lexicon_terms = {
        term for term, count in doc_freqs.items() if 5 <= count <= len(texts) / 10
    }
    features = {
        doc_id: frozenset(terms & lexicon_terms) for doc_id, terms in doc_terms.items()
    }
    dedup_keys = {
        doc_id: (
            features[doc_id] if len(features[doc_id]) >= MIN_TERMS else texts[doc_id]
        )
        for doc_id in texts
    }

    docs_df = read_table(spark, get_sample_dir("sf0.01"))
    lexicon_df = build_idf_lexicon(docs_df, (log(10), log(len(texts) / 5)))
    assert lexicon_df.count() == len(lexicon_terms)
    assert not re.search(
        "Python|Arrow",
        get_query_plan(compute_fingerprints(docs_df, lexicon_df), "simple"),
    )
    fingerprints = dict(collect_fingerprints(docs_df, lexicon_df))
    distinct_pairs = {(dedup_keys[doc_id], fingerprints[doc_id]) for doc_id in texts}
    assert (
        len(distinct_pairs)
        == len(set(dedup_keys.values()))
        == len(set(fingerprints.values()))
        < len(texts)
    )


def test_ignores_word_order_case_and_terms_outside_idf_range(spark):
    texts = [
        "the red green blue one",
        "Blue, blue GREEN red: the other",
        "the pink grey teal",
    ]
    docs_df = make_documents(spark, [*texts, "the pink grey teal red"])
    fingerprints = [
        fp
        for _, fp in collect_fingerprints(
            docs_df, build_idf_lexicon(docs_df, (log(4 / 3), log(4 / 2)))
        )
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3


def test_similarity_decreases_with_edit_size(spark):
    texts = [
        row["text"]
        for row in read_sample_rows()
        if 150 <= len(row["text"].split()) <= 400
    ][:100]
    rows = [
        (
            i,
            t,
            replace_random_words(t, i, 3),
            replace_random_words(t, i, 60),
            texts[i - 1],
        )
        for i, t in enumerate(texts)
    ]
    columns = ["same", "light", "heavy", "other"]
    variants_df = table(
        spark, "doc_id long, " + ", ".join(f"{name} string" for name in columns), rows
    )
    lexicon_df = build_idf_lexicon(read_table(spark, get_sample_dir("sf0.01")))
    fingerprints_df = compute_fingerprints(
        variants_df, lexicon_df, dict(zip(columns, columns))
    )
    scores_df = fingerprints_df.select(
        *(
            fingerprint_similarity(F.col("same"), F.col(name)).alias(name)
            for name in columns
        )
    )
    same, light, heavy, other = np.mean(collect_tuples(scores_df), axis=0)
    assert same == 1 and light > 0.5 > heavy > 0.05 > other


def test_edge_case_rows(odd_docs):
    lexicon_df = build_idf_lexicon(odd_docs, (0, 9))
    fingerprints = collect_fingerprints(odd_docs, lexicon_df)
    assert [doc_id for doc_id, _ in fingerprints] == [
        doc_id for (doc_id,) in collect_tuples(odd_docs, "doc_id")
    ]
    assert len({fp for _, fp in fingerprints}) == len(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )
    passthrough_df = compute_fingerprints(
        odd_docs, lexicon_df, keep=["header", "result", "row"]
    )
    assert collect_tuples(passthrough_df, "header", "result", "row") == [
        ("mine",) * 3
    ] * len(EDGE_CASE_ROWS)


def test_empty_table(no_docs):
    assert compute_fingerprints(no_docs, build_idf_lexicon(no_docs)).isEmpty()
