"""Test MinHash near-duplicate detection against an exact all-pairs comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from feedlake.errors import ConfigurationError
from feedlake.llm.minhash import MinHash, drop_near_duplicates, cluster_near_duplicates
from feedlake.llm.queries import text_duplicates
from tests.llm.brute_force import find_components
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    random_text,
    read_sample_rows,
)
from tests.support import get_sample_dir, collect_tuples


def expected_clusters(texts: dict[int, str]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 7 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]))
    )
    roots = find_components(list(shingles), edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingles
    )


def test_sample_matches_brute_force(spark):
    expected = expected_clusters(
        {row["doc_id"]: row["text"] for row in read_sample_rows()}
    )
    assert collect_tuples(text_duplicates(spark, get_sample_dir("sf0.01"))) == expected


def test_dense_clusters_transitive_chains_and_shared_passages(
    spark, tiny_blocks, either_scale
):
    original = random_text(1, 120)
    passage = random_text(2, 80)
    chain = [random_text(3, 120)]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        replace_random_words(original, seed, 1 + seed % 5) for seed in range(120)
    ] + chain
    texts += [f"{passage} {random_text(100 + n, 5 + n)}" for n in range(40)] + [
        chain[7]
    ] * 60
    random.Random(0).shuffle(texts)
    actual = collect_tuples(cluster_near_duplicates(make_documents(spark, texts)))
    assert actual == expected_clusters(dict(enumerate(texts)))


def test_threshold_is_inclusive_and_short_texts_are_one_shingle(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += ["É B", "É\tb", "é b"]
    assert collect_tuples(cluster_near_duplicates(make_documents(spark, texts))) == [
        (0, 3, 0, True),
        (1, 4, 0, False),
        (2, 2, 2, True),
        (3, 3, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("shared", "own"), [(0, 100), (100, 50), (6, 1)])
def test_jaccard_estimate_is_corrected_for_collisions(bits, shared, own):
    minhash = MinHash(bits=bits)

    def make_signature(seed: int, variant: int) -> np.ndarray:
        text = f"{random_text(seed, shared + 4)} {random_text(seed + variant * 10_000, own)}"
        return np.frombuffer(minhash.sketch(text)[1], np.uint64)

    estimates = [
        minhash.estimate(make_signature(seed, 1), make_signature(seed, 2))
        for seed in range(200)
    ]
    assert np.mean(estimates) == pytest.approx(shared / (shared + 2 * own), abs=0.015)
    assert np.std(estimates) < 0.075


def test_edge_case_rows(odd_docs):
    assert collect_tuples(cluster_near_duplicates(odd_docs)) == [
        (None, 0, None, True),
        (None, 36, None, True),
        (-(2**62), 59_996, -(2**62), True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 36, 4, True),
        (5, 36, 5, True),
        (5, 36, 5, True),
        (6, 36, 5, False),
        (7, 1, 7, True),
        (8, 1, 8, True),
        (2**62, 1, 2**62, True),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected_ids = [None, None, -(2**62), 1, 2, 3, 4, 5, 7, 8, 2**62]
    assert collect_tuples(deduped_df, "doc_id", "key", "component") == [
        (doc_id, "mine", "mine") for doc_id in expected_ids
    ]


def test_empty_table(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()


def test_rejects_invalid_configuration():
    with pytest.raises(ConfigurationError):
        MinHash(permutations=100)
