"""Tests for source mixing: expected targets, sampling rate balancing, and rounding."""

import random
import re
from collections import defaultdict
from itertools import cycle

import pytest

from feedlake.llm.mixing import (
    assign_round_robin_weights,
    explode_copies,
    with_sampling_plan,
)
from feedlake.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows
from tests.support import (
    get_query_plan,
    collect_records,
    get_sample_dir,
    table,
    collect_tuples,
)

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(spark, sizes: dict[str | None, list[int]]):
    rows = [
        (source, "w " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    return table(
        spark,
        SIZED_DOCUMENTS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )


def expected_redistributed_targets(sizes: dict[str, int]) -> dict[str, float]:
    weights, capped = dict(zip(sorted(sizes), cycle([3, 1, 2]))), {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            n: 2 * sizes[n] for n in weights if scale * weights[n] > 2 * sizes[n]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in weights.items()}
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def test_source_mix_meets_targets_on_sample_data(spark):
    docs_by_id = {row["doc_id"]: row for row in read_sample_rows()}
    rows_by_source = defaultdict(list)
    mixed_df = source_mix(spark, get_sample_dir("sf0.01"))
    assert not re.search(
        "Python|Arrow|hashpartitioning", get_query_plan(mixed_df, "simple")
    )
    for row in collect_records(mixed_df):
        assert row["size"] == len(docs_by_id[row["doc_id"]]["text"].encode().split())
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        rows_by_source[docs_by_id.pop(row["doc_id"])["source"]].append(row)
    assert not docs_by_id
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in expected_redistributed_targets(sizes).items():
        rows = rows_by_source[source]
        (reported,) = {(row["source_size"], row["target"]) for row in rows}
        assert reported == (sizes[source], pytest.approx(target))
        assert sum(row["size"] * row["rate"] for row in rows) == pytest.approx(target)
        assert sum(row["taken"] for row in rows) == pytest.approx(target, rel=0.01)


def test_sampling_rates_preserve_long_document_share(spark):
    docs_df = make_sized_documents(
        spark, {"a": [10] * 700 + [300] * 10, "b": [10] * 300 + [350] * 20}
    )
    rows = collect_records(
        with_sampling_plan(
            docs_df, table(spark, WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0)]), budget=1.0
        )
    )
    # A single rate per source would sample 8,000 words from long documents, below their 50% share.
    long_doc_words = sum(row["size"] * row["rate"] for row in rows if row["size"] > 10)
    assert long_doc_words == pytest.approx(10_000, rel=0.01)
    assert sum(
        r["size"] * r["rate"] for r in rows if r["source"] == "a"
    ) == pytest.approx(15_000)


def test_rounding_is_accurate_and_deterministic_for_skewed_source(spark, either_scale):
    rng = random.Random(0)
    hot_sizes = [rng.randrange(200) for _ in range(3_000)]
    docs_df = make_sized_documents(spark, {"hot": hot_sizes, None: [99] * 900})
    weights_df = table(spark, WEIGHTS_SCHEMA, [("hot", 1.0), (None, 1.0)])
    columns = "doc_id", "source", "size", "rate", "copies", "target"
    rows = collect_tuples(with_sampling_plan(docs_df, weights_df, budget=0.7), *columns)
    assert rows == collect_tuples(
        with_sampling_plan(docs_df.repartition(5), weights_df, budget=0.7), *columns
    )
    assert all(abs(copies - rate) < 1 for _, _, _, rate, copies, _ in rows)
    for source, tolerance in (("hot", 5), (None, 49.5)):
        sampled_words = sum(
            size * copies
            for _, row_source, size, _, copies, _ in rows
            if row_source == source
        )
        assert sampled_words == pytest.approx(rows[0][-1], abs=tolerance)


def test_size_proportional_weights_sample_each_document_once(spark):
    sizes = {"a": [7] * 30 + [900], "b": [70] * 11}
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [(name, sum(doc_sizes) / 3) for name, doc_sizes in sizes.items()],
    )
    mixed_df = with_sampling_plan(
        make_sized_documents(spark, sizes), weights_df, budget=1.0, max_copies=3
    )
    assert set(collect_tuples(mixed_df, "rate", "copies")) == {(1.0, 1)}


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", *(f"s{n:03}" for n in range(100)), "é", "￿", "😀", None]
    docs_df = make_sized_documents(spark, dict.fromkeys(reversed(names), [1, 1]))
    assert dict(collect_tuples(assign_round_robin_weights(docs_df, [3, 1, 2]))) == dict(
        zip(names, cycle([3, 1, 2]))
    )


def test_unweighted_source_is_not_sampled_and_copies_are_capped(spark):
    docs_df = make_sized_documents(spark, {"a": [5, 7], "b": [90], "c": [0]})
    mixed_df = with_sampling_plan(
        docs_df, table(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("a", None), ("c", 1.0)])
    )
    expected = [(0, 24, 2), (1, 24, 2), (2, 0, 0), (3, 0, 0)]
    assert collect_tuples(mixed_df, "doc_id", "target", "copies") == expected
    assert collect_tuples(explode_copies(mixed_df), "doc_id", "copy") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_edge_case_rows(odd_docs):
    rows = collect_records(
        with_sampling_plan(odd_docs, assign_round_robin_weights(odd_docs, [3, 1, 2]))
    )
    assert [(r["key"], r["own"], r["plan"]) for r in rows] == [("mine",) * 3] * len(
        EDGE_CASE_ROWS
    )
    assert {(row["source"], row["source_size"], row["target"]) for row in rows} == {
        ("", 3, 6),
        ("books", 60_043, 1.5 * 60_207 - 2 * 164),
        ("web", 121, 242),
        (None, 40, 80),
    }


def test_empty_table(no_docs):
    assert with_sampling_plan(
        no_docs, assign_round_robin_weights(no_docs, [1])
    ).isEmpty()
