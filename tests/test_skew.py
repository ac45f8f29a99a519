"""Tests for joins and windows on skewed data, where one hot key has a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake import skew
from feedlake.operators import ordered
from feedlake.operators.dimensions import merge_dimension
from tests.support import get_query_plan, table, collect_tuples

NUM_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Key 0 has a third of the rows, in a narrow position range; other keys have two rows each."""
    row_id = F.col("id")
    return spark.range(NUM_ROWS).select(
        F.when(row_id % 3 == 0, 0).otherwise(F.floor(row_id / 3) + 1).alias("key"),
        F.when(row_id % 3 == 0, row_id).otherwise(row_id * 10**9).alias("position"),
        F.when(row_id % 7 > 0, F.hash(row_id)).alias("value"),
    )


def test_hot_key_predicate_matches_only_large_groups(skewed):
    assert collect_tuples(
        skewed.filter(skew.build_hot_key_predicate(skewed, ["key"]))
        .select("key")
        .distinct()
    ) == [(0,)]
    assert skew.build_hot_key_predicate(skewed.filter("key > 0"), ["key"]) is None


def test_splits_hot_key_into_balanced_ordered_buckets(skewed):
    bucketed_df = ordered.with_range_buckets(
        skewed, skew.build_hot_key_predicate(skewed, ["key"]), "position", "block"
    )
    agg_exprs = F.count("*"), F.min("position"), F.max("position")
    bucket_stats = collect_tuples(
        bucketed_df.filter("key = 0").groupBy("block").agg(*agg_exprs)
    )
    assert max(
        size for _, size, _, _ in bucket_stats
    ) <= 2 * NUM_ROWS / 3 / skew.get_split_count(skewed)
    assert all(
        previous[3] < current[2]
        for previous, current in zip(bucket_stats, bucket_stats[1:])
    )


def test_bucketed_scans_match_single_window(skewed):
    def run_scans(hot_key_predicate):
        return ordered.with_window_scans(
            skewed,
            ["key"],
            ["position"],
            hot_key_predicate,
            count=ordered.rows_before(),
            peak=ordered.preceding_max(F.col("value")),
            before=ordered.previous_row("value"),
            after=ordered.next_row("value"),
        )

    assert collect_tuples(
        run_scans(skew.build_hot_key_predicate(skewed, ["key"]))
    ) == collect_tuples(run_scans(None))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_plain_join(spark, skewed, either_scale, how):
    lookup_df = spark.range(0, NUM_ROWS, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = skew.join_lookup(skewed, lookup_df, ["key"], ["position"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_above_broadcast_threshold_is_salted(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    for name, expect_salted in [("x" * 900, False), ("x" * 1_000, True)]:
        lookup_df = table(spark, "key long, name string", [(0, name)])
        plan = get_query_plan(
            skew.join_lookup(skewed, lookup_df, ["key"], ["position"]), "extended"
        )
        assert ("_salt" in plan, "strategy=broadcast" in plan) == (
            expect_salted,
            not expect_salted,
        )


def test_broadcast_size_includes_nested_values(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    schema = "held struct<parts: array<binary>>"
    assert skew.fits_broadcast(
        table(spark, schema, [({"parts": [b"x" * 400, None]},), (None,)])
    )
    assert not skew.fits_broadcast(
        table(spark, schema, [({"parts": [b"x" * 400] * 3},)])
    )


def test_detects_hot_keys_in_large_table_by_sampling(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    assert df.filter(skew.build_hot_key_predicate(df, ["key"])).count() == 100_000


def test_only_hot_output_partition_is_split_across_tasks(spark, skewed):
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, False)
    try:
        repartitioned_df = skew.by_folder(skewed, ["key"]).select(
            "key", F.spark_partition_id().alias("task")
        )
        tasks_per_key = Counter(key for key, _ in set(collect_tuples(repartitioned_df)))
    finally:
        spark.conf.unset(coalesce_conf_key)
    assert tasks_per_key.pop(0) >= 4 and set(tasks_per_key.values()) == {1}


def test_new_surrogate_keys_are_unique_nearly_dense_and_independent_of_partitioning(
    spark, skewed
):
    def assign_keys(df):
        existing_df = table(spark, "topic_name string, topic_key long", [("0", 7)])
        members_df = df.select(F.col("position").cast("string").alias("topic_name"))
        return collect_tuples(
            merge_dimension("dim_topic", existing_df, members_df, 100)
        )

    existing_key, *new_keys = [key for _, key in assign_keys(skewed)]
    assert existing_key == 7
    assert len(set(new_keys)) == NUM_ROWS - 1
    assert 100 < min(new_keys) and max(new_keys) < 1.3 * NUM_ROWS
    assert assign_keys(skewed.repartition(3)) == assign_keys(skewed)
