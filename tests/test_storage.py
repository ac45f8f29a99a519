"""Tests for atomic multi-table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from feedlake.errors import (
    ConcurrentPublishError,
    ConfigurationError,
    MissingInputError,
)
from feedlake.schemas import INGEST_STATE
from feedlake.sources.key_ranges import build_key_range_predicate
from feedlake.sources.scratch import get_checkpoint_root, materialized
from feedlake.sources.table_set import TableSet
from tests.feed import add_parquet_file, list_data_files
from tests.support import get_query_plan, table, collect_tuples


def pairs(spark, *rows):
    return table(spark, "value string, key long", rows)


def test_writes_are_invisible_to_readers_until_published(spark, lake):
    writer = TableSet(spark, lake.gold)
    writer.write("first", pairs(spark, ("a", 1)))
    writer.write("second", pairs(spark))
    assert "first" in writer and "first" not in TableSet(spark, lake.gold)

    writer.publish()
    reader = TableSet(spark, lake.gold)
    assert (
        collect_tuples(reader.read("first")),
        collect_tuples(reader.read("second")),
    ) == ([("a", 1)], [])


def test_publish_preserves_reader_snapshots_and_unchanged_tables(spark, lake):
    writer = TableSet(spark, lake.gold)
    writer.write("changing", pairs(spark, ("old", 1)))
    writer.write("steady", pairs(spark, ("same", 1)))
    writer.publish()
    early_reader = TableSet(spark, lake.gold)
    writer.write("changing", pairs(spark, ("new", 1)))
    assert early_reader.unused_folders() == []
    writer.publish()

    late_reader = TableSet(spark, lake.gold)
    assert collect_tuples(early_reader.read("changing")) == [("old", 1)]
    assert collect_tuples(late_reader.read("changing")) == [("new", 1)]
    assert collect_tuples(late_reader.read("steady")) == [("same", 1)]
    assert ["/changing/v1-" in folder for folder in late_reader.unused_folders()] == [
        True
    ]


def test_rejects_concurrent_publish(spark, lake):
    first_writer = TableSet(spark, lake.gold)
    second_writer = TableSet(spark, lake.gold)
    second_writer.write("rows", pairs(spark, ("lost", 1)))
    first_writer.publish()
    with pytest.raises(ConcurrentPublishError):
        second_writer.publish()
    assert "rows" not in TableSet(spark, lake.gold)


def test_reading_missing_table_raises_unless_schema_is_given(spark, lake):
    tables = TableSet(spark, lake.state)
    with pytest.raises(MissingInputError, match="ingest_state"):
        tables.read("ingest_state")
    empty_df = tables.read("ingest_state", INGEST_STATE)
    assert empty_df.schema == INGEST_STATE and empty_df.isEmpty()


def test_patches_upsert_by_key_and_compact_above_max_patches(spark, lake):
    tables = TableSet(spark, lake.gold)
    tables.max_patches = 2

    def apply_patch(*rows):
        tables.patch("rows", pairs(spark, *rows), ["key"])
        current_df = tables.read("rows")
        return collect_tuples(current_df), len(
            {Path(path).parent for path in current_df.inputFiles()}
        )

    assert apply_patch(("a", 1), ("b", 2)) == ([("a", 1), ("b", 2)], 1)
    assert apply_patch(("c", 2), ("d", 3)) == ([("a", 1), ("c", 2), ("d", 3)], 2)
    assert apply_patch((None, 2)) == ([(None, 2), ("a", 1), ("d", 3)], 3)
    assert apply_patch(("e", 4)) == ([(None, 2), ("a", 1), ("d", 3), ("e", 4)], 1)


def test_compacts_small_patches_without_rewriting_base(spark, lake):
    tables = TableSet(spark, lake.gold)
    base_df = tables.write(
        "rows", spark.range(50_000).selectExpr("md5(string(id)) value", "id key")
    )
    for key in range(20):
        tables.patch("rows", pairs(spark, ("patched", key)), ["key"])
        if key == 14:
            start_revision = tables.revision("rows")
    current_df = tables.read("rows")
    assert set(base_df.inputFiles()) < set(current_df.inputFiles())
    assert len({Path(path).parent for path in current_df.inputFiles()}) == 5
    assert (current_df.count(), current_df.filter("value = 'patched'").count()) == (
        50_000,
        20,
    )
    assert set(
        collect_tuples(tables.changes_since("rows", start_revision), "key")
    ) >= set(zip(range(15, 20)))


def test_key_range_predicate_is_pushed_down(spark, lake):
    tables = TableSet(spark, lake.gold)
    tables.write("rows", pairs(spark, ("a", 3), ("b", 5_000), ("c", 2**40)))
    matched_df = tables.read(
        "rows", matching=pairs(spark, (None, 3), (None, 2**40)).select("key")
    )
    assert "And(GreaterThanOrEqual(key,0),LessThanOrEqual(key,255))" in get_query_plan(
        matched_df
    )
    assert collect_tuples(matched_df, "value") == [("a",), ("c",)]


@pytest.mark.parametrize("stride", [1, 10**3, 10**15])
def test_key_ranges_cover_dense_and_sparse_ids(spark, stride):
    ids = [-(2**63), 2**63 - 1, *(stride * n for n in range(-3_000, 3_000))]
    keys_df = table(spark, "key long", zip([None, *ids]))
    assert keys_df.filter(build_key_range_predicate(keys_df, "key")).count() == len(ids)
    assert keys_df.filter(build_key_range_predicate(keys_df.limit(0), "key")).isEmpty()


def test_changes_since_revision_are_available_until_table_is_rewritten(spark, lake):
    tables = TableSet(spark, lake.gold)
    tables.write("rows", pairs(spark, ("a", 1), ("b", 2)))
    start_revision = tables.revision("rows")
    assert collect_tuples(tables.changes_since("rows", start_revision)) == []
    for value in "cd":
        tables.patch("rows", pairs(spark, (value, 2)), ["key"])
    assert collect_tuples(tables.changes_since("rows", start_revision)) == [("d", 2)]
    keys_df = pairs(spark, (None, 2), (None, 2), (None, 3)).select("key")
    assert collect_tuples(tables.read("rows", matching=keys_df)) == [("d", 2)]

    tables.write("rows", tables.read("rows"))
    assert tables.changes_since("rows", start_revision) is None


def test_high_water_mark_tracks_patches_and_rewrites(spark, lake):
    tables = TableSet(spark, lake.gold)
    assert tables.high_water_mark("rows", "key") == 0
    for key, expected_mark in [(-3, 0), (9, 9), (4, 9)]:
        tables.patch("rows", pairs(spark, ("a", key)), ["key"])
        assert tables.high_water_mark("rows", "key") == expected_mark
        tables.publish()
        tables = TableSet(spark, lake.gold)
    tables.write("rows", pairs(spark, ("a", 12)))
    assert tables.high_water_mark("rows", "key") == 12


def test_rewrite_leaves_external_files_unchanged(spark, lake, tmp_path):
    external_path = str(tmp_path / "outside")
    add_parquet_file(external_path, INGEST_STATE, [("articles", 1, None)])
    files_before = list_data_files(external_path)
    tables = TableSet(spark, lake.state)
    tables.adopt("state", external_path, INGEST_STATE)
    tables.write("state", tables.read("state").replace("articles", "blogs"))
    tables.publish()
    assert collect_tuples(TableSet(spark, lake.state).read("state")) == [
        ("blogs", 1, None)
    ]
    assert list_data_files(external_path) == files_before


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark, pairs(spark, ("a", 1)), "rows") as df:
        assert collect_tuples(df) == [("a", 1)]
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert data_file.is_relative_to(
            get_checkpoint_root(spark).removeprefix("file:")
        )
        assert data_file.exists()
    assert not data_file.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
