"""End-to-end pipeline tests, starting from an empty lake."""

from datetime import date

import pytest

from feedlake.errors import MissingInputError
from feedlake.operators.tables import compare_digests, compute_row_digests
from feedlake.plans.chain import Lake, read_lake_tables, run_pipeline
from feedlake.plans.gold import CONTENT_TABLE, catch_up_gold
from feedlake.sources.table_set import TableSet
from feedlake.sources.warehouse import Warehouse
from tests.feed import DAY, add_feed_info, add_pages, list_data_files, make_item, page
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_records,
    table,
    collect_tuples,
)


def test_pipeline_stops_on_failure_and_resumes_from_failed_stage(spark, lake):
    add_pages(lake.pages, page(1, make_item(1)))
    with pytest.raises(MissingInputError, match="feed_info"):
        run_pipeline(spark, lake, "daily/1")
    assert list_data_files(lake.bronze) and not list_data_files(lake.silver)

    add_feed_info(lake.feed_info)
    assert list(run_pipeline(spark, lake, "daily/1", stop_after="silver")) == [
        "snapshot",
        "silver",
    ]
    assert list(run_pipeline(spark, lake, "daily/1")) == ["gold", "load"]
    assert not run_pipeline(spark, lake, "daily/1")
    assert collect_tuples(
        Warehouse(spark, lake.warehouse).table("fact_content"), "id_content"
    ) == [(1,)]


def test_incremental_runs_write_only_changes_and_match_full_refresh(
    spark, lake, tmp_path
):
    full_refresh_lake = Lake.under(
        str(tmp_path / "full"), pages=lake.pages, feed_info=lake.feed_info
    )
    add_feed_info(lake.feed_info)
    add_pages(lake.pages, page(1, make_item(1), make_item(2), make_item(3)))
    run_pipeline(spark, full_refresh_lake, "first")
    run_pipeline(spark, lake, "first", incremental=True)

    add_pages(
        lake.pages,
        page(2, make_item(1, updated=2, title="Moon"), run_date=date(2024, 3, 2)),
    )
    run_pipeline(spark, lake, "abandoned", stop_after="gold", incremental=True)
    add_pages(lake.pages, page(3, make_item(4, news_site="Sky Notes")))
    summary_df = run_pipeline(spark, lake, "second", incremental=True)["load"]
    assert ("fact_content", 3, 1, 1, 4) in collect_tuples(summary_df)
    noop_run = run_pipeline(spark, lake, "idle", incremental=True)
    assert noop_run["gold"] == [] and ("fact_content", 4, 0, 0, 4) in collect_tuples(
        noop_run["load"]
    )

    run_pipeline(spark, full_refresh_lake, "second")
    incremental_tables = read_lake_tables(spark, lake)
    rebuilt_tables = read_lake_tables(spark, full_refresh_lake)
    for name in rebuilt_tables.keys() - {"bronze"}:
        assert_same_rows(
            collect_records(incremental_tables[name]),
            collect_records(rebuilt_tables[name]),
        )


def test_undeclared_fields_propagate_to_gold_and_persist_across_runs(spark, lake):
    add_pages(lake.pages, page(1, make_item(1), make_item(2, reading_minutes=4)))
    run_options = {"stop_after": "gold", "skip": ["snapshot"]}
    run_pipeline(spark, lake, "first", **run_options)
    assert catch_up_gold(spark, lake.silver, lake.gold) == []

    add_pages(
        lake.pages,
        page(2, make_item(3, reading_minutes="long", Title={"a": [1.5]}, gone=None)),
    )
    second_run = run_pipeline(spark, lake, "second", incremental=True, **run_options)
    assert second_run["gold"] == [DAY]
    assert collect_tuples(
        TableSet(spark, lake.gold).read(CONTENT_TABLE), "id", "extra_fields"
    ) == [
        (1, None),
        (2, '{"reading_minutes":4}'),
        (3, '{"reading_minutes":"long","Title":{"a":[1.5]}}'),
    ]


def test_table_comparison_detects_swapped_nulls_and_removed_duplicates(spark):
    def make_digests(rows):
        return compute_row_digests({"rows": table(spark, "a string, b string", rows)})

    before = make_digests([("x", None), ("y", "y"), ("y", "y"), ("z", "z")])
    after = make_digests([(None, "x"), ("y", "y"), ("z", "z")])
    assert collect_tuples(compare_digests(before, after, ["rows", "empty"])) == [
        ("empty", 0, 0, 0, 0),
        ("rows", 4, 3, 2, 1),
    ]


def test_row_level_comparison_runs_only_for_changed_tables(spark):
    def make_digests(**tables):
        return compute_row_digests(
            {n: table(spark, "a string", zip(rows)) for n, rows in tables.items()}
        )

    before = make_digests(first="xxy", second="xxz")
    table_names = ["first", "second"]
    reordered_df = compare_digests(
        before, make_digests(first="yxx", second="xzx"), table_names
    )
    assert "digest#" not in get_query_plan(reordered_df)
    assert collect_tuples(reordered_df) == [
        ("first", 3, 3, 0, 0),
        ("second", 3, 3, 0, 0),
    ]
    changed_df = compare_digests(
        before, make_digests(first="yxx", second="yyz"), table_names
    )
    assert collect_tuples(changed_df) == [("first", 3, 3, 0, 0), ("second", 3, 3, 2, 2)]
