"""Tests for version selection, enrichment, and full and incremental gold updates."""

from datetime import date

import pytest

from feedlake.errors import MissingInputError
from feedlake.operators.endpoints import union_endpoints, union_with_lists
from feedlake.operators.lines import build_silver_rows
from feedlake.operators.rollups import ROLLUPS
from feedlake.operators.versions import get_latest_versions
from feedlake.plans.gold import CONTENT_TABLE, GOLD_TABLES, refresh_gold, update_gold
from feedlake.queries.dataset import Dataset
from feedlake.sources.silver import write_silver
from feedlake.sources.table_set import TableSet
from tests.feed import GOLDEN_LINES, make_item, line, make_silver_df
from tests.support import assert_same_rows, collect_records, table, collect_tuples

ROCKET_KEYWORDS = ["rocket", "2025", "contract", "flies", "nasa", "new", "signs"]


def test_refresh_enriches_latest_version_of_each_item(spark, lake):
    write_silver(make_silver_df(spark, *GOLDEN_LINES), lake.silver)
    gold = refresh_gold(spark, lake.silver, lake.gold)

    columns = (
        "content_type",
        "id",
        "topic",
        "published_date",
        "keyword_list",
        "entities",
    )
    assert collect_tuples(gold.read(CONTENT_TABLE), *columns) == [
        ("articles", 1, "launch", date(2024, 1, 30), ROCKET_KEYWORDS, ["NASA"]),
        (
            "articles",
            2,
            "science",
            date(2024, 2, 1),
            ["grows", "revenue", "telesat"],
            ["Telesat"],
        ),
        ("blogs", 1, "policy", date(2024, 2, 29), ["plan", "flaw"], ["US"]),
        ("blogs", 2, "other", date(2024, 2, 1), None, []),
        ("reports", 1, "business", date(2024, 2, 1), ["caf", "tripod"], []),
        ("reports", 2, "science", None, ["update", "james", "webb"], ["James", "Webb"]),
    ]
    assert set(spark.read.parquet(lake.silver).columns) < set(
        gold.read(CONTENT_TABLE).columns
    )
    for name in ROLLUPS:
        assert sum(count for (count,) in collect_tuples(gold.read(name), "items")) == 6


def test_refresh_overwrites_gold_and_skips_missing_endpoints(spark, lake, tmp_path):
    write_silver(make_silver_df(spark, *GOLDEN_LINES), lake.silver)
    refresh_gold(spark, lake.silver, lake.gold)
    make_silver_df(spark, line(make_item(9))).drop("content_type").write.parquet(
        f"{tmp_path}/old/blogs"
    )
    gold = refresh_gold(spark, f"{tmp_path}/old/{{endpoint}}", lake.gold)
    assert collect_tuples(gold.read("sources_activity_monthly")) == [
        ("2024-02", "Orbit Daily", "blogs", 1)
    ]


def test_refresh_fails_without_silver_input(spark, lake):
    with pytest.raises(MissingInputError, match="no silver"):
        refresh_gold(spark, [lake.silver, f"{lake.silver}_{{endpoint}}"], lake.gold)


def test_incremental_updates_match_full_refresh(spark, lake, awkward_folder, tmp_path):
    dataset = Dataset(spark, awkward_folder)
    lines = dataset.table("bronze_lines")
    refresh_gold(spark, dataset.silver_location, lake.gold)
    for batch_filter in ("batch_id >= 2", "batch_id <= 2"):
        update_gold(
            build_silver_rows(lines.filter(batch_filter)), TableSet(spark, lake.gold)
        )

    write_silver(build_silver_rows(lines), lake.silver)
    rebuilt_gold = refresh_gold(
        spark, [dataset.silver_location, lake.silver], str(tmp_path / "afresh")
    )
    for name in GOLD_TABLES:
        assert_same_rows(
            collect_records(TableSet(spark, lake.gold).read(name)),
            collect_records(rebuilt_gold.read(name)),
        )


def test_late_arriving_stale_update_does_not_replace_latest_version(spark):
    late_ingestion = {"ingestion_date": date(2024, 4, 1)}
    silver = make_silver_df(
        spark,
        line(make_item(1, updated=2, title=None)),
        line(make_item(1, updated=1, title="older"), **late_ingestion),
        line(make_item(1, updated=None, title="undated"), **late_ingestion),
        line(make_item(2, title="z, landed first")),
        line(make_item(2, title="a, landed last"), **late_ingestion),
    )
    assert collect_tuples(get_latest_versions(silver, ["title"]), "id", "title") == [
        (1, None),
        (2, "a, landed last"),
    ]


def test_union_normalizes_list_columns_across_schemas(spark):
    def make_df(item_id, column_ddl, value):
        schema = f"id long, published_at string, updated_at string{column_ddl}"
        return table(spark, schema, [(item_id, None, None, value)])

    tables = [
        make_df(
            1,
            ", authors array<struct<name: string>>",
            [{"name": "Zoë"}, {"name": None}, None],
        ),
        make_df(2, ", authors array<string>", ["Bob", None]),
        make_df(3, ", authors string", '[{"name": "Ada"}, "{Bob}", {}]'),
        make_df(4, "", None),
    ]
    assert [
        authors
        for _, authors in collect_tuples(union_endpoints(tables), "id", "authors")
    ] == [
        '[{"name":"Zoë"},{},null]',
        '["Bob",null]',
        '[{"name": "Ada"}, "{Bob}", {}]',
        None,
    ]
    assert [
        authors
        for _, authors in collect_tuples(union_with_lists(tables), "id", "authors")
    ] == [
        ["Zoë", None, None],
        ["Bob", None],
        ["Ada", "{Bob}", None],
        None,
    ]
