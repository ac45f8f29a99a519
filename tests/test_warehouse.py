"""Tests for loading, auditing, maintaining and merging the star schema."""

from datetime import date

import pytest

from feedlake.errors import ConstraintError, MissingColumnError, MissingInputError
from feedlake.operators import dimensions, facts, reports
from feedlake.operators.rollups import compute_rollup
from feedlake.operators.warehouse_audits import count_constraint_violations
from feedlake.plans import warehouse as loads
from feedlake.plans.gold import refresh_gold
from feedlake.plans.merge import merge_star
from feedlake.plans.repair import repair_warehouse
from feedlake.rules import Rules
from feedlake.schemas import STAR
from feedlake.sources.silver import write_silver
from feedlake.sources.warehouse import Warehouse
from tests.feed import (
    DAY,
    GOLDEN_LINES,
    STORED_STAR,
    list_data_files,
    make_item,
    line,
    make_silver_df,
    make_star_tables,
)
from tests.support import get_query_plan, table, collect_tuples

CONTENT_SCHEMA = (
    "id long, content_type string, published_date date, news_site string, topic string, "
    "title string, summary string, keyword_list array<string>, entities array<string>"
)


def make_gold_tables(spark, *items):
    defaults = {"content_type": "articles", "published_date": DAY, "news_site": "Orbit"}
    content_df = table(
        spark, CONTENT_SCHEMA, [defaults | {"topic": "launch"} | item for item in items]
    )
    return content_df, compute_rollup(content_df, "trends_daily")


def read_published_star(spark, lake):
    return {
        name: collect_tuples(df)
        for name, df in Warehouse(spark, lake.warehouse).star().items()
    }


@pytest.fixture
def warehouse(spark, lake):
    seeded_warehouse = Warehouse(spark, lake.warehouse)
    for name, df in make_star_tables(spark).items():
        seeded_warehouse.write(name, df)
    seeded_warehouse.publish()
    return seeded_warehouse


def test_load_populates_star_schema_and_is_idempotent(spark, lake):
    write_silver(make_silver_df(spark, *GOLDEN_LINES), lake.silver)
    refresh_gold(spark, lake.silver, lake.gold)
    row_counts = {"dim_date": 3, "dim_source": 3, "dim_topic": 5, "fact_content": 4}
    row_counts["fact_trends_daily"] = 5

    first_report_df = loads.load_warehouse(spark, lake.gold, lake.warehouse)
    assert collect_tuples(first_report_df) == [
        (name, 0, count, 0, count) for name, count in row_counts.items()
    ]
    snapshot = Warehouse(spark, lake.warehouse)
    assert collect_tuples(snapshot.read("rejected_content"), "id", "reason") == [
        (1, "no_news_site"),
        (2, "no_published_date"),
    ]
    for name, df in snapshot.star().items():
        assert spark.read.parquet(*df.inputFiles()).schema == STAR[name]
    top_sources_df = reports.top_sources(
        snapshot.table("fact_content"), snapshot.table("dim_source")
    )
    assert collect_tuples(top_sources_df) == [
        ("Orbit Daily", "articles", 2),
        ("Sky Notes", "blogs", 2),
    ]

    star_before = read_published_star(spark, lake)
    second_report_df = loads.load_warehouse(spark, lake.gold, lake.warehouse)
    assert collect_tuples(second_report_df) == [
        (name, count, 0, count, count) for name, count in row_counts.items()
    ]
    assert read_published_star(spark, lake) == star_before


@pytest.mark.parametrize("prune", [False, True])
def test_upsert_updates_matched_row_and_preserves_surrogate_key(
    spark, lake, warehouse, prune
):
    updated_item = {
        "id": 1,
        "topic": "a new topic",
        "keyword_list": ["b", "a"],
        "entities": [],
    }
    blog_with_same_id = {"id": 1, "content_type": "blogs", "topic": "a new topic"}
    loads.load_tables(
        *make_gold_tables(spark, updated_item, blog_with_same_id), warehouse, prune
    )

    star = read_published_star(spark, lake)
    old_topic, (new_topic_key, _) = star["dim_topic"]
    updated_row, unchanged_row, inserted_row = star["fact_content"]
    assert old_topic == (4, "launch")
    assert updated_row == (
        10,
        "articles",
        1,
        20240301,
        7,
        new_topic_key,
        None,
        None,
        '["b","a"]',
        "[]",
    )
    assert unchanged_row == STORED_STAR["fact_content"][1]
    assert inserted_row[1:3] == ("blogs", 1)
    stale_trends = [] if prune else STORED_STAR["fact_trends_daily"]
    assert star["fact_trends_daily"] == [*stale_trends, (20240301, new_topic_key, 2)]


def test_upsert_scans_each_side_once_and_shuffles_once(spark, warehouse):
    existing_df = warehouse.table("fact_content")
    plan = get_query_plan(
        facts.upsert_content(existing_df, existing_df.drop("content_key"), 20), "simple"
    )
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Sort ", "Join")] == [
        2,
        1,
        1,
        0,
    ]


def test_load_fails_without_gold(spark, lake):
    with pytest.raises(MissingInputError, match="content_enriched"):
        loads.load_warehouse(spark, lake.gold, lake.warehouse)


def test_reports_missing_column_before_writing(spark, lake, warehouse):
    content_df, trends_df = make_gold_tables(spark, {"id": 3})
    files_before = list_data_files(lake.warehouse)
    with pytest.raises(MissingColumnError, match="news_site"):
        loads.load_tables(content_df.drop("news_site"), trends_df, warehouse)
    with pytest.raises(MissingColumnError, match="items"):
        loads.load_tables(content_df, trends_df.drop("items"), warehouse)
    assert list_data_files(lake.warehouse) == files_before


def test_failed_load_publishes_nothing_and_can_be_retried(spark, lake, warehouse):
    new_item = {"id": 3, "news_site": "Sky"}
    with pytest.raises(ConstraintError, match="more than once"):
        loads.load_tables(
            *make_gold_tables(spark, new_item, new_item | {"news_site": "Lost"}),
            warehouse
        )
    assert read_published_star(spark, lake) == STORED_STAR

    loads.load_tables(
        *make_gold_tables(spark, new_item), Warehouse(spark, lake.warehouse)
    )
    assert [site for _, site, _ in read_published_star(spark, lake)["dim_source"]] == [
        "Orbit",
        "Orbit ",
        "Sky",
    ]


def test_load_fails_on_missing_dimension_member(spark, lake, warehouse, monkeypatch):
    original_date_members = dimensions.date_members
    monkeypatch.setattr(
        dimensions,
        "date_members",
        lambda *gold_dfs: original_date_members(*gold_dfs).limit(0),
    )
    with pytest.raises(ConstraintError, match="date_key"):
        loads.load_tables(
            *make_gold_tables(spark, {"id": 3, "published_date": date(2024, 4, 1)}),
            warehouse
        )
    assert read_published_star(spark, lake) == STORED_STAR


def test_topic_members_exclude_blanks_and_preserve_whitespace(spark):
    topics_df = table(
        spark, "topic string", [(None,), ("",), ("\t",), ("launch",), (" launch",)]
    )
    assert collect_tuples(dimensions.topic_members(topics_df, topics_df)) == [
        (" launch",),
        ("launch",),
    ]


def test_counts_violations_per_constraint(spark):
    fact = STORED_STAR["fact_content"][1]
    star = make_star_tables(
        spark,
        dim_topic=[(4, "launch"), (5, "launch"), (5, "Launch"), (6, None)],
        fact_content=[
            fact,
            fact,
            fact,
            (30, "blogs", 2, None, 99, 4, None, None, None, None),
        ],
        fact_trends_daily=[],
    )
    audit_rows = collect_tuples(count_constraint_violations(star))
    assert len(audit_rows) == 18
    assert [row for row in audit_rows if row[-1]] == [
        ("dim_topic", "not_null", "*", 1),
        ("dim_topic", "unique", "topic_key", 1),
        ("dim_topic", "unique", "topic_name", 1),
        ("fact_content", "not_null", "*", 1),
        ("fact_content", "reference", "source_key", 1),
        ("fact_content", "unique", "content_key", 2),
        ("fact_content", "unique", "content_type,id_content", 2),
    ]


def test_prune_trends_deletes_stale_rows_and_is_idempotent(spark, lake, warehouse):
    _, trends_df = make_gold_tables(spark, {"id": 1, "topic": "Launch"})
    assert collect_tuples(loads.prune_trends(warehouse, trends_df)) == [
        (20240301, 4, "launch", 2)
    ]
    assert read_published_star(spark, lake) == STORED_STAR | {"fact_trends_daily": []}
    assert collect_tuples(loads.prune_trends(warehouse, trends_df)) == []


def test_reclassify_facts_updates_only_topic_keys(spark, lake, warehouse):
    transitions_df = loads.reclassify_facts(
        warehouse, Rules({"crewed": ["crew"], "launch": ["rocket"]})
    )
    assert collect_tuples(transitions_df) == [
        ("launch", "crewed", 1, True),
        ("launch", "launch", 1, False),
    ]
    star, (unchanged_row, reclassified_row) = (
        read_published_star(spark, lake),
        STORED_STAR["fact_content"],
    )
    crewed_key, topic_name = star["dim_topic"][1]
    assert topic_name == "crewed"
    assert star["fact_content"] == [
        unchanged_row,
        (*reclassified_row[:5], crewed_key, *reclassified_row[6:]),
    ]


def test_repair_fixes_recoverable_orphans_and_quarantines_the_rest(
    spark, lake, warehouse
):
    def make_fact(content_key, item_id, date_key, source_key, topic_key):
        return (
            content_key,
            "articles",
            item_id,
            date_key,
            source_key,
            topic_key,
            "Moon",
            None,
            None,
            None,
        )

    orphan_facts = [
        make_fact(30, 3, 20240229, 99, 98),
        make_fact(40, 4, 20240230, 7, 97),
    ]
    orphan_facts += [make_fact(50, 5, 20240302, 99, 4)]
    orphan_trends = [(20240303, 4, 1), (20240304, 96, 1)]
    for name, rows in {
        "fact_content": orphan_facts,
        "fact_trends_daily": orphan_trends,
    }.items():
        warehouse.write(name, table(spark, STAR[name], STORED_STAR[name] + rows))
    warehouse.publish()
    items = [
        make_item(3, 1),
        make_item(3, 2, news_site="Sky"),
        make_item(5, 1),
        make_item(5, 2, news_site=None),
    ]
    write_silver(make_silver_df(spark, *map(line, items)), lake.silver)

    assert [
        row[1:]
        for row in collect_tuples(repair_warehouse(spark, lake.warehouse, lake.silver))
    ] == [
        (30, 20240229, 98, True, True, True, "mended", "Sky", "science"),
        (40, 20240230, 97, True, False, True, "quarantined", None, None),
        (50, 20240302, 4, True, True, False, "quarantined", None, None),
        (None, 20240303, 4, True, False, False, "mended", None, "launch"),
        (None, 20240304, 96, True, False, True, "quarantined", None, None),
    ]
    star = read_published_star(spark, lake)
    repaired_warehouse = Warehouse(spark, lake.warehouse)
    assert [key for key, *_ in star["dim_date"]] == [20240229, 20240301, 20240303]
    assert star["fact_content"][:-1] == STORED_STAR["fact_content"]
    assert star["dim_source"][-1][0] > 99 and star["dim_topic"][-1][0] > 98
    expected_quarantined = [
        (*orphan_facts[1], "no_date,no_topic"),
        (*orphan_facts[2], "no_date,no_source"),
    ]
    assert (
        collect_tuples(repaired_warehouse.read("quarantined_fact_content"))
        == expected_quarantined
    )
    assert repair_warehouse(spark, lake.warehouse, lake.silver).isEmpty()


def test_merge_matches_on_natural_keys_despite_surrogate_key_conflicts(
    spark, lake, warehouse, tmp_path
):
    conflicting_tables = make_star_tables(
        spark,
        dim_topic=[(4, "science"), (5, "launch")],
        dim_source=[(8, "Orbit", "articles")],
        fact_content=[(20, "articles", 1, 20240301, 8, 4, "Moon", None, None, None)],
        fact_trends_daily=[(20240301, 5, 9)],
    )
    source = Warehouse(spark, str(tmp_path / "source"))
    for name, df in conflicting_tables.items():
        source.write(name, df)
    source.publish()

    merge_star(spark, source.root, lake.warehouse)
    star = read_published_star(spark, lake)
    science_key = star["dim_topic"][1][0]
    merged_fact = (
        10,
        "articles",
        1,
        20240301,
        7,
        science_key,
        "Moon",
        None,
        None,
        None,
    )
    assert star == STORED_STAR | {
        "dim_topic": [(4, "launch"), (science_key, "science")],
        "fact_content": [merged_fact, STORED_STAR["fact_content"][1]],
        "fact_trends_daily": [(20240301, 4, 9)],
    }
    merge_star(spark, source.root, lake.warehouse)
    assert read_published_star(spark, lake) == star
