"""Tests for reports and audits on small synthetic inputs with hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

from feedlake.operators import ingest_audits, keywords, metadata, publishers, trends
from feedlake.operators.enrich import with_topic
from feedlake.operators.warehouse_audits import audit_freshness
from feedlake.schemas import PAGES, SNAPSHOTS, TRENDS_DAILY
from tests.feed import make_item, line, page, make_silver_df
from tests.support import table, collect_tuples


def march_date(day: int) -> date:
    return date(2024, 2, 29) + timedelta(days=day)


def snapshots(spark, sites_by_day: dict[int, list | None]):
    rows = [
        (day, json.dumps({"news_sites": sites}), march_date(day))
        for day, sites in sites_by_day.items()
    ]
    return table(spark, SNAPSHOTS, rows)


def test_late_arrivals_and_revisions_restate_monthly_counts(spark):
    def make_bronze_row(day: int, *item_args: int, **fields: str) -> dict:
        return line(make_item(*item_args, **fields), ingestion_date=march_date(day))

    silver_df = make_silver_df(
        spark,
        make_bronze_row(0, 1),
        make_bronze_row(1, 2),
        make_bronze_row(0, 3, 1, title="Moon"),
        make_bronze_row(5, 3, 2, title="Moon", published_at="2024-03-02"),
        make_bronze_row(0, 4, 2, title="Law"),
        make_bronze_row(9, 4, 1, title="An older title that lands later"),
        make_bronze_row(0, 5, published_at="never"),
    )
    assert collect_tuples(trends.compute_restatements(silver_df)) == [
        ("2024-02", "launch", 1, 2, 1),
        ("2024-02", "policy", 1, 1, 0),
        ("2024-02", "science", 1, 0, -1),
        ("2024-03", "science", 1, 1, 0),
    ]


def test_spike_detection_uses_trailing_28_day_baseline(spark):
    counts = [(march_date(day), "launch", 4) for day in range(1, 29, 2)] + [
        (march_date(29), "launch", 8)
    ]
    counts += [(march_date(day), "policy", 3) for day in range(1, 30)]
    counts += [
        (march_date(0), "science", 50),
        (march_date(29), "science", 1),
        (None, "launch", 9),
    ]
    spikes = collect_tuples(trends.topic_spikes(table(spark, TRENDS_DAILY, counts)))
    assert len(spikes) == len(counts) - 1
    assert spikes[-3:] == [
        (march_date(29), "launch", 8, 2.0, 2.0, 3.0),
        (march_date(29), "policy", 3, 3.0, 0.0, None),
        (march_date(29), "science", 1, 0.0, 0.0, None),
    ]


def test_rule_hits_counts_substring_overridden_and_sole_matches(spark):
    titles = ["A flaw", "Flawed law", "Rocket law", "ROCKET rocket", None]
    items_df = with_topic(table(spark, "title string", [(title,) for title in titles]))
    hits = collect_tuples(keywords.rule_hits(items_df))
    assert len(hits) == 25
    assert [row for row in hits if any(row[2:])] == [
        ("law", "policy", 3, 1, 1, 2),
        ("rocket", "launch", 2, 0, 0, 1),
    ]


def test_rising_keywords_compares_with_previous_calendar_week(spark):
    items = [
        (4, ["a", "b"]),
        (10, ["b"]),
        (11, ["a", "b", "c"]),
        (17, ["a"]),
        (25, ["a"]),
    ]
    rows = [(march_date(day), words) for day, words in items] + [
        (None, ["z"]),
        (march_date(4), None),
    ]
    keywords_df = table(spark, "published_date date, keyword_list array<string>", rows)
    assert collect_tuples(keywords.rising_keywords(keywords_df)) == [
        (march_date(4), 1, "b", 2, 0, 2),
        (march_date(4), 2, "a", 1, 0, 1),
        (march_date(11), 1, "a", 2, 1, 1),
        (march_date(11), 2, "c", 1, 0, 1),
        (march_date(25), 1, "a", 1, 0, 1),
    ]


def test_cadence_counts_streaks_and_gaps_across_months(spark):
    rows = [(march_date(day), "Orbit", "blogs", 2) for day in (-1, 0, 1, 6, 7)]
    rows += [(march_date(3), "Orbit", "reports", 1), (None, "Orbit", "blogs", 9)]
    rows += [(march_date(3), None, "blogs", 9)]
    schema = "published_date date, news_site string, content_type string, items long"
    assert collect_tuples(
        publishers.compute_publishing_cadence(table(spark, schema, rows))
    ) == [
        ("Orbit", "blogs", 10, 5, march_date(-1), march_date(7), 3, 4),
        ("Orbit", "reports", 1, 1, march_date(3), march_date(3), 1, 0),
    ]


def test_unlisted_sites_use_snapshot_as_of_ingestion_date(spark):
    site_days = [("A", day) for day in (1, 2, 5, 6, 6, 40)] + [
        ("B", 5),
        ("B", 6),
        ("a", 2),
        (None, 2),
    ]
    items_df = table(
        spark,
        "news_site string, ingestion_date date",
        [(s, march_date(d)) for s, d in site_days],
    )
    snapshots_df = snapshots(spark, {2: ["A"], 4: None, 6: ["B"]})
    assert collect_tuples(metadata.find_unlisted_sites(items_df, snapshots_df)) == [
        ("A", 3, 2, march_date(6), march_date(40)),
        ("B", 1, 1, march_date(5), march_date(5)),
        ("a", 1, 0, march_date(2), march_date(2)),
    ]


def test_site_list_changes_compares_with_previous_non_null_list(spark):
    sites_by_day = {
        1: ["A", "B"],
        2: ["B", "A", "A", None],
        3: None,
        9: ["A", "b"],
        10: [],
    }
    assert collect_tuples(
        metadata.site_list_changes(snapshots(spark, sites_by_day))
    ) == [
        (march_date(9), "B", "removed", march_date(2)),
        (march_date(9), "b", "added", march_date(2)),
        (march_date(10), "A", "removed", march_date(9)),
        (march_date(10), "b", "removed", march_date(9)),
    ]


def test_edit_is_unversioned_when_update_timestamp_is_unchanged(spark):
    item_with_tz_offset = make_item(
        1, title="Edited", updated_at="2024-03-01T02:00:00+01:00"
    )
    pages = [
        page(1, make_item(1), make_item(2, None), make_item(3), make_item(4)),
        page(
            2,
            make_item(1),
            make_item(2, None, summary=""),
            make_item(3, 2, title="New"),
            make_item(4, summary=None),
        ),
        page(3, item_with_tz_offset, make_item(1, title="Again")),
    ]
    assert collect_tuples(
        ingest_audits.find_unversioned_edits(table(spark, PAGES, pages))
    ) == [
        ("articles", 1, datetime(2024, 3, 1, 1), 4, 3, 3),
        ("articles", 2, None, 2, 2, 2),
    ]


def test_ingestion_gaps_distinguish_idle_endpoint_from_missed_run(spark):
    rows = [("articles", march_date(day)) for day in (1, 2, 4)] + [
        ("blogs", march_date(2))
    ]
    ingested_df = table(spark, "content_type string, ingestion_date date", rows)
    assert collect_tuples(
        ingest_audits.find_ingestion_gaps(ingested_df, ["articles", "blogs"])
    ) == [
        ("articles", march_date(3), march_date(2), True),
        ("blogs", march_date(1), None, False),
        ("blogs", march_date(3), march_date(2), True),
        ("blogs", march_date(4), march_date(2), False),
    ]


def test_most_frequent_site_name_variant_is_canonical(spark):
    sites = ["Orbit", "Orbit", "ORBIT", "Orbit ", "sky", "Sky", "Alone", None]
    assert collect_tuples(
        publishers.find_site_name_variants(table(spark, "news_site string", zip(sites)))
    ) == [
        ("ORBIT", 1, "Orbit", 2),
        ("Orbit ", 1, "Orbit", 2),
        ("sky", 1, "Sky", 1),
    ]


def test_freshness_audit_reports_pending_load_changes(spark):
    common_schema = (
        "content_type string, news_site string, title string, summary string"
    )
    items = [
        (item_id, march_date(1), "launch", "blogs", "Orbit", "text", None)
        for item_id in (1, 2, 3, 4)
    ]
    facts = [
        (2, 20240301, "launch", "blogs", "Orbit", "text", None),
        (3, 20240301, "launch", "blogs", "Orbit", None, "text"),
        (4, 20240302, "launch", "blogs", None, "text", None),
        (5, 20240301, "launch", "blogs", "Orbit", "text", None),
    ]
    audit_df = audit_freshness(
        table(
            spark, f"id long, published_date date, topic string, {common_schema}", items
        ),
        table(
            spark,
            f"id_content long, date_key long, topic_name string, {common_schema}",
            facts,
        ),
    )
    assert collect_tuples(audit_df) == [("blogs", 1, 1, 1, 2, 1, 1, 0, 1)]
