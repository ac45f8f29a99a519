"""Test each query against its reference SQL on the sample and edge-case datasets."""

import numpy as np
import pytest

from feedlake.queries.catalog import discover_queries
from feedlake.queries.dataset import Dataset
from feedlake.queries.sql import load_statements
from feedlake.rules import TOPIC_KEYWORDS
from tests.support import assert_same_rows, collect_records, get_sample_dir, sql_result

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in load_statements() if name in QUERIES]

# JSON string columns whose whitespace may differ from the reference result.
JSON_COLUMNS = {
    "page_items": ["payload"],
    "extract_to_bronze": ["line"],
    "bronze_to_silver": ["authors", "events", "launches"],
    "carry_undeclared_fields": ["value"],
}

# Queries that generate surrogate keys: (reference SQL without the key, key column, target table).
SURROGATE_KEY_QUERIES = {
    "merge_dim_topic": ("merged_topics", "topic_key", "dim_topic"),
    "merge_dim_source": ("merged_sources", "source_key", "dim_source"),
    "upsert_fact_content": ("upserted_facts", "content_key", "fact_content"),
    "stream_fact_upsert": ("streamed_facts", "content_key", "fact_content"),
}


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return get_sample_dir("sf0.01") if request.param == "sample" else awkward_folder


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def index_by_key(rows, *key_columns):
    by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    rows = collect_records(QUERIES[name](spark, folder))
    expected = sql_result(folder, name)
    assert list(rows[0]) == list(expected[0])
    assert_same_rows(rows, expected, JSON_COLUMNS.get(name, ()))


@pytest.mark.parametrize(
    "name",
    [
        "item_version_history",
        "entity_pairs",
        "star_join",
        "story_threads",
        "warehouse_load",
        "warehouse_repair",
    ],
)
def test_splitting_skewed_groups_preserves_results(
    spark, awkward_folder, at_scale, name
):
    rows = collect_records(QUERIES[name](spark, awkward_folder))
    assert_same_rows(rows, sql_result(awkward_folder, name))


@pytest.mark.parametrize("name", SURROGATE_KEY_QUERIES)
def test_merge_preserves_existing_keys_and_assigns_unique_higher_keys(
    spark, folder, name
):
    statement, key, target_table = SURROGATE_KEY_QUERIES[name]
    rows = collect_records(QUERIES[name](spark, folder))
    assert_same_rows(drop_columns(rows, key), sql_result(folder, statement))

    max_key = max(
        row[key] for row in collect_records(Dataset(spark, folder).table(target_table))
    )
    for row in index_by_key(rows, key).values():
        assert (
            row[key] > max_key
            if row["stored_key"] is None
            else row[key] == row["stored_key"]
        )


def test_initial_load_assigns_unique_surrogate_keys(spark, folder):
    rows = collect_records(QUERIES["warehouse_first_load"](spark, folder))
    expected = drop_columns(
        sql_result(folder, "gold_facts"), "summary", "keyword_list", "entities"
    )
    assert_same_rows(
        drop_columns(rows, "content_key", "source_key", "topic_key"), expected
    )

    assert (None,) not in index_by_key(rows, "content_key")
    for key, *natural_key in [
        ("source_key", "news_site", "content_type"),
        ("topic_key", "topic_name"),
    ]:
        pairs = {(row[key], tuple(row[name] for name in natural_key)) for row in rows}
        assert all(len(set(key_values)) == len(pairs) for key_values in zip(*pairs))


def test_export_excludes_only_orphaned_facts(spark, folder):
    tables = index_by_key(
        collect_records(QUERIES["warehouse_database_export"](spark, folder)),
        "table_name",
    )
    assert tables["fact_content",]["exported"] == len(sql_result(folder, "star_join"))
    for (name,), row in tables.items():
        assert row["database_rows"] == row["exported"]
        assert (
            row["exported"] + row["held_back"]
            == Dataset(spark, folder).table(name).count()
        )


@pytest.mark.parametrize(
    "name", ["report_topics_by_month", "report_sources_by_month", "report_top_sources"]
)
def test_report_is_ordered_by_month_item_count_and_name(spark, folder, name):
    def sort_key(row):
        names = [
            row.get(column) for column in ("topic_name", "news_site", "content_type")
        ]
        return row.get("year"), row.get("month"), -row["total_items"], names

    rows = collect_records(QUERIES[name](spark, folder))
    assert rows == sorted(rows, key=sort_key)


def test_influence_matches_dense_power_iteration(spark, folder):
    votes = sql_result(folder, "site_votes")
    sites = sorted({vote["news_site"] for vote in votes})
    weights = np.zeros((len(sites), len(sites)))
    for vote in votes:
        if vote["first_site"] is not None:
            weights[sites.index(vote["news_site"]), sites.index(vote["first_site"])] = (
                vote["links"]
            )
    firsts = weights.diagonal().astype(int).tolist()
    np.fill_diagonal(weights, 0)
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(sites), 1 / len(sites))
    for _ in range(20):
        scores = 0.15 / len(sites) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    columns = ("news_site", "firsts", "influence")
    expected = [dict(zip(columns, row)) for row in zip(sites, firsts, scores.tolist())]
    assert_same_rows(
        collect_records(QUERIES["source_influence"](spark, folder)), expected
    )


def test_vocabulary_estimates_are_within_five_percent(spark, folder):
    rows = index_by_key(
        collect_records(QUERIES["approx_distinct_tokens"](spark, folder)),
        "period",
        "topic",
    )
    exact = index_by_key(sql_result(folder, "exact_vocabulary"), "period", "topic")
    assert rows.keys() == exact.keys()
    for key, row in rows.items():
        assert row["occurrences"] == exact[key]["occurrences"]
        assert row["distinct_tokens"] == pytest.approx(
            exact[key]["distinct_tokens"], 0.05, 2
        )


def test_frequent_tokens_include_heavy_hitters_and_exclude_rare_tokens(spark, folder):
    rows = index_by_key(
        collect_records(QUERIES["approx_frequent_tokens"](spark, folder)),
        "topic",
        "token",
    )
    exact = index_by_key(sql_result(folder, "exact_token_counts"), "topic", "token")
    share = {
        key: row["occurrences"] / row["topic_occurrences"] for key, row in exact.items()
    }
    assert {key for key in exact if share[key] >= 0.002} <= rows.keys()
    for key, row in rows.items():
        assert share[key] >= 0.001
        assert row["topic_occurrences"] == exact[key]["topic_occurrences"]
        assert row["occurrences"] / row["topic_occurrences"] == pytest.approx(
            share[key], abs=0.001
        )


def test_lag_quantiles_are_within_rank_tolerance(spark, folder):
    source_columns = ("news_site", "content_type")
    rows = index_by_key(
        collect_records(QUERIES["approx_ingest_lag"](spark, folder)), *source_columns
    )
    exact = index_by_key(sql_result(folder, "exact_ingest_lags"), *source_columns)
    assert rows.keys() == exact.keys()
    for key, row in rows.items():
        lags = exact[key]["lags"]
        assert row["items"] == len(lags)
        for percentile in (50, 90, 99):
            target_rank, tolerance = percentile / 100 * len(lags), 0.005 * len(lags) + 1
            acceptable_lags = [
                lag
                for rank, lag in enumerate(lags, 1)
                if abs(rank - target_rank) <= tolerance
            ]
            assert row[f"p{percentile}_seconds"] in acceptable_lags


def test_classifier_assigns_role_and_rule_topic_to_all_edge_case_items(
    spark, awkward_folder
):
    rows = collect_records(QUERIES["learned_topic_classifier"](spark, awkward_folder))
    items = index_by_key(
        sql_result(awkward_folder, "gold_refresh"), "content_type", "id"
    )
    assert index_by_key(rows, "content_type", "id").keys() == items.keys()
    predictions_by_summary = {}
    for row in rows:
        item = items[row["content_type"], row["id"]]
        is_before_cutoff = (item["published_month_str"] or "unknown") < "2024-04"
        role = (
            "unlabelled"
            if item["topic"] == "other"
            else "train" if is_before_cutoff else "test"
        )
        assert (row["rule_topic"], row["role"]) == (item["topic"], role)
        assert row["predicted_topic"] in TOPIC_KEYWORDS and 0 <= row["confidence"] <= 1
        prediction = row["predicted_topic"], row["confidence"]
        assert (
            predictions_by_summary.setdefault(item["summary"] or "", prediction)
            == prediction
        )


def test_theme_discovery_returns_all_edge_case_items(spark, awkward_folder):
    rows = collect_records(QUERIES["discover_topics"](spark, awkward_folder))
    items = index_by_key(
        sql_result(awkward_folder, "gold_refresh"), "content_type", "id"
    )
    assert index_by_key(rows, "content_type", "id").keys() == items.keys()
    assert all((row["theme"] is None) == (row["theme_words"] is None) for row in rows)
