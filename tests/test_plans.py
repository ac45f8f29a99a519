"""Tests for physical plan properties that affect query performance at scale."""

import re

import pytest

from feedlake.operators.enrich import enrich
from feedlake.operators.lines import refused_lines
from feedlake.queries.catalog import discover_queries
from feedlake.queries.dataset import Dataset
from tests.support import get_query_plan


@pytest.fixture
def query_plan(spark, awkward_folder):
    return lambda name: get_query_plan(discover_queries()[name](spark, awkward_folder))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_enrichment_has_no_shuffle_or_python_udf(spark, awkward_folder):
    enriched = enrich(Dataset(spark, awkward_folder).silver())
    assert not re.search("Exchange|Python", get_query_plan(enriched))


def test_versions_are_partially_aggregated_before_single_shuffle(query_plan):
    plan = query_plan("keyword_lists")
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_max" in plan


@pytest.mark.parametrize(
    "name, unread",
    [
        ("topic_spikes", {"summary", "url", "authors"}),
        ("late_arrival_restatement", {"summary", "url", "authors"}),
        ("source_cadence", {"summary", "title"}),
        ("report_sources_by_month", {"summary", "title", "keyword_list"}),
        ("constraint_audit", {"summary", "title", "keyword_list"}),
    ],
)
def test_unused_text_columns_are_pruned(query_plan, name, unread):
    scanned_columns = get_scanned_columns(query_plan(name))
    assert scanned_columns and not scanned_columns & unread


@pytest.mark.parametrize(
    "name",
    ["top_keywords_monthly", "rising_keywords", "entity_trends", "term_frequency"],
)
def test_text_is_tokenized_once(query_plan, name):
    assert query_plan(name).count("regexp_extract_all(") == 1


def test_filter_does_not_duplicate_json_parsing(spark, awkward_folder):
    lines = Dataset(spark, awkward_folder).table("bronze_lines")
    assert get_query_plan(refused_lines(lines)).count("from_json(") == 1


@pytest.mark.parametrize("name", ["cap_per_endpoint", "source_distinctive_keywords"])
def test_window_group_limit_is_applied_before_shuffle(query_plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", query_plan(name))
