"""Gold layer queries: enriched items and their rollups."""

from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.enrich import (
    ranked_keywords,
    term_frequencies,
    with_keywords,
    with_time_buckets,
)
from feedlake.operators.lines import build_silver_rows
from feedlake.operators.rollups import compute_rollup
from feedlake.operators.tables import distinct_dates, union_all
from feedlake.plans.gold import (
    CONTENT_TABLE,
    GOLD_TABLES,
    catch_up_gold,
    refresh_gold,
    update_gold,
)
from feedlake.plans.silver import run_silver
from feedlake.queries.dataset import Dataset
from feedlake.sources.table_set import TableSet

_CONTENT_OUTPUT_COLUMNS = [
    *("content_type", "id", "title", "summary", "news_site", "ingestion_date"),
    *("keyword_list", "entities", "topic"),
    *("published_at_ts", "published_date", "published_month_str"),
]


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in each item."""
    counts = term_frequencies(Dataset(spark, data_dir).items("title", "summary"))
    return counts.select("content_type", "id", "token", "occurrences")


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 most frequent tokens, one per row, with rank and count."""
    ranked = ranked_keywords(Dataset(spark, data_dir).items("title", "summary"))
    return ranked.select("content_type", "id", "rank", "token", "occurrences")


def keyword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a list of each item's 10 most frequent tokens, in rank order."""
    items = with_keywords(Dataset(spark, data_dir).items("title", "summary"))
    return items.select("content_type", "id", "keyword_list")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of gold and return the enriched items."""
    dataset = Dataset(spark, data_dir)
    content = refresh_gold(
        spark, dataset.silver_location, dataset.new_lake().gold
    ).read(CONTENT_TABLE)
    return content.select(*_CONTENT_OUTPUT_COLUMNS)


def incremental_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, update it from the bronze lines, and return the changes in daily topic counts."""
    dataset = Dataset(spark, data_dir)
    gold = refresh_gold(spark, dataset.silver_location, dataset.new_lake().gold)
    return update_gold(build_silver_rows(dataset.table("bronze_lines")), gold)


def incremental_gold(
    spark: SparkSession, data_dir: str, first_until: date = date(2024, 5, 14)
) -> DataFrame:
    """Build gold, then update it incrementally as bronze is loaded into silver in two batches.

    The first batch covers ingestion dates up to and including ``first_until``. Returns the union
    of all five gold tables, labeled by ``table_name``.
    """
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lake()
    dataset.restore_bronze(lake)
    refresh_gold(spark, lake.all_silver, lake.gold)
    dates = distinct_dates(dataset.table("bronze_lines"), "ingestion_date")
    for _, batch_dates in groupby(dates, lambda day: day <= first_until):
        run_silver(
            spark, lake.bronze, lake.silver, lake.refused_lines, list(batch_dates)
        )
        catch_up_gold(spark, lake.silver, lake.gold)
    gold = TableSet(spark, lake.gold)
    combined = union_all(
        gold.read(name).withColumn("table_name", F.lit(name)) for name in GOLD_TABLES
    )
    return combined.select("table_name", *_CONTENT_OUTPUT_COLUMNS, "items")


def trends_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the count of items per publication day and topic."""
    dataset = Dataset(spark, data_dir)
    return _refresh_rollup(dataset, dataset.described_items(), "trends_daily")


def trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the count of items per publication month and topic."""
    dataset = Dataset(spark, data_dir)
    return _refresh_rollup(dataset, dataset.described_items(), "trends_monthly")


def sources_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the count of items per publication day, site and content type."""
    dataset = Dataset(spark, data_dir)
    items = with_time_buckets(dataset.items("published_at", "news_site"))
    return _refresh_rollup(dataset, items, "sources_activity_daily")


def sources_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the count of items per publication month, site and content type."""
    dataset = Dataset(spark, data_dir)
    items = with_time_buckets(dataset.items("published_at", "news_site"))
    return _refresh_rollup(dataset, items, "sources_activity_monthly")


def _refresh_rollup(dataset: Dataset, items: DataFrame, name: str) -> DataFrame:
    gold = TableSet(dataset.spark, dataset.new_lake().gold)
    rollup = gold.write(name, compute_rollup(items, name))
    gold.publish()
    return rollup
