"""Queries for bronze-to-silver loads and row-level enrichment of silver data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.text import clean_text, full_text
from feedlake.functions.times import date_key
from feedlake.operators.enrich import with_entities, with_time_buckets, with_topic
from feedlake.operators.ingest_audits import schema_drift
from feedlake.operators.tables import distinct_dates
from feedlake.operators.versions import (
    VERSION_ORDER,
    get_latest_versions,
    build_version_history,
)
from feedlake.plans.chain import Lake
from feedlake.plans.silver import quarantine_lines, run_silver
from feedlake.queries.dataset import Dataset
from feedlake.schemas import REJECTED_LINES
from feedlake.skew import join_lookup
from feedlake.sources.bronze import Bronze
from feedlake.sources.files import read_if_present
from feedlake.sources.scratch import materialize
from feedlake.sources.silver import SILVER_PARTITIONS, read_silver

PARSED_TIME_COLUMNS = [
    "published_at_ts",
    "updated_at_ts",
    "published_year",
    "published_month",
]


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid raw lines and their reject reasons to a quarantine table and read it back."""
    data = Dataset(spark, data_dir)
    lines = data.table("bronze_lines")
    quarantine_path = data.new_lake().refused_lines
    quarantine_lines(lines, quarantine_path)
    return read_if_present(spark, quarantine_path, REJECTED_LINES).select(
        *REJECTED_LINES.names
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed for each endpoint over time."""
    return schema_drift(Dataset(spark, data_dir).table("bronze_lines"))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines for all ingestion dates into silver and read it back."""
    data = Dataset(spark, data_dir)
    silver = _load_bronze_and_silver(data.table("bronze_lines"), data.new_lake())
    text_cols = [
        "title",
        "summary",
        "news_site",
        "url",
        "authors",
        "events",
        "launches",
    ]
    return silver.select(*SILVER_PARTITIONS, "id", *text_cols, *PARSED_TIME_COLUMNS)


def silver_rerun_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each date's first batch, rerun dates with later batches, and compare silver counts."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    lines = data.table("bronze_lines")
    first_batches = lines.groupBy("ingestion_date").agg(
        F.min("batch_id").alias("first_batch")
    )
    lines = join_lookup(
        lines, materialize(first_batches, "batches"), ["ingestion_date"], ["line"]
    )
    is_first_batch = F.col("batch_id") == F.col("first_batch")

    first_pass = _load_bronze_and_silver(lines.filter(is_first_batch), lake).groupBy(
        *SILVER_PARTITIONS
    )
    initial_counts = materialize(
        first_pass.agg(F.count("*").alias("rows_first")), "counts"
    )
    final_stats = (
        _load_bronze_and_silver(lines.filter(~is_first_batch), lake)
        .groupBy(*SILVER_PARTITIONS)
        .agg(
            F.count("*").alias("rows_final"),
            F.count_distinct("id").alias("distinct_ids"),
            F.max("updated_at_ts").alias("newest_update"),
        )
    )
    return initial_counts.join(final_stats, SILVER_PARTITIONS, "right").fillna(
        {"rows_first": 0}
    )


def union_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all three endpoints' silver rows, with arrays as JSON strings."""
    text_cols = ["title", "summary", "news_site", "url", "published_at", "updated_at"]
    json_cols = ["authors", "events", "launches"]
    silver = Dataset(spark, data_dir).silver()
    return silver.select(
        "content_type", "id", *text_cols, "featured", *json_cols, "ingestion_date"
    )


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and the ingested row count for each item."""
    silver = Dataset(spark, data_dir).silver()
    items = get_latest_versions(silver, VERSION_ORDER, landed_rows=F.count("*"))
    return items.select("content_type", "id", *VERSION_ORDER, "landed_rows")


def item_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's version history with validity intervals and per-version changes."""
    return build_version_history(Dataset(spark, data_dir).silver())


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's publication timestamp with its UTC date, month and date key."""
    time_cols = [
        "published_at",
        "published_at_ts",
        "published_date",
        "published_month_str",
    ]
    date_key_col = date_key(F.col("published_date")).alias("date_key")
    df = with_time_buckets(Dataset(spark, data_dir).silver())
    return df.select("content_type", "id", *time_cols, date_key_col)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each silver row's title and summary and concatenate them into searchable text."""
    cleaned_cols = [
        clean_text(F.col(name)).alias(f"{name}_clean") for name in ("title", "summary")
    ]
    df = Dataset(spark, data_dir).silver().select("content_type", "id", *cleaned_cols)
    return df.withColumn(
        "full_text", full_text(F.col("title_clean"), F.col("summary_clean"))
    )


def classify_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each silver row based on its title."""
    df = with_topic(Dataset(spark, data_dir).silver())
    return df.select("content_type", "id", "title", "topic")


def title_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract capitalized words and acronyms from each silver row's title."""
    df = with_entities(Dataset(spark, data_dir).silver())
    return df.select("content_type", "id", "title", "entities")


def _load_bronze_and_silver(lines: DataFrame, lake: Lake) -> DataFrame:
    """Write lines to bronze, run the silver job for their dates, and return all silver rows."""
    spark = lines.sparkSession
    Bronze(spark, lake.bronze).land_backlog(lines)
    if dates := distinct_dates(lines, "ingestion_date"):
        run_silver(spark, lake.bronze, lake.silver, lake.refused_lines, dates)
    return read_silver(spark, lake.silver)
