"""Reports and audits that read only the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import reports
from feedlake.operators.warehouse_audits import (
    count_constraint_violations,
    find_trend_mismatches,
)
from feedlake.queries.dataset import Dataset
from feedlake.schemas import STAR


def report_topics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly item counts per topic."""
    tables = Dataset(spark, data_dir).tables(
        "fact_trends_daily", "dim_date", "dim_topic"
    )
    return reports.topics_by_month(*tables)


def report_sources_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly item counts per source."""
    tables = Dataset(spark, data_dir).tables("fact_content", "dim_date", "dim_source")
    return reports.sources_by_month(*tables)


def report_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by all-time item count."""
    return reports.top_sources(
        *Dataset(spark, data_dir).tables("fact_content", "dim_source")
    )


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time item count for each source."""
    return reports.source_totals(
        *Dataset(spark, data_dir).tables("fact_content", "dim_source")
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the content facts by joining the date, source and topic dimensions."""
    tables = Dataset(spark, data_dir).tables(
        "fact_content", "dim_date", "dim_topic", "dim_source"
    )
    return reports.star_join(*tables)


def star_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and active sites by month, topic and content type, with all subtotals."""
    return reports.compute_subtotals(star_join(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each unique, not-null and foreign key constraint in the star schema."""
    data = Dataset(spark, data_dir)
    return count_constraint_violations({name: data.table(name) for name in STAR})


def trend_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the stored daily counts and the stored content facts."""
    return find_trend_mismatches(
        *Dataset(spark, data_dir).tables("fact_content", "fact_trends_daily")
    )
