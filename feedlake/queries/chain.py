"""End-to-end pipeline runs on a lake initialized from the dataset."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.json_text import parse_object_fields
from feedlake.operators.reports import topics_by_month
from feedlake.operators.tables import compare_digests, compute_row_digests
from feedlake.plans.chain import Lake, read_lake_tables, run_pipeline
from feedlake.plans.gold import CONTENT_TABLE
from feedlake.queries.dataset import Dataset
from feedlake.sources.bronze import BACKLOG_RUN
from feedlake.sources.scratch import materialize
from feedlake.sources.table_set import TableSet
from feedlake.sources.warehouse import Warehouse


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage, from landed pages to the warehouse, and report topics by month."""
    lake = _restore_lake(Dataset(spark, data_dir))
    run_pipeline(spark, lake, "first")
    star = Warehouse(spark, lake.warehouse).star()
    return topics_by_month(
        star["fact_trends_daily"], star["dim_date"], star["dim_topic"]
    )


def end_to_end_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline after silver, resume it, then count the rows changed by a second run."""
    lake = _restore_lake(Dataset(spark, data_dir))
    run_pipeline(spark, lake, "first", stop_after="silver")
    run_pipeline(spark, lake, "first")
    tables = _read_tables_without_backlog(spark, lake)
    resumed_digests = materialize(compute_row_digests(tables), "digests")

    run_pipeline(spark, lake, "second")
    rerun_digests = compute_row_digests(_read_tables_without_backlog(spark, lake))
    return compare_digests(resumed_digests, rerun_digests, tables).select(
        "table_name",
        F.col("rows_before").alias("rows_resumed"),
        F.col("rows_after").alias("rows_rerun"),
        (F.col("rows_removed") + F.col("rows_added")).alias("rows_differing"),
    )


def carry_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through gold with no silver history, and list each item's undeclared fields.

    Returns one row per undeclared ``field`` in the item's latest line, with its ``value`` as a JSON
    string. An item with no undeclared fields gets one row in which both columns are null.
    """
    dataset = Dataset(spark, data_dir)
    lake = replace(dataset.new_lake(), silver_history=())
    dataset.restore_state(lake)
    dataset.restore_bronze(lake)
    run_pipeline(spark, lake, "first", stop_after="gold", skip=["snapshot"])
    extra_fields = F.inline_outer(parse_object_fields(F.col("extra_fields")))
    content = TableSet(spark, lake.gold).read(CONTENT_TABLE)
    return content.select("content_type", "id", "ingestion_date", extra_fields)


def _restore_lake(dataset: Dataset) -> Lake:
    lake = dataset.new_lake()
    dataset.restore_state(lake)
    dataset.restore_bronze(lake)
    dataset.restore_warehouse(lake)
    return lake


def _read_tables_without_backlog(
    spark: SparkSession, lake: Lake
) -> dict[str, DataFrame]:
    tables = read_lake_tables(spark, lake)
    return tables | {"bronze": tables["bronze"].filter(F.col("run_id") != BACKLOG_RUN)}
