"""Queries that backfill the streaming jobs from the stored pages and raw lines.

A backfill replays the whole table in several batches, in arrival order. After each batch the job
starts, processes the available data and stops, so every restart resumes from the checkpoint.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.reports import with_dimension_names
from feedlake.queries.dataset import Dataset
from feedlake.queries.ingest import ENTRY_COLUMNS
from feedlake.queries.silver import PARSED_TIME_COLUMNS
from feedlake.queries.warehouse import CONTENT_STAR_TABLES
from feedlake.schemas import TRENDS_DAILY
from feedlake.sources.bronze import Bronze
from feedlake.sources.scratch import create_scratch_dir
from feedlake.sources.silver import SILVER_PARTITIONS, read_silver
from feedlake.sources.table_set import TableSet
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming.batches import await_streams
from feedlake.streaming.items import (
    start_fact_stream,
    start_silver_stream,
    start_trend_stream,
)
from feedlake.streaming.pages import (
    PROGRESS_TABLE,
    start_change_stream,
    start_progress_stream,
)

NUM_DELIVERIES = 3

# Starts a streaming job, given its source directory and checkpoint location.
StreamStarter = Callable[[str, str], list[StreamingQuery]]


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages through change detection and read back all decisions."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    decisions_dir = create_scratch_dir(spark, "decisions")
    data.restore_state(lake)
    _backfill_pages(
        data,
        lambda pages_dir, checkpoint: start_change_stream(
            spark,
            pages_dir,
            lake.state,
            lake.bronze,
            decisions_dir,
            lake.rejected_entries,
            checkpoint,
        ),
    )
    return spark.read.parquet(decisions_dir).select(*ENTRY_COLUMNS, "decision")


def stream_fetch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages through the progress monitor and read its final table."""
    data = Dataset(spark, data_dir)
    progress_dir = create_scratch_dir(spark, "progress")
    _backfill_pages(
        data,
        lambda pages_dir, checkpoint: start_progress_stream(
            spark, pages_dir, progress_dir, checkpoint
        ),
    )
    return TableSet(spark, progress_dir).read(PROGRESS_TABLE)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into silver and read it back."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    _backfill_lines(
        data,
        lambda bronze_dir, checkpoint: start_silver_stream(
            spark, bronze_dir, lake.silver, lake.refused_lines, checkpoint
        ),
    )
    text_cols = ["title", "summary", "news_site"]
    return read_silver(spark, lake.silver).select(
        *SILVER_PARTITIONS, "id", *text_cols, *PARSED_TIME_COLUMNS
    )


def stream_trends_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into daily topic counts and read the final table."""
    data = Dataset(spark, data_dir)
    trends_dir = create_scratch_dir(spark, "trends")
    _backfill_lines(
        data,
        lambda bronze_dir, checkpoint: start_trend_stream(
            spark, bronze_dir, trends_dir, checkpoint
        ),
    )
    return TableSet(spark, trends_dir).read("trends_daily", TRENDS_DAILY)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming upsert of the raw lines into the content fact table and read the result."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    max_existing_key = data.restore_warehouse(lake, *CONTENT_STAR_TABLES).highest_key(
        "content_key"
    )
    _backfill_lines(
        data,
        lambda bronze_dir, checkpoint: start_fact_stream(
            spark, bronze_dir, lake.warehouse, checkpoint
        ),
    )
    tables = Warehouse(spark, lake.warehouse).star()
    facts = with_dimension_names(
        tables["fact_content"], tables["dim_topic"], tables["dim_source"]
    )
    # Existing surrogate keys never change, and new keys exceed the previous maximum.
    key = F.col("content_key")
    existing_key = F.when(key <= max_existing_key, key)
    value_cols = [
        "date_key",
        "news_site",
        "topic_name",
        "title",
        "keyword_list",
        "entities",
    ]
    return facts.select(
        "content_type", "id_content", key, existing_key.alias("stored_key"), *value_cols
    )


def _backfill_pages(data: Dataset, start_streams: StreamStarter) -> None:
    pages_dir = create_scratch_dir(data.spark, "pages")

    def write_batch(pages: DataFrame) -> None:
        pages.write.mode("append").parquet(pages_dir)

    _backfill(
        data.table("feed_pages"),
        "page_id",
        write_batch,
        partial(start_streams, pages_dir),
    )


def _backfill_lines(data: Dataset, start_streams: StreamStarter) -> None:
    bronze = Bronze(data.spark, create_scratch_dir(data.spark, "bronze"))
    lines = data.table("bronze_lines")
    _backfill(
        lines, "batch_id", bronze.land_backlog, partial(start_streams, bronze.root)
    )


def _backfill(
    rows: DataFrame,
    order_col: str,
    write_batch: Callable[[DataFrame], None],
    start_streams: Callable[[str], list[StreamingQuery]],
) -> None:
    checkpoint = create_scratch_dir(rows.sparkSession, "checkpoint")
    quantiles = [i / NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)]
    boundaries = rows.agg(F.percentile_approx(order_col, quantiles)).first()[0] or []
    for lower_bound, upper_bound in pairwise([None, *sorted(set(boundaries)), None]):
        batch = (
            rows if lower_bound is None else rows.filter(F.col(order_col) > lower_bound)
        )
        write_batch(
            batch
            if upper_bound is None
            else batch.filter(F.col(order_col) <= upper_bound)
        )
        await_streams(start_streams(checkpoint))
