"""Streaming jobs that consume response pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.changes import (
    filter_changed_entries,
    classify_entries,
    get_state_updates,
)
from feedlake.operators.pages import (
    compute_fetch_progress,
    rejected_entries,
    explode_entries_with_payload,
)
from feedlake.plans.extract import STATE_TABLE, BatchSpec, reserve_batch
from feedlake.schemas import INGEST_STATE, STATE_KEY
from feedlake.session import run_concurrently
from feedlake.sources.bronze import Bronze
from feedlake.sources.files import write_batch
from feedlake.sources.landing import stream_pages
from feedlake.sources.scratch import materialized
from feedlake.sources.table_set import TableSet
from feedlake.streaming.batches import Pace, publish_batches

PROGRESS_TABLE = "fetch_progress"


def start_change_stream(
    spark: SparkSession,
    pages: str,
    state: str,
    bronze: str,
    decisions: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> list[StreamingQuery]:
    """Extract changes from incoming pages in ``page_id`` order and log each decision to a table.

    Uses the batch extract's state table instead of Spark's per-key state store, so either job can
    resume from the other and entries for a hot key, such as a live article, are still spread across
    tasks. As in the batch job, changes are written to bronze before the state is committed.
    """

    def extract_batch(tables: TableSet, batch_df: DataFrame) -> None:
        reserve_batch(tables, BatchSpec(job="change stream"))
        batch_id = tables.version + 1
        state_df = tables.read(
            STATE_TABLE, INGEST_STATE, matching=batch_df.select(*STATE_KEY)
        )
        with materialized(
            spark, classify_entries(batch_df, state_df), "decisions"
        ) as classified_df:
            changed_df = filter_changed_entries(classified_df)
            run_concurrently(
                spark,
                [
                    partial(Bronze(spark, bronze).land_changes, changed_df, batch_id),
                    partial(
                        write_batch, classified_df.drop("line"), decisions, batch_id
                    ),
                    partial(
                        write_batch, rejected_entries(batch_df), quarantine, batch_id
                    ),
                    partial(
                        tables.patch,
                        STATE_TABLE,
                        get_state_updates(changed_df),
                        STATE_KEY,
                    ),
                ],
            )

    entries_df = explode_entries_with_payload(
        stream_pages(spark, pages, pace.files_per_batch)
    )
    open_state = partial(TableSet, spark, state)
    return [publish_batches(entries_df, open_state, extract_batch, checkpoint, pace)]


def start_progress_stream(
    spark: SparkSession, pages: str, progress: str, checkpoint: str, pace: Pace = Pace()
) -> list[StreamingQuery]:
    """Maintain the ``fetch_progress`` table, with one row per endpoint and ten-minute window."""

    def overwrite_table(tables: TableSet, batch_df: DataFrame) -> None:
        tables.write(PROGRESS_TABLE, batch_df)

    counts_df = compute_fetch_progress(stream_pages(spark, pages, pace.files_per_batch))
    open_tables = partial(TableSet, spark, progress)
    return [
        publish_batches(
            counts_df, open_tables, overwrite_table, checkpoint, pace, "complete"
        )
    ]
