"""Incremental extract that loads landed pages into bronze and advances the ingest state.

The batch ID is the next state version, and the state is published last. After a failure, the same
entries are therefore still detected as changed, and the retry overwrites the partial output. This
requires the ID to refer to the same pages, so a job reserves it before writing any output.
"""

import json
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedlake.errors import UnfinishedBatchError
from feedlake.log import log_event
from feedlake.operators import changes
from feedlake.operators.pages import (
    limit_entries_per_crawl,
    rejected_entries,
    explode_entries_with_payload,
)
from feedlake.schemas import INGEST_STATE, STATE_KEY
from feedlake.session import run_concurrently
from feedlake.sources import files
from feedlake.sources.bronze import Bronze
from feedlake.sources.landing import read_pages
from feedlake.sources.scratch import materialize, materialized
from feedlake.sources.table_set import TableSet

STATE_TABLE = "ingest_state"


class BatchSpec(NamedTuple):
    """Batch parameters: the run date range, an entry ``limit`` for trial runs, and the owning job."""

    since: date | None = None
    until: date | None = None
    limit: int | None = None
    job: str = "extract"


class ExtractResult(NamedTuple):
    """The classification of each valid entry, and the counters per run and endpoint."""

    decisions: DataFrame
    counters: DataFrame


def run_extract(
    spark: SparkSession,
    pages: str,
    state: str,
    bronze: str,
    quarantine: str,
    since: date | None = None,
    until: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Extract the pages for a range of run dates, and return each run's counters.

    ``limit`` caps the number of entries per run and endpoint, for trial runs. Any incomplete
    extract with different batch parameters is retried first.
    """
    state_store = TableSet(spark, state)
    bronze_store = Bronze(spark, bronze)
    batch = BatchSpec(since, until, limit)
    if get_pending_batch(state_store) != batch:
        retry_failed_extract(pages, state_store, bronze_store, quarantine)
    return extract_pages(pages, state_store, bronze_store, quarantine, batch).counters


def extract_pages(
    pages: str,
    state: TableSet,
    bronze: Bronze,
    quarantine: str,
    batch: BatchSpec = BatchSpec(),
) -> ExtractResult:
    """Write the batch's new and changed entries to bronze, then create or advance the state."""
    batch_id = state.version + 1
    landed_pages = read_pages(state.spark, pages, batch.since, batch.until)
    raw_entries = explode_entries_with_payload(landed_pages)
    if batch.limit is not None:
        raw_entries = limit_entries_per_crawl(raw_entries, batch.limit).drop(
            "arrival_no"
        )

    def classify(entries: DataFrame) -> DataFrame:
        stored = state.read(
            STATE_TABLE, INGEST_STATE, matching=entries.select(*STATE_KEY)
        )
        return materialize(changes.classify_entries(entries, stored), "decisions")

    with materialized(state.spark, raw_entries, "entries") as entries:
        reserve_batch(state, batch)
        write_rejected = partial(
            files.write_batch, rejected_entries(entries), quarantine, batch_id
        )
        rejected, classified = run_concurrently(
            state.spark, [write_rejected, partial(classify, entries)]
        )

    changed = changes.filter_changed_entries(classified)
    dates = bronze.land_changes(changed, batch_id)
    if dates:
        state.patch(STATE_TABLE, changes.get_state_updates(changed), STATE_KEY)
    state.publish()
    log_event(
        "extract_finished", batch_id=batch_id, dates=len(dates), bronze=bronze.root
    )
    lines = bronze.read_dates(dates, batch_id)
    return ExtractResult(
        classified, changes.ingest_counts(landed_pages, rejected, classified, lines)
    )


def retry_failed_extract(
    pages: str, state: TableSet, bronze: Bronze, quarantine: str
) -> None:
    """Retry the extract that reserved the next batch ID but never published, if any."""
    pending_batch = get_pending_batch(state)
    if pending_batch and pending_batch.job == BatchSpec().job:
        log_event(
            "finishing_failed_extract",
            since=pending_batch.since,
            until=pending_batch.until,
        )
        extract_pages(pages, state, bronze, quarantine, pending_batch)


def reserve_batch(state: TableSet, batch: BatchSpec) -> None:
    """Reserve the next batch ID, or raise ``UnfinishedBatchError`` if another batch holds it."""
    files.create_text_if_absent(
        state.spark, _reservation_path(state), json.dumps(batch, default=str)
    )
    pending_batch = get_pending_batch(state)
    if pending_batch != batch:
        raise UnfinishedBatchError(
            f"batch {state.version + 1} was begun by the {pending_batch.job}; run that to its end first"
        )


def get_pending_batch(state: TableSet) -> BatchSpec | None:
    """Return the unpublished batch reserved for the next state version, if any."""
    if not files.exists(state.spark, _reservation_path(state)):
        return None
    since, until, limit, job = json.loads(
        files.read_text(state.spark, _reservation_path(state))
    )
    return BatchSpec(
        *(day and date.fromisoformat(day) for day in (since, until)), limit, job
    )


def _reservation_path(state: TableSet) -> str:
    return f"{state.root}/_claims/{state.version + 1:010}"
