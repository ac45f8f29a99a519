"""Recover changes that are recorded in the ingest state but were never written to the lake."""

from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.errors import MissingInputError
from feedlake.log import log_event
from feedlake.operators.changes import classify_changes
from feedlake.operators.endpoints import union_endpoints
from feedlake.operators.ingest_audits import find_state_mismatches
from feedlake.operators.lines import parse_valid_lines
from feedlake.operators.pages import ARRIVAL_ORDER
from feedlake.operators.tables import union_all
from feedlake.plans.extract import (
    STATE_TABLE,
    BatchSpec,
    extract_pages,
    retry_failed_extract,
)
from feedlake.schemas import INGEST_STATE, STATE_KEY
from feedlake.sources.bronze import BACKLOG_RUN, Bronze
from feedlake.sources.scratch import materialize
from feedlake.sources.silver import read_silver_tables
from feedlake.sources.table_set import TableSet

MISSING_TABLE = "missing_items"

_ITEM_VERSION_COLUMNS = ["content_type", "id", "updated_at_ts"]


def recover_lost_changes(
    spark: SparkSession,
    pages: str,
    state: str,
    bronze: str,
    silver: str | Iterable[str],
    quarantine: str,
) -> DataFrame:
    """Rebuild the ingest state from bronze and silver, then re-extract all pages against it.

    The rebuilt state is only published together with that extract. Items whose recorded version is
    also absent from the pages are published as ``missing_items`` so they can be refetched.

    Returns one row per item with a ``finding`` or any ``landed_lines``. ``recovered_lines`` counts
    the landed lines that would have been skipped without the repair, and ``still_missing`` flags
    items that could not be recovered.
    """
    tables = TableSet(spark, state)
    bronze_store = Bronze(spark, bronze)
    retry_failed_extract(pages, tables, bronze_store, quarantine)
    original_state = tables.read(STATE_TABLE, INGEST_STATE)
    rebuilt_state = tables.write(
        STATE_TABLE, _rebuild_state_from_lake(bronze_store, silver, tables.version + 1)
    )
    decisions = extract_pages(
        pages, tables, bronze_store, quarantine, BatchSpec(job="recovery")
    ).decisions

    findings = find_state_mismatches(
        original_state, rebuilt_state.toDF(*_ITEM_VERSION_COLUMNS)
    )
    report = _build_recovery_report(
        findings, decisions, original_state, tables.read(STATE_TABLE, INGEST_STATE)
    )
    report = materialize(report, "recovery")
    missing_items = report.filter("still_missing")
    tables.write(
        MISSING_TABLE,
        missing_items.select(*STATE_KEY, "stored_updated_at", "final_updated_at"),
    )
    tables.publish()
    log_event("lost_changes_recovered", state=state, version=tables.version)
    return report


def _rebuild_state_from_lake(
    bronze: Bronze, silver: str | Iterable[str], next_batch_id: int
) -> DataFrame:
    """Return each item's latest update time, excluding lines from a failed batch being retried."""
    is_committed = (F.col("batch_id") != next_batch_id) | (
        F.col("run_id") == BACKLOG_RUN
    )
    layers = [parse_valid_lines(bronze.read().filter(is_committed))]
    with suppress(MissingInputError):
        layers.append(union_endpoints(read_silver_tables(bronze.spark, silver)))
    by_item = union_all(
        layer.select(*_ITEM_VERSION_COLUMNS) for layer in layers
    ).groupBy("content_type", "id")
    return by_item.agg(F.max("updated_at_ts")).toDF(*INGEST_STATE.names)


def _build_recovery_report(
    findings: DataFrame,
    decisions: DataFrame,
    original_state: DataFrame,
    final_state: DataFrame,
) -> DataFrame:
    is_landed = (F.col("decision") != "skipped").alias("landed")
    entries = decisions.select(*STATE_KEY, *ARRIVAL_ORDER, "updated_at", is_landed)
    landed_lines = classify_changes(entries, original_state).filter("landed")
    version_struct = F.struct("updated_at")
    events = union_all(
        [
            findings.select(*STATE_KEY, "finding"),
            landed_lines.select(*STATE_KEY, "decision"),
            original_state.select(*STATE_KEY, version_struct.alias("stored")),
            final_state.select(*STATE_KEY, version_struct.alias("final")),
        ]
    )
    item_stats = events.groupBy("endpoint", "item_id").agg(
        F.max("finding").alias("finding"),
        F.count("decision").alias("landed_lines"),
        F.count_if(F.col("decision") == "skipped").alias("recovered_lines"),
        F.max("stored").alias("stored"),
        F.max("final").alias("final"),
    )
    before, after = F.col("stored"), F.col("final")
    affected_items = item_stats.filter(
        F.col("finding").isNotNull() | (F.col("landed_lines") > 0)
    )
    return affected_items.withColumns(
        {
            "stored_updated_at": before["updated_at"],
            "final_updated_at": after["updated_at"],
            "still_missing": before.isNotNull() & (after.isNull() | (after < before)),
        }
    ).drop("stored", "final")
