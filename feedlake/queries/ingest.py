"""Queries for the extract job, its individual steps, and ingestion audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.identity import parse_id
from feedlake.functions.json_text import parse_object
from feedlake.functions.times import parse_timestamp
from feedlake.operators import changes, ingest_audits, metadata
from feedlake.operators.crawls import get_crawl_outcomes
from feedlake.operators.lines import parse_valid_lines
from feedlake.operators.pages import (
    TRIAL_ENTRY_LIMIT,
    limit_entries_per_crawl,
    explode_page_entries,
    filter_valid_entries,
)
from feedlake.operators.tables import union_all
from feedlake.plans import recovery
from feedlake.plans.chain import Lake
from feedlake.plans.extract import STATE_TABLE, run_extract
from feedlake.plans.snapshot import read_snapshots, run_snapshot
from feedlake.queries.dataset import Dataset
from feedlake.sources.bronze import Bronze
from feedlake.sources.scratch import materialize

ENTRY_COLUMNS = ["page_id", "position", "endpoint", "item_id", "updated_at"]


def page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page entry with its full payload and its key columns or reject reason."""
    entries = explode_page_entries(
        Dataset(spark, data_dir).table("feed_pages"), payload=True
    )
    identity_cols = ["endpoint", "item_id", "updated_at", "reject_reason"]
    return entries.select("page_id", "position", "run_id", *identity_cols, "payload")


def cap_per_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries within the trial extract limit for each run and endpoint."""
    limited_entries = limit_entries_per_crawl(
        explode_page_entries(Dataset(spark, data_dir).table("feed_pages"))
    )
    return limited_entries.select(
        "run_id", "endpoint", "arrival_no", "page_id", "position", "item_id"
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid entry as new, updated or skipped against the stored ingest state."""
    pages, state = Dataset(spark, data_dir).tables("feed_pages", "ingest_state")
    entries = filter_valid_entries(explode_page_entries(pages)).select(*ENTRY_COLUMNS)
    return changes.classify_changes(materialize(entries, "entries"), state)


def advance_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge page entries into the ingest state, publish it, and return it with change types."""
    data = Dataset(spark, data_dir)
    state = data.restore_state(data.new_lake())
    entries = filter_valid_entries(explode_page_entries(data.table("feed_pages")))
    merged_state = materialize(
        changes.advance_state(state.read(STATE_TABLE), entries), "state"
    )
    state.write(STATE_TABLE, merged_state.drop("change"))
    state.publish()
    return merged_state


def extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract and return the counters for each run and endpoint."""
    _, counters = _extract(Dataset(spark, data_dir))
    return counters


def extract_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial extract, limited to 300 entries per run and endpoint, and return its counters."""
    _, counters = _extract(Dataset(spark, data_dir), TRIAL_ENTRY_LIMIT)
    return counters


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract and return the lines it wrote to bronze."""
    lake, _ = _extract(Dataset(spark, data_dir))
    item = parse_object(F.col("line"), ["id", "updated_at", "title"])
    lines = Bronze(spark, lake.bronze).read().withColumn("item", item)
    return lines.select(
        "endpoint",
        parse_id(F.col("item.id")).alias("item_id"),
        parse_timestamp(F.col("item.updated_at")).alias("updated_at"),
        "ingestion_date",
        "run_id",
        "item.title",
        "line",
    )


def recover_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the state from the lake, rerun the extract, and return the recovered changes."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    data.restore_state(lake)
    data.restore_bronze(lake)
    return recovery.recover_lost_changes(
        spark,
        lake.pages,
        lake.state,
        lake.bronze,
        lake.all_silver,
        lake.rejected_entries,
    )


def metadata_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one metadata snapshot per run date and read the snapshots back."""
    lake = Dataset(spark, data_dir).new_lake()
    run_snapshot(spark, lake.feed_info, lake.snapshots)
    return read_snapshots(spark, lake.snapshots).select(
        "ingestion_date", "fetch_id", "payload"
    )


def site_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites added to or removed from the feed between consecutive snapshots."""
    feed_info = Dataset(spark, data_dir).table("feed_info")
    return metadata.site_list_changes(metadata.daily_snapshots(feed_info))


def unlisted_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that had rows ingested while missing from the feed's site list."""
    data = Dataset(spark, data_dir)
    return metadata.find_unlisted_sites(
        data.silver(), metadata.daily_snapshots(data.table("feed_info"))
    )


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit pagination per run and endpoint: completed, interrupted, looped or never started."""
    return get_crawl_outcomes(Dataset(spark, data_dir).table("feed_pages"))


def silent_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose text changed without a change to their update timestamp."""
    return ingest_audits.find_unversioned_edits(
        Dataset(spark, data_dir).table("feed_pages")
    )


def state_lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose ingest state does not match the data in bronze and silver."""
    data = Dataset(spark, data_dir)
    return ingest_audits.find_state_mismatches(
        data.table("ingest_state"), _read_lake_rows(data)
    )


def ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with no ingested rows for an endpoint or for the entire feed."""
    return ingest_audits.find_ingestion_gaps(_read_lake_rows(Dataset(spark, data_dir)))


def _read_lake_rows(data: Dataset) -> DataFrame:
    return union_all([data.silver(), parse_valid_lines(data.table("bronze_lines"))])


def _extract(data: Dataset, limit: int | None = None) -> tuple[Lake, DataFrame]:
    lake = data.new_lake()
    data.restore_state(lake)
    locations = (lake.pages, lake.state, lake.bronze, lake.rejected_entries)
    return lake, run_extract(data.spark, *locations, limit=limit)
