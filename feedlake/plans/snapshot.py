"""Store one snapshot of the feed's metadata document per run date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.log import log_event
from feedlake.operators.metadata import daily_snapshots
from feedlake.schemas import SNAPSHOTS
from feedlake.session import get_shuffle_partitions
from feedlake.sources import files
from feedlake.sources.landing import read_feed_info


def run_snapshot(
    spark: SparkSession,
    feed_info: str,
    snapshots: str,
    since: date | None = None,
    until: date | None = None,
) -> None:
    """Write the latest valid document for each run date, overwriting only those partitions.

    An existing snapshot is never overwritten by an invalid or older document.
    """
    incoming = daily_snapshots(read_feed_info(spark, feed_info, since, until))
    existing = read_snapshots(spark, snapshots)
    existing_fetch_ids = existing.select(
        "ingestion_date", F.col("fetch_id").alias("held")
    )
    is_newer = F.isnull("held") | (F.col("fetch_id") > F.col("held"))
    updates = (
        incoming.join(existing_fetch_ids, "ingestion_date", "left")
        .filter(is_newer)
        .drop("held")
    )
    # Each date is written to its own file, so the cost depends on file count rather than data size.
    repartitioned = updates.repartition(get_shuffle_partitions(spark))
    files.overwrite_partitions(repartitioned, snapshots, ["ingestion_date"])
    log_event("snapshot_finished", snapshots=snapshots)


def read_snapshots(spark: SparkSession, snapshots: str) -> DataFrame:
    """Read the stored snapshots, returning an empty DataFrame if none exist yet."""
    return files.read_if_present(spark, snapshots, SNAPSHOTS)
