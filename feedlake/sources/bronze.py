"""Bronze layer: the full payload of every new or changed item, stored as JSON Lines.

    <root>/endpoint=articles/ingestion_date=2024-05-30/run_id=.../batch_id=7/part-*.txt

Each write is one batch and overwrites only its own partitions. Retries are therefore idempotent,
and neither a second run on the same date nor late-arriving pages remove existing data.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators.tables import distinct_dates
from feedlake.session import run_concurrently
from feedlake.skew import by_folder
from feedlake.sources import files
from feedlake.sources.journal import Journal

_PARTITION_COLUMNS = ["endpoint", "ingestion_date", "run_id", "batch_id"]

# Run ID for historical records fetched before this data lake existed.
BACKLOG_RUN = "backlog"


class Bronze:
    """Reader and writer for the JSON Lines files under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def land(self, lines_df: DataFrame) -> list[date]:
        """Write ``BRONZE`` rows, record their ingestion dates in the journal and return the dates.

        Large partitions are split across multiple tasks.
        """
        dates, repartitioned_df = run_concurrently(
            self.spark,
            [
                partial(distinct_dates, lines_df, "ingestion_date"),
                partial(
                    by_folder,
                    lines_df.select(*schemas.BRONZE.names),
                    _PARTITION_COLUMNS,
                ),
            ],
        )
        if dates:
            files.overwrite_partitions(
                repartitioned_df, self.root, _PARTITION_COLUMNS, "text"
            )
            Journal(self.spark, self.root).record(dates)
        return dates

    def land_changes(self, changed_df: DataFrame, batch_id: int) -> list[date]:
        """Write changed entries as one batch, using each page's run date as the ingestion date."""
        partition_values = {
            "ingestion_date": F.col("run_date"),
            "batch_id": F.lit(batch_id),
        }
        return self.land(changed_df.withColumns(partition_values))

    def land_backlog(self, lines_df: DataFrame) -> None:
        """Write ``BRONZE_BACKLOG`` rows, which are not associated with an extract run."""
        self.land(lines_df.withColumn("run_id", F.lit(BACKLOG_RUN)))

    def read(self) -> DataFrame:
        """Read all bronze records."""
        return self._read("endpoint=*")

    def read_dates(
        self, dates: Iterable[date], batch_id: int | None = None
    ) -> DataFrame:
        """Read the given ingestion dates, optionally for one batch, without listing other dates.

        Missing date partitions are ignored for each endpoint.
        """
        pattern = f"endpoint=*/ingestion_date={files.glob_alternation(dates)}"
        return self._read(
            pattern if batch_id is None else f"{pattern}/*/batch_id={batch_id}"
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read bronze files as a streaming DataFrame."""
        return files.build_stream_reader(
            self.spark, schemas.BRONZE, files_per_batch
        ).text(self.root)

    def _read(self, pattern: str) -> DataFrame:
        paths = files.glob(self.spark, f"{self.root}/{pattern}")
        if not paths:
            return files.create_empty_dataframe(self.spark, schemas.BRONZE)
        lines_df = (
            self.spark.read.schema(schemas.BRONZE)
            .option("basePath", self.root)
            .text(paths)
        )
        # Spark stores an empty partition value as null.
        return lines_df.fillna({"run_id": ""})
