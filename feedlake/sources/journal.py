"""Journal of the ingestion dates written to a layer, so downstream jobs need not list its files.

    <layer>/_journal/0000000007

Each entry is a small, sequentially numbered file listing the dates of one completed write.
Consumers store the number of the last entry they processed as their offset.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from feedlake.sources import files


class Journal:
    """Journal for the layer under ``root``, which is partitioned by endpoint and ingestion date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def position(self) -> int:
        """Return the offset of the latest entry, or 0 if the journal is empty."""
        latest_path = files.last_glob_match(self.spark, f"{self.root}/_journal/[0-9]*")
        return int(latest_path.rpartition("/")[2]) if latest_path else 0

    def record(self, dates: Iterable[date]) -> None:
        """Append an entry listing the dates that were written, if any."""
        text = " ".join(map(str, dates))
        while text and not files.create_text_if_absent(
            self.spark, self._entry(self.position() + 1), text
        ):
            continue

    def news(self, last_offset: int | None) -> tuple[list[date], int]:
        """Return the dates written after ``last_offset``, and the current offset.

        If ``last_offset`` is None, return every date that has a partition, journaled or not.
        """
        current_offset = self.position()
        if last_offset is None:
            date_glob = "*"
        else:
            entry_paths = map(self._entry, range(last_offset + 1, current_offset + 1))
            texts = (
                files.read_text(self.spark, entry_path) for entry_path in entry_paths
            )
            date_glob = files.glob_alternation(
                {day for text in texts for day in text.split()}
            )
        paths = files.glob(self.spark, f"{self.root}/*=*/ingestion_date={date_glob}")
        return (
            sorted({date.fromisoformat(p.rpartition("=")[2]) for p in paths}),
            current_offset,
        )

    def _entry(self, offset: int) -> str:
        return f"{self.root}/_journal/{offset:010}"
