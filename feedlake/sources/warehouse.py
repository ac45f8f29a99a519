"""Star schema warehouse: three dimension tables and two fact tables, published atomically."""

from functools import partial

from pyspark.sql import DataFrame

from feedlake.operators.tables import conform_to_schema
from feedlake.schemas import STAR
from feedlake.session import run_concurrently
from feedlake.sources.table_set import TableSet

_SURROGATE_KEYS = ("content_key", "source_key", "topic_key")


class Warehouse(TableSet):
    """The star schema tables under ``root``. Tables that were never loaded are read as empty."""

    def table(self, name: str) -> DataFrame:
        """Read a star schema table with its declared columns."""
        return self.read(name, STAR[name])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, conforming facts and dimensions to their declared schema."""
        return super().write(name, _conform_to_star_schema(name, df))

    def patch(self, name: str, df: DataFrame, key: list[str]) -> DataFrame:
        """Upsert rows, conforming facts and dimensions to their declared schema."""
        return super().patch(name, _conform_to_star_schema(name, df), key)

    def star(self) -> dict[str, DataFrame]:
        """Return all five tables from the same version, keyed by name."""
        return {name: self.table(name) for name in STAR}

    def highest_key(self, key: str) -> int:
        """Return the high-water mark above which new surrogate keys can be assigned.

        Includes fact tables so a new dimension member cannot reuse the key of orphaned facts.
        """
        return max(
            self.high_water_mark(name, key) for name in STAR if key in STAR[name].names
        )

    def measure_keys(self) -> None:
        """Precompute the statistics for ``highest_key``, scanning each table at most once."""
        table_keys = {
            name: [k for k in _SURROGATE_KEYS if k in STAR[name].names] for name in STAR
        }
        scans = [
            partial(self.high_water_mark, n, keys[0], keys)
            for n, keys in table_keys.items()
            if keys
        ]
        run_concurrently(self.spark, scans)

    def create_views(self) -> None:
        """Register all tables as temporary views, with declared columns for star schema tables."""
        super().create_views()
        for name, df in self.star().items():
            df.createOrReplaceTempView(name)


def _conform_to_star_schema(name: str, df: DataFrame) -> DataFrame:
    return conform_to_schema(df, STAR[name], name) if name in STAR else df
