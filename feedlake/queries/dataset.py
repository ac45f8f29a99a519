"""A feed's data at every pipeline stage, exported to one directory as ``<table>.parquet``.

``feed_pages``, ``feed_info``    landed fetcher output that has not been extracted yet
``ingest_state``                 the ingest state before those pages are extracted
``bronze_lines``                 raw lines not yet loaded into silver
``silver_<endpoint>``            all ingested versions of each item
``dim_*``, ``fact_*``            the warehouse tables as of the last load
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas
from feedlake.operators.endpoints import union_endpoints, union_with_lists
from feedlake.operators.enrich import with_time_buckets, with_topic
from feedlake.operators.versions import get_latest_versions
from feedlake.plans.chain import Lake
from feedlake.plans.extract import STATE_TABLE
from feedlake.sources.bronze import Bronze
from feedlake.sources.scratch import create_scratch_dir
from feedlake.sources.silver import read_silver_tables
from feedlake.sources.table_set import TableSet
from feedlake.sources.warehouse import Warehouse

_SCHEMAS = {
    "feed_pages": schemas.PAGES,
    "feed_info": schemas.FEED_INFO,
    "ingest_state": schemas.INGEST_STATE,
    "bronze_lines": schemas.BRONZE_BACKLOG,
    **schemas.STAR,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in ``folder`` and initializes a lake's layers from them."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a non-silver table with its declared schema."""
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Read the named tables, in the given order."""
        return [self.table(name) for name in names]

    @property
    def silver_location(self) -> str:
        """Path template for the silver tables, in the format that jobs accept."""
        return self.path("silver_{endpoint}")

    def silver(self) -> DataFrame:
        """Read and union the silver tables of all endpoints."""
        return union_endpoints(read_silver_tables(self.spark, self.silver_location))

    def items(self, *columns: str) -> DataFrame:
        """Return the latest version of each item with the given columns."""
        return get_latest_versions(self.silver(), columns)

    def described_items(self, *columns: str) -> DataFrame:
        """Return each item with its site, title, topic, time buckets and any extra ``columns``."""
        items = self.items("published_at", "news_site", "title", *columns)
        return with_topic(with_time_buckets(items))

    def items_with_lists(self, *array_columns: str) -> DataFrame:
        """Return each article and blog with its site, time buckets and the given array columns."""
        tables = read_silver_tables(
            self.spark, self.silver_location, ("articles", "blogs")
        )
        items = get_latest_versions(
            union_with_lists(tables), ["published_at", "news_site", *array_columns]
        )
        return with_time_buckets(items)

    def new_lake(self) -> Lake:
        """Create an empty scratch lake that uses this dataset's landing data and silver history."""
        return Lake.under(
            create_scratch_dir(self.spark, "lake"),
            pages=self.path("feed_pages"),
            feed_info=self.path("feed_info"),
            silver_history=(self.silver_location,),
        )

    def restore_state(self, lake: Lake) -> TableSet:
        """Publish the ingest state to a lake without copying the data."""
        state = TableSet(self.spark, lake.state)
        self._adopt(state, [STATE_TABLE])
        return state

    def restore_warehouse(self, lake: Lake, *names: str) -> Warehouse:
        """Publish the named warehouse tables (default: all) to a lake without copying the data."""
        warehouse = Warehouse(self.spark, lake.warehouse)
        self._adopt(warehouse, names or list(schemas.STAR))
        return warehouse

    def restore_bronze(self, lake: Lake) -> None:
        """Write the raw lines to a lake's bronze layer."""
        Bronze(self.spark, lake.bronze).land_backlog(self.table("bronze_lines"))

    def _adopt(self, tables: TableSet, names: Sequence[str]) -> None:
        for name in names:
            tables.adopt(name, self.path(name), _SCHEMAS[name])
        tables.publish()
