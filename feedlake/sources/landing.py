"""Landing zone readers for fetched response pages and metadata documents, one row per response.

Paths ending in ``.json`` or ``.jsonl`` are read as JSON Lines, and all others as Parquet.
"""

from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedlake import schemas
from feedlake.errors import MissingInputError
from feedlake.sources import files


def read_pages(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Read response pages for an inclusive range of run dates."""
    return _read_run_dates(spark, schemas.PAGES, location, since, until)


def read_feed_info(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Read metadata documents for an inclusive range of run dates."""
    return _read_run_dates(spark, schemas.FEED_INFO, location, since, until)


def stream_pages(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read page files as a streaming DataFrame, oldest first."""
    return _load(
        files.build_stream_reader(spark, schemas.PAGES, files_per_batch), location
    )


def _load(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    if location.rstrip("/").endswith((".json", ".jsonl")):
        # Response bodies may be malformed, but the envelope written by the fetcher must be valid.
        return reader.options(mode="FAILFAST", timeZone="UTC").json(location)
    return reader.parquet(location)


def _read_run_dates(
    spark: SparkSession,
    schema: StructType,
    location: str,
    since: date | None,
    until: date | None,
) -> DataFrame:
    if not files.last_glob_match(spark, location):
        raise MissingInputError(f"nothing is landed at {location}")
    df = _load(spark.read.schema(schema), location)
    if since:
        df = df.filter(F.col("run_date") >= F.lit(since.isoformat()).cast("date"))
    if until:
        df = df.filter(F.col("run_date") <= F.lit(until.isoformat()).cast("date"))
    return df
