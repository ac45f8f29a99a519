"""Silver layer: every ingested version of every item, stored as typed Parquet.

A silver location is either a single table partitioned by content type and ingestion date, as
written by this library, or a path template such as ``history/silver_{endpoint}`` that resolves to
one table per endpoint. Per-endpoint tables may have different schemas.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.errors import MissingInputError
from feedlake.schemas import ENDPOINTS, SILVER
from feedlake.session import run_concurrently
from feedlake.sources import files

SILVER_PARTITIONS = ["content_type", "ingestion_date"]


def write_silver(rows: DataFrame, location: str) -> None:
    """Overwrite the silver partitions present in ``rows``."""
    files.overwrite_partitions(rows, location, SILVER_PARTITIONS)


def read_silver(spark: SparkSession, location: str) -> DataFrame:
    """Read this library's silver table with the ``SILVER`` schema; a missing table is empty."""
    return files.read_if_present(spark, location, SILVER)


def read_silver_dates(
    spark: SparkSession, location: str, dates: Iterable[date]
) -> DataFrame:
    """Read the given ingestion dates without listing other date partitions."""
    date_glob = files.glob_alternation(dates)
    paths = files.glob(spark, f"{location}/content_type=*/ingestion_date={date_glob}")
    if not paths:
        raise MissingInputError(f"no silver data for {date_glob} at {location}")
    return spark.read.schema(SILVER).option("basePath", location).parquet(*paths)


def read_silver_tables(
    spark: SparkSession,
    locations: str | Iterable[str],
    endpoints: Sequence[str] = ENDPOINTS,
) -> list[DataFrame]:
    """Read all dates of each table, including ``content_type``. Missing tables are skipped.

    Raises ``MissingInputError`` if no location contains silver data.
    """
    locations = [locations] if isinstance(locations, str) else list(locations)

    def read_table(location: str, endpoint: str | None) -> DataFrame | None:
        if not files.has_data(spark, location):
            return None
        if endpoint is None:
            return read_silver(spark, location).filter(
                F.col("content_type").isin(*endpoints)
            )
        df = spark.read.option("mergeSchema", True).parquet(location)
        return df.withColumn("content_type", F.lit(endpoint))

    readers = []
    for location in locations:
        if "{endpoint}" in location:
            readers += [
                partial(read_table, location.replace("{endpoint}", e), e)
                for e in endpoints
            ]
        else:
            readers.append(partial(read_table, location, None))
    tables = [df for df in run_concurrently(spark, readers) if df is not None]
    if not tables:
        raise MissingInputError(f"no silver data at {', '.join(locations)}")
    return tables


def read_layouts(
    spark: SparkSession, location: str
) -> dict[tuple[str, ...], DataFrame]:
    """Read a directory whose conflicting partition layouts prevent Spark from loading it directly.

    Returns one DataFrame per layout, keyed by its partition column names.
    """
    if not files.exists(spark, location):
        raise MissingInputError(f"no silver folder at {location}")
    file_reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    fs, path = files.get_file_system(spark, location)
    depth = fs.makeQualified(path).toString().count("/") + 1
    segments = F.split("path", "/")
    partition_dirs = F.slice(segments, depth + 1, F.size(segments) - depth - 1)
    layout = F.transform(
        partition_dirs, lambda segment: F.substring_index(segment, "=", 1)
    )
    layouts = file_reader.load(location).select(layout).distinct().collect()

    def read_layout(columns: list[str]) -> DataFrame:
        pattern = "/".join(
            [location, *(f"{column}=*" for column in columns), "[^_.]*.parquet"]
        )
        return spark.read.options(basePath=location, mergeSchema=True).parquet(pattern)

    return {tuple(columns): read_layout(columns) for (columns,) in sorted(layouts)}
