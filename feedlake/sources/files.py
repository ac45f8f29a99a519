"""File system and I/O helpers that supplement the DataFrame reader and writer APIs."""

import re
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def get_file_system(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = get_file_system(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = get_file_system(spark, location)
    return fs.getContentSummary(path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, path = get_file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def glob_alternation(values: Iterable[object]) -> str:
    """Build a ``{a,b,...}`` glob expression that matches any of the values."""
    return "{" + ",".join(map(str, values)) + "}"


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last ``glob`` match, if any, without fetching the others from the JVM."""
    fs, path = get_file_system(spark, pattern)
    matches = fs.globStatus(path)
    return matches[-1].getPath().toString() if matches else None


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file or a directory with non-hidden entries."""
    fs, path = get_file_system(spark, location)
    _, data_glob = get_file_system(spark, f"{location}/[^_.]*")
    return fs.isFile(path) or bool(fs.globStatus(data_glob))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = get_file_system(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_if_absent(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small text file. Return False if it already exists."""
    fs, path = get_file_system(spark, location)
    _, temp_path = get_file_system(
        spark, re.sub(r"[^/]+$", f".{uuid.uuid4().hex}", location)
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.exists(path) and fs.rename(temp_path, path):
        return True
    fs.delete(temp_path, False)
    return False


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def read_if_present(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has no data yet."""
    if not has_data(spark, location):
        return create_empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(location)


def build_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that includes files older than Spark's default one-week limit."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def overwrite_partitions(
    rows: DataFrame,
    location: str,
    partition_by: list[str],
    file_format: str = "parquet",
) -> None:
    """Dynamically overwrite the partitions present in ``rows``, leaving the others unchanged."""
    writer = rows.write.format(file_format).partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(location)


def write_batch(rows: DataFrame, location: str, batch_id: int) -> DataFrame:
    """Write or overwrite one batch partition of a Parquet table and read it back."""
    batch_path = f"{location}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(batch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(batch_path)
