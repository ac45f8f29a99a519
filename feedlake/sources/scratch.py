"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedlake.errors import ConfigurationError
from feedlake.session import is_local_mode
from feedlake.sources.files import get_file_system


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedlake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    scratch_dir = (
        f"{get_checkpoint_root(spark).rstrip('/')}/feedlake-{label}-{uuid.uuid4().hex}"
    )
    fs, path = get_file_system(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet for reuse, so each consumer scans only the columns it needs."""
    spark = rows.sparkSession
    return _write_and_read(spark, rows, create_scratch_dir(spark, label))


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on context exit, for long-running applications."""
    scratch_dir = create_scratch_dir(spark, label)
    try:
        yield _write_and_read(spark, rows, scratch_dir)
    finally:
        fs, path = get_file_system(spark, scratch_dir)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to keep plan size and recovery cost bounded across iterations."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_checkpoint_root(rows.sparkSession))
    return rows.checkpoint()


def _write_and_read(
    spark: SparkSession, rows: DataFrame, scratch_dir: str
) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
