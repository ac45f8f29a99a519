"""Running this package's Python on executors, in Arrow batches of bounded size."""

import sys
from collections.abc import Callable, Iterator
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedlake import errors

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20
_SLICE_BYTES = 2**19


def prepare_workers(spark: SparkSession) -> None:
    """Send this package's code along with its tasks, so that executors need not install it.

    Also lowers the size of Arrow batches unless the session sets one: a task's working memory is
    many times its batch, and Spark's default of 64 MB is meant for narrow rows.
    """
    for module in (sys.modules[__package__], errors):
        cloudpickle.register_pickle_by_value(module)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Hand the memory that this worker has freed back to the operating system.

    A worker serves task after task, and would otherwise hold the most that it ever needed twice:
    in Arrow's own allocator and in the system's. From here on, Arrow uses the system's too.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def apply_batch_udf(
    compute: Callable[..., pa.Array | list], returns: str, *columns: Column
) -> Column:
    """Apply a function from one Arrow array per column to as many values of type ``returns``."""
    prepare_workers(SparkSession.active())
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        release_memory()
        result = compute(*arrays)
        return result if isinstance(result, pa.Array) else pa.array(result, arrow_type)

    apply.__name__ = compute.__name__
    return F.arrow_udf(apply, data_type)(*columns)


def apply_sliced_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, column: Column
) -> Column:
    """Like ``per_batch``, for a function whose working memory and result dwarf its input.

    A batch is taken some rows at a time, and each result leaves the worker before the next is made.
    """
    prepare_workers(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            rows = ceil(len(batch) * _SLICE_BYTES / max(batch.nbytes, 1))
            for start in range(0, len(batch), rows):
                release_memory()
                yield compute(batch[start : start + rows])
        release_memory()

    apply.__name__ = compute.__name__
    return F.arrow_udf(apply, DataType.fromDDL(returns))(column)


def apply_row_udf(
    compute: Callable[..., object], returns: str, *columns: Column
) -> Column:
    """Apply a function of one value per column. Structs are returned as tuples."""

    def each_row(*arrays: pa.Array) -> list:
        return list(map(compute, *(array.to_pylist() for array in arrays)))

    each_row.__name__ = compute.__name__
    return apply_batch_udf(each_row, returns, *columns)
