"""Keeping an expensive expression from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An expression referenced inside a higher-order function's lambda would otherwise be
    re-evaluated for every array element.
    """
    return F.transform(F.array(value), body)[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column behind a predicate pushdown barrier so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse a JSON document once per field tested. Filters on a generator's output column cannot be
    pushed below the generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
