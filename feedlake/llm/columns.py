"""Shared column expressions for the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.binding import let, with_column_no_pushdown


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def digest(*values: Column) -> Column:
    """Return a 128-bit hash of the values for use as a join or grouping key."""
    return F.struct(
        *(F.xxhash64(F.lit(field), *values).alias(field) for field in ("high", "low"))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns with the same names."""
    temp_column = unique_column_name(df, "result")
    struct_df = with_column_no_pushdown(df, temp_column, struct_expr)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single Spark call."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles on each pass, giving O(n log n) time. Appending to an array one element at
    a time would be O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), array, scan_step)

    return let(values, scan)
