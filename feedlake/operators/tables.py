"""Utilities for validating, combining and comparing tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.errors import ConstraintError, MissingColumnError
from feedlake.sources.scratch import materialize


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def create_lookup_table(
    spark: SparkSession, values: Iterable, column: str
) -> DataFrame:
    """Put constants in ``column`` with a zero-based ``number``, so reports can include zero counts."""
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(F.posexplode(F.lit(list(values))).alias("number", column))


def distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Collect a non-null date column's sorted distinct values; low cardinality makes this safe."""
    return sorted(day for (day,) in rows.select(column).distinct().collect())


def require_columns(rows: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Select the required columns, or raise ``MissingColumnError`` listing the missing ones."""
    available = rows.columns
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnError(
            f"{table} lacks the required columns: {', '.join(missing)}"
        )
    return rows.select(*columns)


def conform_to_schema(rows: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast columns to match ``schema``. All of its columns must be present."""
    selected = require_columns(rows, schema.names, table)
    return selected.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )


def require_unique(rows: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise ``ConstraintError`` with an example if any key is duplicated."""
    duplicate = (
        rows.groupBy(*key).count().filter(F.col("count") > 1).select(*key).first()
    )
    if duplicate:
        raise ConstraintError(
            f"{table} holds the key {duplicate.asDict()} more than once"
        )


def compute_row_digests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, digest)`` for each row, with a 128-bit digest for later comparisons."""

    def hash_rows(name: str, rows: DataFrame) -> DataFrame:
        columns = sorted(rows.columns)
        # The hash skips nulls, so their positions are hashed as well.
        values = F.struct(*columns, *(F.isnull(column) for column in columns))
        halves = [
            F.xxhash64(F.lit(half), values).alias(half) for half in ("high", "low")
        ]
        return rows.select(
            F.lit(name).alias("table_name"), F.struct(*halves).alias("digest")
        )

    return union_all(hash_rows(name, rows) for name, rows in tables.items())


def compare_digests(
    before: DataFrame, after: DataFrame, table_names: Iterable[str]
) -> DataFrame:
    """Compare two ``compute_row_digests`` results for the named tables, including empty tables.

    ``rows_removed`` and ``rows_added`` count the rows found on only one side, including extra
    duplicates. Row counts and checksums are compared first, without shuffling the digests. Only
    mismatched tables are read again and shuffled for a row-level comparison.
    """
    signed_digests = union_all(
        [before.withColumn("sign", F.lit(-1)), after.withColumn("sign", F.lit(1))]
    )
    totals = materialize(_aggregate_digests(signed_digests), "totals")
    mismatched = [
        name
        for (name,) in totals.filter(~F.col("equal")).select("table_name").collect()
    ]
    digest_deltas = (
        signed_digests.filter(F.col("table_name").isin(mismatched))
        .groupBy("table_name", "digest")
        .agg(F.sum("sign").alias("surplus"))
    )
    delta = F.col("surplus")
    differences = digest_deltas.groupBy("table_name").agg(
        F.sum(F.greatest(-delta, F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(delta, F.lit(0))).alias("rows_added"),
    )
    tables = create_lookup_table(before.sparkSession, table_names, "table_name").drop(
        "number"
    )
    row_counts = tables.join(totals.drop("equal"), "table_name", "left")
    return row_counts.join(differences, "table_name", "left").fillna(0)


def _aggregate_digests(signed_digests: DataFrame) -> DataFrame:
    """Count each table's rows before and after, setting ``equal`` if counts and checksums match.

    Digests are summed in four 32-bit parts. A sum that still overflows is treated as a mismatch.
    """
    sign = F.col("sign")
    halves = [F.col("digest.high"), F.col("digest.low")]
    parts = [
        F.shiftright(F.shiftleft(half, bits), 32) for half in halves for bits in (0, 32)
    ]
    sums_match = [F.try_sum(sign * part).eqNullSafe(0) for part in (F.lit(1), *parts)]
    return signed_digests.groupBy("table_name").agg(
        F.count_if(sign < 0).alias("rows_before"),
        F.count_if(sign > 0).alias("rows_after"),
        reduce(and_, sums_match).alias("equal"),
    )
