"""Helpers for handling data skew in joins and partitioned writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from feedlake.session import get_shuffle_partitions

# Maximum size of a table that may be broadcast.
BROADCAST_BYTES = 64 * 2**20

# Keys with fewer rows than this are not worth salting.
HOT_GROUP_ROWS = 2_000

# Enough sampled rows to estimate the size of a key that fills one split to within a few percent.
_SAMPLE_ROWS_PER_SPLIT = 1_000


def get_split_count(rows: DataFrame) -> int:
    """Return the number of splits (salt buckets) for hot keys, sized to give each task several."""
    return 4 * get_shuffle_partitions(rows.sparkSession)


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys.

    A key is hot if it has more than 1/N of the rows, where N is ``get_split_count(rows)``, so fewer
    than N keys are hot. Keys are compared by hash; a collision only causes unnecessary salting.
    """
    hot_key_splits = _estimate_hot_key_splits(rows, keys)
    return F.xxhash64(*keys).isin(list(hot_key_splits)) if hot_key_splits else None


def by_folder(
    rows: DataFrame, folders: Sequence[str], sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition rows for a write partitioned by ``folders``, avoiding small files and task skew.

    Each output partition goes to one task, except hot ones, which are salted in proportion to size.
    Pass ``sized_like`` to estimate the distribution from a DataFrame that is cheaper to scan.
    """
    hot_key_splits = _estimate_hot_key_splits(
        rows if sized_like is None else sized_like, folders
    )
    if not hot_key_splits:
        return rows.repartition(get_shuffle_partitions(rows.sparkSession), *folders)
    num_splits = F.map_from_arrays(
        F.lit(list(hot_key_splits)), F.lit(list(hot_key_splits.values()))
    )[F.xxhash64(*folders)]
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_splits))
    return salted.hint("rebalance", *folders, "_salt").drop("_salt")


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within ``BROADCAST_BYTES``."""
    row_bytes = 32 + _estimate_size_bytes(F.struct("*"), rows.schema)
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Inner or left join possibly skewed ``rows`` to a ``lookup`` with one row per join key.

    The lookup is broadcast if it is small enough; pass ``small`` to reuse an earlier size check.
    Otherwise, hot keys are salted by hashing the ``spread_by`` columns, which must vary within
    a key, and only the lookup rows for those keys are replicated across the salt values.
    """
    if fits_broadcast(lookup) if small is None else small:
        return rows.join(F.broadcast(lookup), list(on), how)
    is_hot = build_hot_key_predicate(rows, on)
    if is_hot is None:
        return rows.join(lookup, list(on), how)
    num_splits = get_split_count(rows)
    salt = F.when(is_hot, F.pmod(F.hash(*spread_by), F.lit(num_splits))).otherwise(0)
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_splits - 1).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", F.explode(salt_values))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def _estimate_hot_key_splits(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its proportional number of the ``get_split_count(rows)`` splits.

    The result only affects the query plan, so it uses a sample to avoid shuffling all keys.
    """
    num_splits = get_split_count(rows)
    total_rows = rows.count()
    if total_rows < HOT_GROUP_ROWS:
        return {}
    fraction = min(1.0, _SAMPLE_ROWS_PER_SPLIT * num_splits / total_rows)
    sampled = rows.select(F.xxhash64(*keys).alias("group")).sample(fraction, seed=0)
    top_keys = (
        sampled.groupBy("group")
        .count()
        .orderBy(F.desc("count"), "group")
        .take(num_splits)
    )
    rows_per_key = {
        key_hash: count / fraction
        for key_hash, count in top_keys
        if count / fraction >= HOT_GROUP_ROWS
    }
    splits_per_key = {
        key_hash: size * num_splits / total_rows
        for key_hash, size in rows_per_key.items()
    }
    return {
        key_hash: int(count) for key_hash, count in splits_per_key.items() if count > 1
    }


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size as an 8-byte row slot plus any variable-length data."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        payload_bytes = sum(field_sizes, F.lit(0))
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, element: acc
            + _estimate_size_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    else:
        return F.lit(8)
    return 8 + F.coalesce(payload_bytes, F.lit(0))
