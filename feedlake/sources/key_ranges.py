"""Key range filters for predicate pushdown, letting Parquet skip row groups and pages."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BUCKETS = 1_000
_MAX_RANGES = 16


def build_key_range_predicate(keys_df: DataFrame, column: str) -> Column:
    """Build a range predicate covering all non-null values of an integer column in ``keys_df``.

    Values are bucketed, increasing the bucket size until at most ``_MAX_BUCKETS`` are non-empty.
    The buckets are then split at the largest gaps into at most ``_MAX_RANGES`` ranges.
    """
    for shift_bits in range(8, 64, 8):
        buckets_df = (
            keys_df.select(F.shiftright(column, shift_bits).alias("cell"))
            .dropna()
            .distinct()
        )
        buckets = [
            bucket for (bucket,) in buckets_df.orderBy("cell").take(_MAX_BUCKETS + 1)
        ]
        if len(buckets) <= _MAX_BUCKETS:
            break
    gaps = sorted((lower - upper, lower, upper) for lower, upper in pairwise(buckets))
    gap_bounds = [
        bound
        for delta, *pair in gaps[: _MAX_RANGES - 1]
        if delta < -1
        for bound in pair
    ]
    bounds = sorted([*buckets[:1], *gap_bounds, *buckets[-1:]])
    predicates = (
        F.col(column).between(first << shift_bits, ((last + 1) << shift_bits) - 1)
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, predicates, F.lit(False))
