"""Skew-aware window functions for groups that may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedlake.skew import get_split_count


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed separately for each range bucket of a group.

    ``over`` applies the function to ``value``, both across a bucket's rows and across a group's
    buckets. ``total`` takes the value and the row order and reduces a bucket to the partial
    aggregate that other buckets need. ``merge`` combines the within-bucket and cross-bucket
    results; the latter is null for a group that was not split.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    total: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def rows_before() -> WindowScan:
    """Build a scan that counts the preceding rows in the group."""
    return WindowScan(
        F.lit(1),
        over=lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_rows(window)), F.lit(0)
        ),
        total=lambda value, _: F.sum(value),
        merge=lambda local_count, offset: local_count + F.coalesce(offset, F.lit(0)),
    )


def preceding_max(value: Column) -> WindowScan:
    """Build a scan for the maximum non-null value among the preceding rows in the group."""
    return WindowScan(
        value,
        over=lambda value, window: F.max(value).over(_preceding_rows(window)),
        total=lambda value, _: F.max(value),
        merge=F.greatest,
    )


def previous_row(*columns: str) -> WindowScan:
    """Build a scan for the previous row's columns as a struct; null for the group's first row."""
    return WindowScan(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: str) -> WindowScan:
    """Build a scan for the next row's columns as a struct; null for the group's last row."""
    return WindowScan(
        F.struct(*columns),
        lambda value, window: F.lead(value).over(window),
        F.min_by,
        F.coalesce,
    )


def with_window_scans(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_hot: Column | None,
    **scans: WindowScan
) -> DataFrame:
    """Add one column per scan, partitioned by non-null ``keys``, strictly ordered by ``order_by``.

    Non-skewed groups use a single window. Groups matching ``is_hot`` (see
    ``build_hot_key_predicate``) are split into range buckets on the first sort column. Each bucket
    is scanned by its own task and merged with one partial aggregate per other bucket. If there are
    hot keys, ``df`` is read three times.
    """
    if is_hot is None:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: s.over(s.value, group_window) for name, s in scans.items()}
        )

    bucket_keys = [*keys, "_block"]
    bucketed = with_range_buckets(df, is_hot, order_by[0], "_block")
    totals = (
        bucketed.filter(is_hot)
        .groupBy(*bucket_keys)
        .agg(
            *(
                s.total(s.value, F.struct(*order_by)).alias(name)
                for name, s in scans.items()
            )
        )
    )
    totals_window = Window.partitionBy(*keys).orderBy("_block")
    cross_bucket = F.struct(
        *(s.over(F.col(name), totals_window).alias(name) for name, s in scans.items())
    )
    joined = bucketed.join(
        totals.select(*bucket_keys, cross_bucket.alias("_outside")), bucket_keys, "left"
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order_by)
    results = [
        s.merge(s.over(s.value, bucket_window), F.col("_outside")[name]).alias(name)
        for name, s in scans.items()
    ]
    return joined.select(*df.columns, *results)


def with_range_buckets(
    df: DataFrame, is_hot: Column | None, range_col: str, output_col: str
) -> DataFrame:
    """Assign hot-key rows to quantile buckets of ``range_col``, a numeric or timestamp column.

    Bucket IDs increase with the value. Other rows, and those with a null value, get bucket -1.
    """
    if is_hot is None:
        return df.withColumn(output_col, F.lit(-1))
    with_position = df.withColumn(
        "_position", F.when(is_hot, F.col(range_col).cast("double"))
    )
    num_buckets = get_split_count(df)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = with_position.filter(is_hot).approxQuantile(
        "_position", probabilities, 0.25 / num_buckets
    )
    splits = [-inf, *sorted(set(quantiles or [0.0])), inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_position", outputCol=output_col
    ).transform(with_position)
    bucket_id = F.coalesce(F.col(output_col).cast("int"), F.lit(-1))
    return bucketed.select(*df.columns, bucket_id.alias(output_col))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep each group's first ``k`` rows, numbered from 1 in ``rank_col``.

    Spark drops the others before the shuffle, so a large group costs no more than a small one
    (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
