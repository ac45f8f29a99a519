"""Full and incremental computation of the gold rollup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.tables import union_all

# Grouping columns for each rollup. Null is a valid grouping value.
ROLLUPS = {
    "trends_daily": ["published_date", "topic"],
    "trends_monthly": ["published_month_str", "topic"],
    "sources_activity_daily": ["published_date", "news_site", "content_type"],
    "sources_activity_monthly": ["published_month_str", "news_site", "content_type"],
}


def compute_rollup(items: DataFrame, name: str) -> DataFrame:
    """Count enriched ``items`` per group of the named rollup."""
    return items.groupBy(*ROLLUPS[name]).agg(F.count("*").alias("items"))


def compute_rollup_deltas(
    stored_counts: DataFrame, revisions: DataFrame, name: str
) -> DataFrame:
    """Compute a rollup's deltas from ``detect_revisions`` output, without recounting other items.

    Returns one row per group with ``items_before``, ``added``, ``removed`` and ``items_after``.
    A revised item that stays in the same group is neither added nor removed.
    """
    group_columns = ROLLUPS[name]
    replaced = F.col("replaced")
    old_group_columns = [replaced[column].alias(column) for column in group_columns]
    changed = revisions.filter(
        replaced.isNull() | (F.struct(*group_columns) != F.struct(*old_group_columns))
    )
    deltas = union_all(
        [
            stored_counts.select(*group_columns, F.col("items").alias("items_before")),
            changed.select(*group_columns, F.lit(1).alias("added")),
            changed.filter(replaced.isNotNull()).select(
                *old_group_columns, F.lit(1).alias("removed")
            ),
        ]
    )
    totals = deltas.groupBy(*group_columns).agg(
        *map(_sum_or_zero, ("items_before", "added", "removed"))
    )
    items_after = F.col("items_before") + F.col("added") - F.col("removed")
    return totals.withColumn("items_after", items_after)


def apply_rollup_deltas(deltas: DataFrame, name: str) -> DataFrame:
    """Build the updated rollup from ``compute_rollup_deltas`` output, dropping empty groups."""
    non_empty = deltas.filter(F.col("items_after") > 0)
    return non_empty.select(*ROLLUPS[name], F.col("items_after").alias("items"))


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)
