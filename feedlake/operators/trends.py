"""Topic trends over time.

Windows run over daily or monthly aggregates, so their partitions do not grow with item volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.times import month_index
from feedlake.operators.enrich import with_time_buckets, with_topic
from feedlake.operators.versions import get_latest_versions, get_ranking_columns
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.schemas import ITEM_KEY


def compute_topic_shares(trends_monthly: DataFrame) -> DataFrame:
    """Compute each topic's monthly ``share`` and its ``growth`` over the previous calendar month."""
    month = month_index(F.col("published_month_str").cast("date"))
    previous_month_window = (
        Window.partitionBy("topic").orderBy(month).rangeBetween(-1, -1)
    )
    month_window = Window.partitionBy("published_month_str")
    items = F.col("items")
    previous = F.col("previous_items")
    shares = trends_monthly.dropna(subset="published_month_str").withColumns(
        {
            "share": items / F.sum(items).over(month_window),
            "previous_items": _coalesce_zero(F.sum(items).over(previous_month_window)),
        }
    )
    return shares.withColumn("growth", F.try_divide(items - previous, previous))


def topic_spikes(trends_daily: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute each topic's daily ``z_score`` against a trailing baseline; missing days count as zero.

    Sums use exact decimals, so a constant baseline has zero standard deviation and a null score.
    """
    topic_window = Window.partitionBy("topic").orderBy(F.unix_date("published_date"))
    baseline_window = topic_window.rangeBetween(-baseline_days, -1)
    items = F.col("items").cast("decimal(18,0)")
    rolling_sums = trends_daily.dropna(subset="published_date").withColumns(
        {
            "total": _coalesce_zero(F.sum(items).over(baseline_window)),
            "squares": _coalesce_zero(F.sum(items * items).over(baseline_window)),
        }
    )
    total = F.col("total")
    scaled_stddev = F.sqrt(F.col("squares") * baseline_days - total * total)
    return rolling_sums.select(
        "published_date",
        "topic",
        "items",
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (scaled_stddev / baseline_days).alias("baseline_sd"),
        F.try_divide(
            (items * baseline_days - total).cast("double"), scaled_stddev
        ).alias("z_score"),
    )


def compute_restatements(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each month's topic counts as of month end with the current counts.

    To avoid replaying the lake month by month, rows are deduplicated per item and ingestion month.
    A running maximum gives the effective version from each ingestion month until the next. That
    version counts toward month-end totals if its publication month ends within this interval.
    """
    ranking_columns = get_ranking_columns(["title"])
    ingested = silver.withColumn("landed", month_index(F.col("ingestion_date")))
    monthly_versions = get_latest_versions(
        ingested, ranking_columns, key=[*ITEM_KEY, "landed"]
    )
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("landed")
    effective_versions = monthly_versions.select(
        "landed",
        F.lead("landed").over(item_window).alias("superseded"),
        F.max(F.struct(*ranking_columns)).over(item_window).alias("version"),
    ).select("landed", "superseded", "version.published_at", "version.title")

    published_month = month_index(F.col("published_date"))
    is_current = F.isnull("superseded")
    at_close = (F.col("landed") <= published_month) & (
        is_current | (published_month < F.col("superseded"))
    )
    versions = with_topic(with_time_buckets(effective_versions), rules).dropna(
        subset="published_date"
    )
    counts = versions.groupBy("published_month_str", "topic").agg(
        F.count_if(at_close).alias("items_at_close"),
        F.count_if(is_current).alias("items_now"),
    )
    items_at_close = F.col("items_at_close")
    items_now = F.col("items_now")
    return counts.filter(items_at_close + items_now > 0).withColumn(
        "restated_by", items_now - items_at_close
    )


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
