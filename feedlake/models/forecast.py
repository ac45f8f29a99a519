"""Daily volume forecasts per topic, using a linear trend with multiplicative weekday seasonality.

Every step operates on one row per topic and day.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Half-life of the exponential decay applied to observation weights.
_HALF_LIFE_DAYS = 56

# Ridge regularization halves the slope when the history's days have this standard deviation. The
# slope tends to zero for shorter histories and to the unregularized slope for longer ones.
_RIDGE_DAYS = 6


def forecast_volume(
    trends_daily: DataFrame, cutoff_date: date, horizon: int = 14
) -> DataFrame:
    """Forecast the ``horizon`` days after ``cutoff_date`` for every topic seen by that date.

    The fit uses the full history through the cutoff. Later counts are excluded from the fit and
    reported as ``actual_items``.
    """
    origin = F.lit(cutoff_date.isoformat()).cast("date")
    day = F.col("day")
    counts = trends_daily.withColumn("day", F.datediff("published_date", origin))
    first_days = (
        counts.filter(day <= 0).groupBy("topic").agg(F.min("day").alias("first"))
    )
    day_range = F.sequence("first", F.lit(horizon))
    date_spine = first_days.select("topic", F.explode(day_range).alias("day"))
    daily_counts = date_spine.join(counts, ["topic", "day"], "left").fillna(
        {"items": 0}
    )

    fitted = _with_level(_with_weekday_factor(_with_capped_counts(daily_counts)))
    return fitted.filter(day > 0).select(
        "topic",
        F.date_add(origin, day).alias("published_date"),
        F.col("items").alias("actual_items"),
        F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias(
            "forecast_items"
        ),
    )


def _with_capped_counts(df: DataFrame) -> DataFrame:
    """Add ``usual``: historical counts with single-day spikes capped, or null after the cutoff.

    Counts are capped at three Poisson standard deviations above the rolling median for their
    weekday. Also adds each day's ``weight``, which decays with age and stays small until the topic
    first nears its peak volume. This keeps an outlier date in 1970 from introducing decades of
    zeros that count as real observations.
    """
    day = F.col("day")
    observed = df.repartition("topic").withColumns(
        {"weekday": F.pmod(day, F.lit(7)), "known": F.when(day <= 0, F.col("items"))}
    )
    rolling_window = (
        Window.partitionBy("topic", "weekday").orderBy("day").rowsBetween(-3, 3)
    )
    median = F.percentile("known", 0.5).over(rolling_window)
    upper_bound = median + 3 * F.sqrt(median + 1)
    by_topic = Window.partitionBy("topic")
    peak_ratio = (F.max("median").over(by_topic.orderBy("day")) + 1) / (
        F.max("median").over(by_topic) + 1
    )
    weight = F.pow(F.lit(2.0), day / _HALF_LIFE_DAYS) * F.pow(peak_ratio, 3)
    capped = observed.withColumns(
        {"median": median, "usual": F.when(day <= 0, F.least("known", upper_bound))}
    )
    return capped.withColumn("weight", F.when(day <= 0, weight))


def _with_weekday_factor(df: DataFrame) -> DataFrame:
    """Add ``factor``: the ratio of the weekday mean to the topic mean, or 1 if undefined."""
    capped_count = F.col("usual")
    weight = F.col("weight")
    weekday_mean = _weighted_mean(
        capped_count, weight, Window.partitionBy("topic", "weekday")
    )
    topic_mean = _weighted_mean(capped_count, weight, Window.partitionBy("topic"))
    return df.withColumn(
        "factor", F.coalesce(F.try_divide(weekday_mean, topic_mean), F.lit(1.0))
    )


def _with_level(df: DataFrame) -> DataFrame:
    """Add ``level``: a weighted least-squares trend fitted to the seasonally adjusted counts."""
    day = F.col("day").cast("double")
    value = F.try_divide("usual", "factor")
    weight = F.col("factor") * F.col("weight")
    mean = partial(_weighted_mean, weight=weight, group=Window.partitionBy("topic"))
    variance = mean(day * day) - mean(day) * mean(day)
    slope = (mean(day * value) - mean(day) * mean(value)) / (variance + _RIDGE_DAYS**2)
    return df.withColumn("level", mean(value) + slope * (day - mean(day)))


def _weighted_mean(value: Column, weight: Column, group: WindowSpec) -> Column:
    return F.try_divide(F.sum(weight * value).over(group), F.sum(weight).over(group))
