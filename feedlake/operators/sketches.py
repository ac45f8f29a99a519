"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import SECONDS_PER_DAY
from feedlake.operators.endpoints import with_timestamps
from feedlake.operators.versions import get_latest_versions

# 2^14 HyperLogLog registers: 8 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def build_vocabulary_sketches(occurrences: DataFrame) -> DataFrame:
    """Compute the exact token count and a HyperLogLog sketch of the tokens per month and topic."""
    dated = occurrences.dropna(subset="published_month_str")
    return dated.groupBy("published_month_str", "topic").agg(
        F.count("*").alias("occurrences"),
        F.hll_sketch_agg("token", _REGISTER_BITS).alias("sketch"),
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate each topic's distinct token count per month and overall (period ``all``)."""
    period = F.explode(F.array("published_month_str", F.lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy("period", "topic")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_tokens"),
        )
    )


def find_frequent_tokens(occurrences: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find tokens with at least ``min_share`` of a topic's occurrences, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. It is
    sized for an error below ``0.25 * min_share``, and the filter threshold is ``0.75 * min_share``.
    """
    num_candidates = int(2 / min_share) + 1
    num_counters = int(16 / min_share)
    topics = occurrences.groupBy("topic").agg(
        F.count("*").alias("topic_occurrences"),
        F.expr(f"approx_top_k(token, {num_candidates}, {num_counters})").alias(
            "leaders"
        ),
    )
    estimates = topics.select(
        "topic", F.inline("leaders").alias("token", "occurrences"), "topic_occurrences"
    )
    return estimates.filter(
        F.col("occurrences") >= 0.75 * min_share * F.col("topic_occurrences")
    )


def estimate_ingest_lag_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate per-source quantiles of seconds from publication to the end of the first ingestion day."""
    items = get_latest_versions(
        silver, ["published_at", "news_site"], landed=F.min("ingestion_date")
    )
    day_end = (F.unix_date("landed").cast("long") + 1) * SECONDS_PER_DAY
    # Round the publication time up so that the lag counts only whole seconds.
    published = F.unix_seconds(
        F.col("published_at_ts") + F.expr("INTERVAL 999999 MICROSECONDS")
    )
    lags = with_timestamps(items, "published_at").withColumn("lag", day_end - published)
    lags = lags.dropna(subset="lag")
    quantiles = F.percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), _RANK_ACCURACY
    )
    return lags.groupBy("news_site", "content_type").agg(
        F.count("*").alias("items"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
    )
