"""Reports on the star schema. Facts with no match in a required dimension are excluded.

Facts are aggregated by key before joining to the dimensions, so a high-volume source or date
does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import month_label
from feedlake.skew import join_lookup

SOURCE_NATURAL_KEY = ["news_site", "content_type"]


def topics_by_month(
    trend_facts: DataFrame, dim_date: DataFrame, dim_topic: DataFrame
) -> DataFrame:
    """Count items per month and topic, ordered by month and then by descending count."""
    joined = trend_facts.join(dim_date, "date_key").join(dim_topic, "topic_key")
    return _compute_monthly_totals(joined, "items_count", ["topic_name"])


def sources_by_month(
    facts: DataFrame, dim_date: DataFrame, dim_source: DataFrame
) -> DataFrame:
    """Count items per month and source, ordered by month and then by descending count."""
    counts = facts.groupBy("date_key", "source_key").count()
    joined = counts.join(dim_date, "date_key").join(dim_source, "source_key")
    return _compute_monthly_totals(joined, "count", SOURCE_NATURAL_KEY)


def source_totals(facts: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Count items per source across all dates."""
    joined = facts.groupBy("source_key").count().join(dim_source, "source_key")
    return joined.groupBy(*SOURCE_NATURAL_KEY).agg(F.sum("count").alias("total_items"))


def top_sources(facts: DataFrame, dim_source: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` sources by total item count, breaking ties by natural key."""
    return (
        source_totals(facts, dim_source)
        .orderBy(F.desc("total_items"), *SOURCE_NATURAL_KEY)
        .limit(k)
    )


def star_join(
    facts: DataFrame, dim_date: DataFrame, dim_topic: DataFrame, dim_source: DataFrame
) -> DataFrame:
    """Return one denormalized row per content fact with its date, source and topic."""
    denormalized = facts.drop("content_type")
    dimensions = {
        "date_key": dim_date,
        "topic_key": dim_topic,
        "source_key": dim_source,
    }
    for join_key, dimension in dimensions.items():
        denormalized = join_lookup(denormalized, dimension, [join_key], ["content_key"])
    return denormalized.select(
        "content_key",
        "id_content",
        "title",
        "date",
        "year",
        "month",
        *SOURCE_NATURAL_KEY,
        "topic_name"
    )


def with_dimension_names(
    facts: DataFrame, dim_topic: DataFrame, dim_source: DataFrame
) -> DataFrame:
    """Add ``topic_name`` and ``news_site`` to content facts, with nulls for unmatched keys."""
    topics = dim_topic.select("topic_key", "topic_name")
    sites = dim_source.select("source_key", "news_site")
    joined = join_lookup(facts, topics, ["topic_key"], ["content_key"], "left")
    return join_lookup(joined, sites, ["source_key"], ["content_key"], "left")


def compute_subtotals(denormalized: DataFrame) -> DataFrame:
    """Cube ``star_join`` output by month, topic and type, counting items and distinct sites.

    ``level`` is the grouping ID, a bitmask of the omitted columns: month (4), topic (2), type (1).
    """
    cube_columns = ["month_str", "topic_name", "content_type"]
    monthly = denormalized.withColumn("month_str", month_label(F.col("date")))
    site_counts = monthly.groupBy(*cube_columns, "news_site").count()
    cube = site_counts.cube(*cube_columns).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("count").alias("items"),
        F.count_distinct("news_site").alias("sites"),
    )
    return cube.select("level", *cube_columns, "items", "sites")


def _compute_monthly_totals(
    df: DataFrame, measure: str, group_columns: list[str]
) -> DataFrame:
    totals = df.groupBy("year", "month", *group_columns).agg(
        F.sum(measure).alias("total_items")
    )
    return totals.orderBy("year", "month", F.desc("total_items"), *group_columns)
