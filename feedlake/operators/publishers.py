"""Publishing statistics for news sites and authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.rules import DEFAULT_RULES, Rules


def pivot_topics_by_site(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot topic counts into one row per site. Rule order breaks ties for ``leading_topic``."""
    topics = rules.topic_names
    counts = [F.count_if(F.col("topic") == topic) for topic in topics]
    top_position = F.array_position(F.array(*counts), F.array_max(F.array(*counts)))
    return items.groupBy("news_site").agg(
        *(count.alias(topic) for count, topic in zip(counts, topics)),
        F.count("*").alias("items"),
        F.element_at(F.lit(topics), top_position.cast("int")).alias("leading_topic"),
    )


def find_site_name_variants(items: DataFrame) -> DataFrame:
    """Find site names that differ from the most common spelling only in case or surrounding spaces.

    Names are compared exactly everywhere else, so each variant causes its site to be undercounted.
    """
    spellings = items.dropna(subset="news_site").groupBy("news_site").count()
    site_window = Window.partitionBy(F.lower(F.trim("news_site")))
    frequency_window = site_window.orderBy(F.desc("count"), "news_site")
    with_canonical = spellings.select(
        "news_site",
        F.col("count").alias("items"),
        F.first("news_site").over(frequency_window).alias("usual_spelling"),
        F.first("count").over(frequency_window).alias("usual_items"),
    )
    return with_canonical.filter(F.col("news_site") != F.col("usual_spelling"))


def compute_publishing_cadence(sources_daily: DataFrame) -> DataFrame:
    """Compute each source's active days, longest publishing streak and longest gap.

    The windows run over one row per day on which the source published.
    """
    source_keys = ["news_site", "content_type"]
    epoch_day = F.unix_date("published_date")
    window = Window.partitionBy(*source_keys).orderBy("published_date")
    active_days = sources_daily.dropna(subset=["published_date", "news_site"])
    with_gaps = active_days.withColumn(
        "silence", epoch_day - F.lag(epoch_day).over(window) - 1
    )
    streak_start = F.max(F.when(F.col("silence") == 0, None).otherwise(epoch_day)).over(
        window
    )
    return (
        with_gaps.withColumn("streak", epoch_day - streak_start + 1)
        .groupBy(*source_keys)
        .agg(
            F.sum("items").alias("items"),
            F.count("*").alias("active_days"),
            F.min("published_date").alias("first_date"),
            F.max("published_date").alias("last_date"),
            F.max("streak").cast("long").alias("longest_streak"),
            F.coalesce(F.max("silence"), F.lit(0))
            .cast("long")
            .alias("longest_silence"),
        )
    )


def summarize_author_activity(items: DataFrame) -> DataFrame:
    """Summarize each author's articles, blogs, co-authored items, sites and active date range."""
    trimmed = F.transform("authors", lambda name: F.trim(name))
    names = F.array_distinct(F.filter(trimmed, lambda name: name != ""))
    with_authors = items.withColumn("names", names).withColumn(
        "is_shared", F.size("names") > 1
    )
    return (
        with_authors.withColumn("author", F.explode_outer("names"))
        .dropna(subset="author")
        .groupBy("author")
        .agg(
            F.count_if(F.col("content_type") == "articles").alias("articles"),
            F.count_if(F.col("content_type") == "blogs").alias("blogs"),
            F.count_if("is_shared").alias("shared_items"),
            F.count_distinct("news_site").alias("sites"),
            F.min("published_date").alias("first_date"),
            F.max("published_date").alias("last_date"),
        )
    )
