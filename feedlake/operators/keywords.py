"""Rank item keywords and audit the keywords in the topic rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.binding import with_column_no_pushdown
from feedlake.operators.ordered import top_k_per_group
from feedlake.operators.tables import create_lookup_table
from feedlake.rules import DEFAULT_RULES, Rules


def top_keywords(items: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` keywords by item count for each month and topic."""
    group = ["published_month_str", "topic"]
    ranked = top_k_per_group(
        _count_keywords(items, group), group, [F.desc("items"), "keyword"], k
    )
    return ranked.select(*group, "rank", "keyword", "items")


def rising_keywords(items: DataFrame, k: int = 20) -> DataFrame:
    """Return each week's top ``k`` keywords by week-over-week item gain. Weeks start on Monday."""
    week_start = F.date_sub("published_date", F.weekday("published_date"))
    weekly_counts = _count_keywords(
        items.withColumn("week_start", week_start), ["week_start"]
    )
    window = Window.partitionBy("keyword").orderBy(F.unix_date("week_start"))
    previous_count = F.coalesce(
        F.sum("items").over(window.rangeBetween(-7, -7)), F.lit(0)
    )
    gain = F.col("items") - F.col("previous_items")
    rising = (
        weekly_counts.withColumn("previous_items", previous_count)
        .withColumn("gain", gain)
        .filter(gain > 0)
    )
    ranked = top_k_per_group(rising, ["week_start"], [F.desc("gain"), "keyword"], k)
    return ranked.select(
        "week_start", "rank", "keyword", "items", "previous_items", "gain"
    )


def distinctive_keywords(items: DataFrame, k: int = 10) -> DataFrame:
    """Return each site's top ``k`` keywords by count, weighted by the site's share of the keyword.

    The share is computed after aggregation, when each keyword has only one row per site.
    """
    counts = _count_keywords(items, ["news_site"]).withColumnRenamed(
        "items", "site_items"
    )
    site_items = F.col("site_items")
    totals = counts.withColumn(
        "all_items", F.sum(site_items).over(Window.partitionBy("keyword"))
    )
    scored = totals.withColumn(
        "score", site_items.cast("double") * site_items / F.col("all_items")
    )
    ranked = top_k_per_group(scored, ["news_site"], [F.desc("score"), "keyword"], k)
    return ranked.select(
        "news_site", "rank", "keyword", "site_items", "all_items", "score"
    )


def rule_hits(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the titles containing each rule keyword, including keywords with no matches.

    Also counts how many of those ``hits`` match only inside other words, get their topic from an
    earlier rule, or match no other keyword.
    """
    rule_keywords = [word for words in rules.topics.values() for word in words]
    keywords = F.lit(rule_keywords)
    topics = F.lit([topic for topic, words in rules.topics.items() for _ in words])
    indices = F.sequence(F.lit(0), F.size(keywords) - 1)

    titles = with_column_no_pushdown(items, "lowered", F.lower("title"))
    title, index = F.col("lowered"), F.col("number")
    matched_indices = F.filter(indices, lambda i: title.contains(keywords[i]))
    hits = with_column_no_pushdown(titles, "found", matched_indices).withColumn(
        "number", F.explode("found")
    )
    counts = hits.groupBy("number").agg(
        F.count("*").alias("hits"),
        F.count_if(
            ~_pad_word_boundaries(title).contains(_pad_word_boundaries(keywords[index]))
        ).alias("inside_word_only"),
        F.count_if(topics[F.col("found")[0]] != topics[index]).alias("overruled"),
        F.count_if(F.size("found") == 1).alias("sole_hits"),
    )
    keyword_lookup = create_lookup_table(items.sparkSession, rule_keywords, "keyword")
    keyword_lookup = keyword_lookup.withColumn("rule_topic", topics[index])
    return keyword_lookup.join(counts, "number", "left").drop("number").fillna(0)


def _count_keywords(items: DataFrame, group: list[str]) -> DataFrame:
    """Count items per group and keyword, excluding null keys."""
    # An inner explode would make Spark compute each list again, just to see if it is empty.
    keywords = items.select(
        *group, F.explode_outer("keyword_list").alias("keyword")
    ).dropna()
    return keywords.groupBy(*group, "keyword").agg(F.count("*").alias("items"))


def _pad_word_boundaries(text: Column) -> Column:
    """Pad word boundaries with spaces so that a substring search matches only whole words."""
    return F.concat(
        F.lit(" "), F.regexp_replace(text, "[^a-z0-9 ]", " $0 "), F.lit(" ")
    )
