"""Enrich items with topics, keywords, entities and time buckets, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import text
from feedlake.functions.times import month_label, utc_date
from feedlake.operators.endpoints import with_timestamps
from feedlake.rules import DEFAULT_RULES, Rules


def item_text() -> Column:
    """Concatenate an item's title and summary."""
    return text.full_text(F.col("title"), F.col("summary"))


def with_time_buckets(items: DataFrame) -> DataFrame:
    """Add the publication timestamp, if absent, and its UTC date and month."""
    if "published_at_ts" not in items.columns:
        items = with_timestamps(items, "published_at")
    with_date = items.withColumn("published_date", utc_date(F.col("published_at_ts")))
    return with_date.withColumn(
        "published_month_str", month_label(F.col("published_date"))
    )


def with_topic(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a ``topic`` column by classifying the title."""
    return items.withColumn("topic", text.topic(F.col("title"), rules))


def with_keywords(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a ranked ``keyword_list`` extracted from the title and summary."""
    return items.withColumn("keyword_list", text.keywords(item_text(), rules))


def with_entities(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ``entities`` extracted from the title."""
    return items.withColumn("entities", text.entities(F.col("title"), rules))


def enrich(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add all gold-layer enrichment columns, preserving every input row and column."""
    return with_time_buckets(
        with_topic(with_entities(with_keywords(items, rules), rules), rules)
    )


def term_frequencies(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count ``occurrences`` per item and distinct ``token``, dropping the title and summary."""
    token_counts = items.select("*", F.inline(text.token_counts(item_text(), rules)))
    occurrences = F.col("occurrences").cast("long")
    return token_counts.withColumn("occurrences", occurrences).drop("title", "summary")


def ranked_keywords(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the ``term_frequencies`` of each item's keywords, with a 1-based ``rank``."""
    counts = text.token_counts(item_text(), rules)
    ranked = F.sort_array(
        F.transform(counts, lambda c: F.struct(-c["occurrences"], c.alias("c")))
    )
    top_tokens = F.slice(ranked, 1, rules.keywords_per_item)["c"]
    return items.select("*", F.posexplode(top_tokens).alias("place", "counted")).select(
        *items.drop("title", "summary").columns,
        (F.col("place") + 1).alias("rank"),
        "counted.token",
        F.col("counted.occurrences").cast("long").alias("occurrences"),
    )


def token_occurrences(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode items into one row per ``token`` occurrence, dropping the title and summary."""
    token = F.explode(text.tokens(item_text(), rules))
    return items.withColumn("token", token).drop("title", "summary")
