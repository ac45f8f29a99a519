"""Build facts from gold rows and upsert them into the fact tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.times import date_key
from feedlake.operators.dimensions import SurrogateKeyAllocator, is_valid_topic
from feedlake.operators.tables import union_all
from feedlake.schemas import FACT_KEY, STAR, TREND_KEY

# Gold columns that must have a value to build a fact, in the order missing values are reported.
CONTENT_REQUIRED_COLUMNS = [
    "id",
    "content_type",
    "published_date",
    "news_site",
    "topic",
]
TREND_REQUIRED_COLUMNS = ["published_date", "topic", "items"]
CONTENT_COLUMNS = [
    *CONTENT_REQUIRED_COLUMNS,
    "title",
    "summary",
    "keyword_list",
    "entities",
]


def filter_complete_rows(df: DataFrame, required_columns: list[str]) -> DataFrame:
    """Return rows that have a usable value in every required column."""
    return df.filter(_reject_reason(required_columns).isNull())


def filter_incomplete_rows(df: DataFrame, required_columns: list[str]) -> DataFrame:
    """Return incomplete rows, with the first missing value as ``reason``, e.g. ``no_news_site``."""
    validated = df.withColumn("reason", _reject_reason(required_columns))
    return validated.filter(F.col("reason").isNotNull())


def build_content_facts(content: DataFrame) -> DataFrame:
    """Build content facts from complete enriched items, with natural keys for site and topic."""
    return filter_complete_rows(content, CONTENT_REQUIRED_COLUMNS).select(
        "content_type",
        F.col("id").cast("long").alias("id_content"),
        date_key(F.col("published_date")).alias("date_key"),
        "news_site",
        F.col("topic").alias("topic_name"),
        "title",
        "summary",
        F.to_json("keyword_list").alias("keyword_list"),
        F.to_json("entities").alias("entities"),
    )


def build_trend_facts(trends: DataFrame) -> DataFrame:
    """Build trend facts from complete daily topic counts, with the topic's natural key."""
    return filter_complete_rows(trends, TREND_REQUIRED_COLUMNS).select(
        date_key(F.col("published_date")).alias("date_key"),
        F.col("topic").alias("topic_name"),
        F.col("items").cast("long").alias("items_count"),
    )


def upsert_content(existing: DataFrame, incoming: DataFrame, max_key: int) -> DataFrame:
    """Overwrite matching facts, nulls included, and insert the rest with keys above ``max_key``.

    Both inputs must have one row per item. They are scanned once and share one shuffle. Sorting
    each stripe puts an existing fact directly before its replacement, and surrogate keys for new
    facts are assigned in the same pass.
    """
    inputs = {False: existing, True: incoming}
    combined = union_all(
        df.withColumn("new", F.lit(flag)) for flag, df in inputs.items()
    )
    allocator = SurrogateKeyAllocator(combined, FACT_KEY, max_key)
    natural_key = F.struct(*FACT_KEY)
    is_incoming = F.col("new")
    window = Window.partitionBy("stripe").orderBy(*FACT_KEY, "new")
    paired = combined.withColumn("stripe", allocator.stripe).withColumns(
        {
            "held_key": F.when(
                F.lag(natural_key).over(window) == natural_key,
                F.lag("content_key").over(window),
            ),
            "replaced": (F.lead(natural_key).over(window) == natural_key)
            & F.lead(is_incoming).over(window),
        }
    )
    is_insert = is_incoming & F.col("held_key").isNull()
    insert_rank = F.count_if(is_insert).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    surrogate_key = F.when(
        is_incoming, F.coalesce("held_key", allocator.key(insert_rank))
    ).otherwise(F.col("content_key"))
    current = paired.filter(~F.col("replaced").eqNullSafe(True))
    return current.withColumn("content_key", surrogate_key).select(
        *STAR["fact_content"].names
    )


def upsert_trends(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert trend facts, overwriting matching counts rather than incrementing them."""
    return incoming.unionByName(existing.join(incoming, TREND_KEY, "left_anti"))


def with_upsert_actions(
    merged: DataFrame, existing: DataFrame, incoming: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Label each row of ``merged``, the result of upserting ``incoming`` into ``existing``.

    Adds the pre-upsert row as the struct ``stored``, and the ``action``: ``inserted``, ``updated``
    (matched, whether or not a value changed) or ``kept`` (only in ``existing``).
    """
    before = existing.select(*join_keys, F.struct("*").alias("stored"))
    incoming_keys = incoming.select(*join_keys, F.lit(True).alias("loaded"))
    action = F.when(F.isnull("loaded"), "kept").when(F.isnull("stored"), "inserted")
    joined = merged.join(before, join_keys, "left").join(
        incoming_keys, join_keys, "left"
    )
    return joined.withColumn("action", action.otherwise("updated")).drop("loaded")


def mark_stale_trends(
    existing: DataFrame, trends: DataFrame, dim_topic: DataFrame
) -> DataFrame:
    """Add ``topic_name`` to trend facts, and flag as ``stale`` those with no match in gold."""
    current_keys = trends.select(
        date_key(F.col("published_date")).alias("date_key"),
        F.col("topic").alias("topic_name"),
        F.lit(False).alias("stale"),
    )
    with_topic_name = existing.join(dim_topic, "topic_key", "left")
    return with_topic_name.join(
        current_keys, ["date_key", "topic_name"], "left"
    ).fillna({"stale": True})


def _reject_reason(required_columns: list[str]) -> Column:
    def is_missing(name: str) -> Column:
        return ~is_valid_topic(F.col(name)) if name == "topic" else F.isnull(name)

    return F.coalesce(
        *(F.when(is_missing(name), f"no_{name}") for name in required_columns)
    )
