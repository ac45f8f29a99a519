"""Monthly trends and co-occurrence counts for entities mentioned in titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.skew import fits_broadcast, join_lookup
from feedlake.sources.scratch import materialize


def entity_trends(items: DataFrame) -> DataFrame:
    """Count items and sites per entity and month, with a running total and first month seen."""
    month_col = "published_month_str"
    # An inner explode would make Spark extract the entities again, just to see if there are any.
    mentions = items.select(
        F.explode_outer("entities").alias("entity"), month_col, "news_site"
    )
    monthly_counts = (
        mentions.dropna(subset=["entity", month_col])
        .groupBy("entity", month_col)
        .agg(F.count("*").alias("items"), F.count_distinct("news_site").alias("sites"))
    )
    window = Window.partitionBy("entity").orderBy(month_col)
    return monthly_counts.withColumns(
        {
            "items_to_date": F.sum("items").over(window),
            "first_month": F.min(month_col).over(window),
        }
    )


def entity_pairs(items: DataFrame, min_items: int = 2) -> DataFrame:
    """Return entity pairs that co-occur in at least ``min_items`` titles, with their ``lift``.

    Pairs are generated within each title's short entity list (at most 45 for ten entities), so
    the pair count scales with the number of items rather than with entity frequency.
    """
    entity_lists = materialize(
        items.select(F.sort_array("entities").alias("names")), "entities"
    )
    mentions = entity_lists.select(
        "names", F.posexplode("names").alias("place", "entity_a")
    )
    following_entities = F.slice("names", F.col("place") + 2, F.size("names"))
    cooccurrences = mentions.select(
        "entity_a", F.explode(following_entities).alias("entity_b")
    )
    pairs = cooccurrences.groupBy("entity_a", "entity_b").agg(
        F.count("*").alias("items")
    )
    pairs = pairs.filter(F.col("items") >= min_items)

    entity_counts = (
        mentions.groupBy("entity_a").count().filter(F.col("count") >= min_items)
    )
    entity_counts = materialize(entity_counts, "entity-counts")
    can_broadcast = fits_broadcast(entity_counts)
    for side, other in ("ab", "ba"):
        totals = entity_counts.toDF(f"entity_{side}", f"items_{side}")
        pairs = join_lookup(
            pairs, totals, [f"entity_{side}"], [f"entity_{other}"], small=can_broadcast
        )

    total_items = entity_lists.agg(F.count("*").cast("double")).scalar()
    lift = (
        F.col("items")
        * total_items
        / (F.col("items_a").cast("double") * F.col("items_b"))
    )
    return pairs.select(
        "entity_a", "entity_b", "items", "items_a", "items_b", lift.alias("lift")
    )
