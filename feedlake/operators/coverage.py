"""News coverage of launches and events: first reports, story threads and site influence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.graphs import connected_components, page_rank
from feedlake.skew import join_lookup
from feedlake.sources.scratch import materialize

# Maps each link type to the ``union_with_lists`` column that holds its ids.
LINK_COLUMNS = {"launch": "launches", "event": "events"}


def item_links() -> Column:
    """Return an item's distinct links, each labelled ``launch:<id>`` or ``event:<id>``."""

    def build_labels(link_type: str, column: str) -> Column:
        ids = F.filter(
            F.coalesce(F.col(column), F.array()), lambda link_id: link_id != ""
        )
        return F.transform(
            ids, lambda link_id: F.concat(F.lit(f"{link_type}:"), link_id)
        )

    return F.array_distinct(
        F.concat(*(build_labels(*pair) for pair in LINK_COLUMNS.items()))
    )


def link_coverage(items: DataFrame) -> DataFrame:
    """Return item and site counts, publication time range and first site per launch or event."""
    coverage = (
        _site_coverage(items)
        .groupBy("link")
        .agg(
            F.sum("items").alias("items"),
            F.count("news_site").alias("sites"),
            F.min("first_published").alias("first_published"),
            F.max("last_published").alias("last_published"),
            _first_site().alias("first_site"),
        )
    )
    link_parts = F.split("link", ":", 2)
    return coverage.select(
        link_parts[0].alias("link_type"),
        link_parts[1].alias("link_id"),
        *coverage.columns[1:],
    )


def story_threads(items: DataFrame) -> DataFrame:
    """Group items that share links, directly or transitively, into threads.

    A thread is identified by its minimum link. Connected components runs on a graph of links
    rather than items, so a launch with a million articles is still a single node.
    """
    linked = materialize(
        items.select("content_type", "id", item_links().alias("links")), "links"
    )
    anchored = linked.withColumn("anchor", F.array_min("links")).dropna(subset="anchor")
    mentions = anchored.select("anchor", F.explode("links").alias("node"))
    edges = materialize(mentions.groupBy("anchor", "node").count(), "edges")

    roots = connected_components(edges.select("anchor", "node"))
    item_count = F.when(F.col("anchor") == F.col("node"), F.col("count"))
    links = (
        edges.groupBy("node")
        .agg(F.sum(item_count).alias("items"))
        .join(roots, "node", "left")
    )
    links = links.select("node", "items", F.coalesce("root", "node").alias("thread"))
    links = materialize(links, "threads")
    thread_sizes = links.groupBy("thread").agg(
        F.sum("items").alias("thread_items"), F.count("*").alias("thread_links")
    )
    thread_lookup = links.select(F.col("node").alias("anchor"), "thread")
    items_with_thread = join_lookup(anchored, thread_lookup, ["anchor"], ["id"])
    return join_lookup(items_with_thread, thread_sizes, ["thread"], ["id"]).select(
        "content_type", "id", "thread", "thread_items", "thread_links"
    )


def site_influence(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute site PageRank, where covering a link adds an edge to the first site to report it."""
    coverage = materialize(_site_coverage(items).dropna(subset="news_site"), "coverage")
    first_sites = coverage.groupBy("link").agg(_first_site().alias("target"))
    joined = join_lookup(coverage, first_sites, ["link"], ["news_site"])
    site_pairs = joined.groupBy(F.col("news_site").alias("node"), "target")
    edges = materialize(site_pairs.agg(F.count("*").alias("weight")), "votes")

    is_first = F.col("node") == F.col("target")
    first_report_count = F.sum(F.when(is_first, F.col("weight")).otherwise(0))
    sites = edges.groupBy("node").agg(first_report_count.alias("firsts"))
    scores = page_rank(sites, edges.filter(~is_first), iterations, damping)
    return sites.join(scores, "node").toDF("news_site", "firsts", "influence")


def _site_coverage(items: DataFrame) -> DataFrame:
    mentions = items.select(
        F.explode(item_links()).alias("link"), "news_site", "published_at_ts"
    )
    return mentions.groupBy("link", "news_site").agg(
        F.count("*").alias("items"),
        F.min("published_at_ts").alias("first_published"),
        F.max("published_at_ts").alias("last_published"),
    )


def _first_site() -> Column:
    """Return the first site to publish, ignoring null sites and times and breaking ties by name."""
    is_valid = F.col("first_published").isNotNull() & F.col("news_site").isNotNull()
    return F.min(F.when(is_valid, F.struct("first_published", "news_site")))[
        "news_site"
    ]
