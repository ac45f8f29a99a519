"""Crawl completeness checks that follow each run's pagination links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.binding import with_column_no_pushdown
from feedlake.functions.json_text import parse_object
from feedlake.operators.graphs import follow_chains
from feedlake.operators.ordered import with_range_buckets
from feedlake.operators.pages import CRAWL_KEY
from feedlake.operators.tables import union_all
from feedlake.skew import build_hot_key_predicate, join_lookup
from feedlake.sources.scratch import materialize


def get_crawl_outcomes(pages: DataFrame) -> DataFrame:
    """Return one row per run and endpoint summarizing the pages reachable from its first page.

    The ``outcome`` is ``complete`` (ends at a page with no next link), ``broken`` (links to a page
    that never landed), ``loop`` or ``no_start``. Pages are deduplicated by URL, keeping the latest
    one whose body is a valid JSON object.
    """
    segments = materialize(
        _collapse_page_chains(materialize(_get_effective_pages(pages), "pages")),
        "stretches",
    )
    heads = segments.select(
        *CRAWL_KEY, F.col("url").alias("next_url"), F.col("node").alias("next")
    )
    linked = materialize(
        join_lookup(segments, heads, [*CRAWL_KEY, "next_url"], ["node"], "left"),
        "links",
    )
    start_nodes = (
        linked.filter("is_first").groupBy(*CRAWL_KEY).agg(F.min("node").alias("node"))
    )
    steps = follow_chains(linked.select("node", "next"), start_nodes.select("node"))

    outcome = (
        F.when(F.isnull("next_url"), "complete")
        .when(F.isnull("next"), "broken")
        .otherwise("loop")
    )
    last_segment = F.max_by(F.struct(outcome.alias("outcome"), "last_page_id"), "steps")
    is_reachable = F.col("steps").isNotNull()
    all_crawls = pages.select(*CRAWL_KEY, F.lit(0).alias("pages"))
    return (
        union_all([linked.join(steps, "node", "left"), all_crawls])
        .groupBy(*CRAWL_KEY)
        .agg(
            F.coalesce(last_segment["outcome"], F.lit("no_start")).alias("outcome"),
            F.sum(F.when(is_reachable, F.col("pages")).otherwise(0)).alias(
                "pages_reached"
            ),
            F.sum(F.when(is_reachable, 0).otherwise(F.col("pages"))).alias(
                "pages_unreached"
            ),
            last_segment["last_page_id"].alias("last_page_id"),
        )
    )


def _get_effective_pages(pages: DataFrame) -> DataFrame:
    parsed = with_column_no_pushdown(
        pages, "page", parse_object(F.col("body"), ["next"])
    )
    next_url = F.nullif(F.col("page.next"), F.lit("")).alias("next_url")
    by_url = parsed.filter(F.col("page").isNotNull()).groupBy(*CRAWL_KEY, "url")
    latest_pages = by_url.agg(
        F.max(F.struct("page_id", "page_no", next_url)).alias("page")
    )
    return latest_pages.select(*CRAWL_KEY, "url", "page.*")


def _collapse_page_chains(pages: DataFrame) -> DataFrame:
    """Collapse pages that arrived in link order into segments with a single entry point.

    An in-order crawl reduces to a few segments, each identified by its first page as ``node``,
    leaving few links to traverse. Segments end at range bucket boundaries, which keeps a very long
    crawl distributed across many tasks.
    """
    in_degrees = pages.groupBy(*CRAWL_KEY, F.col("next_url").alias("url")).count()
    merge_points = in_degrees.filter(F.col("count") > 1)
    bucketed = with_range_buckets(
        pages, build_hot_key_predicate(pages, CRAWL_KEY), "page_id", "block"
    )
    joined = bucketed.join(merge_points, [*CRAWL_KEY, "url"], "left")

    window = Window.partitionBy(*CRAWL_KEY, "block").orderBy("page_id")
    is_first = F.col("page_no") == 1
    same_segment = (
        (F.lag("next_url").over(window) == F.col("url")) & F.isnull("count") & ~is_first
    )
    with_heads = joined.withColumn(
        "head", F.when(same_segment, None).otherwise(F.col("page_id"))
    )
    return (
        with_heads.withColumn("node", F.max("head").over(window))
        .groupBy(*CRAWL_KEY, "block", "node")
        .agg(
            F.min_by("url", "page_id").alias("url"),
            F.max_by("next_url", "page_id").alias("next_url"),
            F.max("page_id").alias("last_page_id"),
            F.count("*").alias("pages"),
            F.bool_or(is_first).alias("is_first"),
        )
        .drop("block")
    )
