"""Build daily snapshots of the feed's metadata and audit the site lists they contain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json_text import is_json
from feedlake.sources.scratch import materialize


def daily_snapshots(feed_info: DataFrame) -> DataFrame:
    """Return the latest valid JSON document fetched for each run date, unchanged."""
    valid = feed_info.filter(is_json(F.col("body")))
    latest = F.max(F.struct("fetch_id", F.col("body").alias("payload"))).alias("last")
    by_date = valid.groupBy(F.col("run_date").alias("ingestion_date"))
    return by_date.agg(latest).select("ingestion_date", "last.*")


def site_list_changes(snapshots: DataFrame) -> DataFrame:
    """Return the sites ``added`` to or ``removed`` from the list since the previous snapshot."""
    site_lists = _site_lists(snapshots)
    periods = _validity_periods(site_lists).toDF("previous_date", "ingestion_date")
    snapshot_pairs = periods.join(
        site_lists.toDF("previous_date", "before"), "previous_date"
    ).join(site_lists.toDF("ingestion_date", "after"), "ingestion_date")
    differences = F.create_map(
        F.lit("added"),
        F.array_except("after", "before"),
        F.lit("removed"),
        F.array_except("before", "after"),
    )
    changes = snapshot_pairs.select(
        "*", F.explode(differences).alias("change", "sites")
    )
    return changes.select(
        "ingestion_date",
        F.explode("sites").alias("news_site"),
        "change",
        "previous_date",
    )


def find_unlisted_sites(silver: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return sites that had rows ingested while absent from the site list in effect.

    Rows that predate the first list are excluded. Validity periods are expanded to one row per
    day, which turns the as-of lookup into an equi-join.
    """
    site_lists = _site_lists(snapshots)
    valid_to = F.coalesce(F.date_sub("replaced_on", 1), "listed_on")
    days = F.explode(F.sequence(F.unix_date("listed_on"), F.unix_date(valid_to)))
    calendar = _validity_periods(site_lists).select("listed_on", days.alias("day"))
    latest_list_date = site_lists.agg(F.max("listed_on")).scalar()

    daily_counts = (
        silver.dropna(subset="news_site").groupBy("news_site", "ingestion_date").count()
    )
    with_day = daily_counts.withColumn(
        "day", F.unix_date(F.least("ingestion_date", latest_list_date))
    )
    listed_sites = site_lists.select(
        "listed_on", F.posexplode("sites").alias("place", "news_site")
    )
    joined = with_day.join(calendar, "day").join(
        listed_sites, ["listed_on", "news_site"], "left"
    )

    is_unlisted = F.isnull("place")
    site_stats = joined.groupBy("news_site").agg(
        F.sum(F.when(is_unlisted, F.col("count"))).alias("unlisted_rows"),
        F.sum(F.when(is_unlisted, 0).otherwise(F.col("count"))).alias("listed_rows"),
        F.min(F.when(is_unlisted, F.col("ingestion_date"))).alias("first_date"),
        F.max(F.when(is_unlisted, F.col("ingestion_date"))).alias("last_date"),
    )
    return site_stats.filter(F.col("unlisted_rows") > 0)


def _site_lists(snapshots: DataFrame) -> DataFrame:
    """Return the ``listed_on`` date and distinct ``sites`` of each snapshot that has a list."""
    site_names = F.from_json("payload", "news_sites array<string>")["news_sites"]
    sites = F.array_compact(F.array_distinct(site_names))
    site_lists = snapshots.select(
        F.col("ingestion_date").alias("listed_on"), sites.alias("sites")
    )
    return materialize(site_lists, "site-lists").dropna(subset="sites")


def _validity_periods(site_lists: DataFrame) -> DataFrame:
    """Pair each list's date with the next list's. The collected array has one element per day."""
    dates = site_lists.agg(F.sort_array(F.collect_set("listed_on")).alias("dates"))
    indexed = dates.select("dates", F.posexplode("dates").alias("place", "listed_on"))
    return indexed.select(
        "listed_on", F.get("dates", F.col("place") + 1).alias("replaced_on")
    )
