"""Detect and repair orphaned facts, whose foreign keys have no matching dimension row."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import topic
from feedlake.functions.times import date_from_key
from feedlake.operators.dimensions import with_dimension_keys
from feedlake.operators.versions import get_latest_versions
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.schemas import FACT_KEY, FOREIGN_KEYS, ITEM_KEY, UNIQUE_KEYS
from feedlake.skew import join_lookup

# Maps each foreign key to the flag column that marks it as missing from its dimension.
MISSING_FLAGS = {
    "date_key": "no_date",
    "source_key": "no_source",
    "topic_key": "no_topic",
}


def with_missing_flags(tables: Mapping[str, DataFrame], fact_name: str) -> DataFrame:
    """Add the three ``MISSING_FLAGS`` to a fact table; false for foreign keys it does not have."""
    facts = tables[fact_name]
    for key, flag in MISSING_FLAGS.items():
        if key in FOREIGN_KEYS[fact_name]:
            dim_keys = (
                tables[FOREIGN_KEYS[fact_name][key]]
                .select(key, F.lit(False).alias(flag))
                .distinct()
            )
            facts = join_lookup(
                facts, dim_keys, [key], UNIQUE_KEYS[fact_name][0], "left"
            )
        else:
            facts = facts.withColumn(flag, F.lit(False))
    return facts.fillna(True, list(MISSING_FLAGS.values()))


def has_missing_dimension() -> Column:
    """Return a predicate that is true when any of a row's ``MISSING_FLAGS`` is set."""
    return reduce(or_, map(F.col, MISSING_FLAGS.values()))


def missing_reason() -> Column:
    """Return the comma-separated names of the flags that are set."""
    return F.concat_ws(
        ",", *(F.when(F.col(flag), flag) for flag in MISSING_FLAGS.values())
    )


def plan_content_repairs(
    orphans: DataFrame, silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive missing dimension values for content facts and flag repairable rows as ``mendable``.

    The date comes from the date key, the site from the item's latest silver row and the topic from
    the stored title. ``published_date``, ``news_site`` and ``topic`` are null unless the
    corresponding dimension row is missing.
    """
    item_keys = orphans.filter("no_source").select(*FACT_KEY).toDF(*ITEM_KEY).distinct()
    versions = join_lookup(
        silver, item_keys, ITEM_KEY, ["updated_at_ts", "ingestion_date"]
    )
    sites = get_latest_versions(versions, ["news_site"]).toDF(*FACT_KEY, "news_site")
    repairs = orphans.join(sites, FACT_KEY, "left").withColumns(
        {
            "news_site": F.when(F.col("no_source"), F.col("news_site")),
            "topic": F.when(F.col("no_topic"), topic(F.col("title"), rules)),
        }
    )
    return _with_date_repair(
        repairs, ~F.col("no_source") | F.col("news_site").isNotNull()
    )


def plan_trend_repairs(orphans: DataFrame) -> DataFrame:
    """Plan repairs for orphaned trend facts. Only a missing date can be recovered."""
    return _with_date_repair(orphans, ~F.col("no_topic"))


def apply_content_repairs(
    repairs: DataFrame, dim_topic: DataFrame, dim_source: DataFrame
) -> DataFrame:
    """Replace the dangling foreign keys of repairable content facts with the new dimension keys."""
    facts = repairs.withColumnsRenamed(
        {
            "topic": "topic_name",
            "topic_key": "stored_topic_key",
            "source_key": "stored_source_key",
        }
    )
    facts = with_dimension_keys(facts, "dim_topic", dim_topic, FACT_KEY)
    facts = with_dimension_keys(facts, "dim_source", dim_source, FACT_KEY)
    resolved_keys = {
        key: F.coalesce(key, f"stored_{key}") for key in ("topic_key", "source_key")
    }
    return facts.withColumns(resolved_keys).drop("topic_name", "news_site")


def _with_date_repair(orphans: DataFrame, other_keys_repairable: Column) -> DataFrame:
    recovered_date = F.when(F.col("no_date"), date_from_key(F.col("date_key")))
    is_repairable = other_keys_repairable & (
        ~F.col("no_date") | recovered_date.isNotNull()
    )
    return orphans.withColumns(
        {"published_date": recovered_date, "mendable": is_repairable}
    )
