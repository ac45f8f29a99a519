"""Merging of star schemas with independently assigned surrogate keys."""

from functools import partial

from pyspark.sql import SparkSession

from feedlake.errors import MissingInputError
from feedlake.log import log_event
from feedlake.operators.dimensions import NATURAL_KEYS
from feedlake.operators.reports import with_dimension_names
from feedlake.plans.warehouse import (
    check_loaded_rows,
    stage_content_facts,
    stage_dimensions,
    stage_trend_facts,
)
from feedlake.session import run_concurrently
from feedlake.skew import join_lookup
from feedlake.sources.warehouse import Warehouse


def merge_star(spark: SparkSession, source: str, target: str) -> Warehouse:
    """Upsert the star schema at ``source`` into ``target``, matching on natural keys only.

    Target dimension members keep their names and keys, and matched facts keep their ``content_key``.
    Source surrogate keys are never copied. All five tables are published atomically, and the merge
    is idempotent. An orphaned source fact aborts the merge; repair the source warehouse first.
    """
    incoming = Warehouse(spark, source)
    merged = Warehouse(spark, target)
    if not incoming.version:
        raise MissingInputError(f"no warehouse is published under {incoming.root}")
    star = incoming.star()
    stage_dimensions(
        merged,
        dim_date=star["dim_date"].dropDuplicates(["date_key"]),
        **{
            n: star[n].select(*NATURAL_KEYS[n]).distinct()
            for n in ("dim_topic", "dim_source")
        },
    )
    content_facts = with_dimension_names(
        star["fact_content"], star["dim_topic"], star["dim_source"]
    )
    trend_facts = join_lookup(
        star["fact_trends_daily"],
        star["dim_topic"],
        ["topic_key"],
        ["date_key"],
        "left",
    )
    surrogate_keys = ("content_key", "source_key", "topic_key")
    loaded = run_concurrently(
        spark,
        [
            partial(stage_content_facts, merged, content_facts.drop(*surrogate_keys)),
            partial(stage_trend_facts, merged, trend_facts.drop(*surrogate_keys)),
        ],
    )
    check_loaded_rows(merged, *loaded)
    merged.publish()
    log_event("stars_merged", source=source, target=target, version=merged.version)
    return merged
