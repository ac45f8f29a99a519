"""Gold layer jobs that enrich the latest version of each item and maintain four rollups."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedlake.log import log_event
from feedlake.operators.endpoints import union_endpoints
from feedlake.operators.enrich import enrich
from feedlake.operators.rollups import (
    ROLLUPS,
    compute_rollup_deltas,
    apply_rollup_deltas,
    compute_rollup,
)
from feedlake.operators.versions import get_latest_versions, detect_revisions
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.schemas import ITEM_KEY
from feedlake.session import run_concurrently
from feedlake.sources.journal import Journal
from feedlake.sources.scratch import materialize
from feedlake.sources.silver import read_silver_dates, read_silver_tables
from feedlake.sources.table_set import TableSet

CONTENT_TABLE = "content_enriched"
GOLD_TABLES = [CONTENT_TABLE, *ROLLUPS]


def refresh_gold(
    spark: SparkSession,
    silver: str | Iterable[str],
    gold: str,
    rules: Rules = DEFAULT_RULES,
) -> TableSet:
    """Rebuild all five gold tables from one or more silver paths and publish them together.

    Text is enriched only once, as each rollup reads just its grouping columns from the written table.
    """
    tables = TableSet(spark, gold)
    silver_paths = [silver] if isinstance(silver, str) else list(silver)
    for journal in (Journal(spark, path) for path in silver_paths):
        tables.notes[journal.root] = journal.position()
    items = get_latest_versions(
        union_endpoints(read_silver_tables(spark, silver_paths))
    )
    content = tables.write(CONTENT_TABLE, enrich(items, rules))
    run_concurrently(
        spark,
        [
            partial(tables.write, name, compute_rollup(content, name))
            for name in ROLLUPS
        ],
    )
    tables.publish()
    log_event("gold_refreshed", gold=gold, version=tables.version)
    return tables


def catch_up_gold(
    spark: SparkSession, silver: str, gold: str, rules: Rules = DEFAULT_RULES
) -> list[date]:
    """Update gold from the silver partitions written since the last run, and return their dates.

    The silver journal position is published with the tables, so a failed update can be retried.
    """
    tables = TableSet(spark, gold)
    journal = Journal(spark, silver)
    dates, tables.notes[journal.root] = journal.news(tables.notes.get(journal.root))
    if dates:
        update_gold(read_silver_dates(spark, silver, dates), tables, rules)
    return dates


def update_gold(
    incoming: DataFrame, tables: TableSet, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert incoming silver rows into gold, with the same result as a full refresh.

    Only new or revised items are enriched and written, and the rollups are updated incrementally.
    Returns the deltas of the daily topic counts.
    """
    spark = tables.spark
    group_columns = sorted(
        {column for columns in ROLLUPS.values() for column in columns}
    )
    candidates = materialize(get_latest_versions(incoming), "arrivals")
    stored = tables.read(CONTENT_TABLE, matching=candidates.select(*ITEM_KEY))
    revisions = detect_revisions(
        stored, candidates, group_columns, partial(tables.read, CONTENT_TABLE, None)
    )
    enriched = materialize(enrich(revisions, rules), "revisions")

    deltas = {
        name: compute_rollup_deltas(tables.read(name), enriched, name)
        for name in ROLLUPS
    }
    writes = [
        partial(tables.write, name, apply_rollup_deltas(deltas[name], name))
        for name in ROLLUPS
    ]
    run_concurrently(
        spark,
        [
            *writes,
            partial(tables.patch, CONTENT_TABLE, enriched.drop("replaced"), ITEM_KEY),
        ],
    )
    tables.publish()
    log_event("gold_updated", gold=tables.root, version=tables.version)
    return deltas["trends_daily"]
