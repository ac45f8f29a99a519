"""Resumable end-to-end pipeline, from landed pages to the warehouse."""

from collections.abc import Collection
from dataclasses import dataclass, fields
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from feedlake.errors import ConfigurationError
from feedlake.log import log_event
from feedlake.operators.endpoints import union_endpoints
from feedlake.plans.extract import STATE_TABLE, run_extract
from feedlake.plans.gold import GOLD_TABLES, catch_up_gold, refresh_gold
from feedlake.plans.silver import catch_up_silver
from feedlake.plans.snapshot import read_snapshots, run_snapshot
from feedlake.plans.warehouse import load_warehouse
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.schemas import INGEST_STATE
from feedlake.sources import files
from feedlake.sources.bronze import Bronze
from feedlake.sources.silver import read_silver_tables
from feedlake.sources.table_set import TableSet
from feedlake.sources.warehouse import Warehouse

STAGES = ("extract", "snapshot", "silver", "gold", "load")


@dataclass(frozen=True)
class Lake:
    """Storage paths for each layer. ``silver_history`` lists read-only historical silver paths."""

    pages: str
    feed_info: str
    state: str
    bronze: str
    snapshots: str
    silver: str
    gold: str
    warehouse: str
    rejected_entries: str
    refused_lines: str
    progress: str
    silver_history: tuple[str, ...] = ()

    @classmethod
    def under(cls, root: str, **overrides) -> "Lake":
        """Create a lake with each layer at ``<root>/<layer>``, unless set in ``overrides``."""
        layers = [layer.name for layer in fields(cls) if layer.name != "silver_history"]
        return cls(
            **{name: f"{root.rstrip('/')}/{name}" for name in layers} | overrides
        )

    @property
    def all_silver(self) -> tuple[str, ...]:
        """All silver paths that gold is built from."""
        return (*self.silver_history, self.silver)


def run_pipeline(
    spark: SparkSession,
    lake: Lake,
    run_name: str,
    since: date | None = None,
    until: date | None = None,
    stop_after: str = STAGES[-1],
    rules: Rules = DEFAULT_RULES,
    prune: bool = False,
    incremental: bool = False,
    skip: Collection[str] = (),
) -> dict[str, object]:
    """Run the pipeline stages in dependency order.

    A failed stage aborts the run. Each completed stage writes a marker file under ``run_name``, so
    rerunning with that name resumes where the run stopped, and a new name starts over.
    Returns the result of each stage that ran. Use ``skip`` to omit stages, such as the
    snapshot for a feed that has no metadata document.

    An ``incremental`` run updates gold and the content fact table instead of rebuilding them, so
    writes scale with the day's changes rather than the lake's size. It does not detect rule changes.
    """
    if not {stop_after, *skip} <= set(STAGES):
        raise ConfigurationError(f"a stage must be one of {', '.join(STAGES)}")
    if incremental and TableSet(spark, lake.gold).version:
        gold_job = partial(catch_up_gold, spark, lake.silver, lake.gold, rules)
    else:
        gold_job = partial(refresh_gold, spark, lake.all_silver, lake.gold, rules)
    jobs = {
        "extract": lambda: run_extract(
            spark,
            lake.pages,
            lake.state,
            lake.bronze,
            lake.rejected_entries,
            since,
            until,
        ),
        "snapshot": lambda: run_snapshot(
            spark, lake.feed_info, lake.snapshots, since, until
        ),
        "silver": lambda: catch_up_silver(
            spark,
            lake.bronze,
            lake.silver,
            lake.refused_lines,
            f"{lake.progress}/silver",
        ),
        "gold": gold_job,
        "load": lambda: load_warehouse(
            spark, lake.gold, lake.warehouse, prune, incremental
        ),
    }
    results = {}
    for stage in (
        name for name in STAGES[: STAGES.index(stop_after) + 1] if name not in skip
    ):
        marker_path = f"{lake.progress}/runs/{quote(run_name, safe='')}/{stage}.done"
        if files.exists(spark, marker_path):
            log_event("stage_already_done", run=run_name, stage=stage)
            continue
        results[stage] = jobs[stage]()
        files.create_text_if_absent(spark, marker_path, "")
    return results


def read_lake_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Read all fourteen output tables of a completed run, keyed by name."""
    gold = TableSet(spark, lake.gold)
    return {
        STATE_TABLE: TableSet(spark, lake.state).read(STATE_TABLE, INGEST_STATE),
        "bronze": Bronze(spark, lake.bronze).read(),
        "metadata_snapshot": read_snapshots(spark, lake.snapshots),
        "silver": union_endpoints(read_silver_tables(spark, lake.all_silver)),
        **{name: gold.read(name) for name in GOLD_TABLES},
        **Warehouse(spark, lake.warehouse).star(),
    }
