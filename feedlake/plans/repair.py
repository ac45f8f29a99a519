"""Repair orphaned facts, which are omitted from reports and violate foreign key constraints."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.log import log_event
from feedlake.operators import dimensions, repairs
from feedlake.operators.endpoints import union_endpoints
from feedlake.operators.reports import with_dimension_names
from feedlake.operators.tables import union_all
from feedlake.operators.warehouse_audits import CONSTRAINTS
from feedlake.plans.warehouse import enforce_constraints, stage_dimensions
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.schemas import FOREIGN_KEYS, STAR
from feedlake.sources.scratch import materialize
from feedlake.sources.silver import read_silver_tables
from feedlake.sources.warehouse import Warehouse


def repair_warehouse(
    spark: SparkSession,
    warehouse: str,
    silver: str | Iterable[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Repair or quarantine facts that lack a valid date, source or topic reference.

    Missing dimension members are inserted with new keys. A fact that cannot be fully repaired adds
    no members and is moved unchanged, with a ``reason``, to ``quarantined_<table>``. All changes
    are published atomically after foreign keys are validated. Returns the action taken for each
    orphaned fact.
    """
    target = Warehouse(spark, warehouse)
    flagged_tables = {
        name: repairs.with_missing_flags(target.star(), name) for name in FOREIGN_KEYS
    }
    content, counts = (
        df.filter(repairs.has_missing_dimension()) for df in flagged_tables.values()
    )
    items = union_endpoints(read_silver_tables(spark, silver))
    content = materialize(
        repairs.plan_content_repairs(content, items, rules), "broken-content"
    )
    counts = materialize(repairs.plan_trend_repairs(counts), "broken-counts")

    repairable_content = content.filter("mendable")
    repairable_counts = counts.filter("mendable")
    stage_dimensions(
        target,
        dim_date=dimensions.date_members(repairable_content, repairable_counts),
        dim_topic=dimensions.topic_members(repairable_content),
        dim_source=dimensions.source_members(repairable_content),
    )
    topics = target.table("dim_topic")
    sources = target.table("dim_source")
    repaired_dfs = [
        repairs.apply_content_repairs(repairable_content, topics, sources),
        repairable_counts.withColumn("stored_topic_key", F.col("topic_key")),
    ]
    outcomes = []
    for (name, df), orphaned, repaired in zip(
        flagged_tables.items(), (content, counts), repaired_dfs
    ):
        unrepairable = orphaned.filter(~F.col("mendable"))
        if not orphaned.isEmpty():
            target.write(
                name, union_all([df.filter(~repairs.has_missing_dimension()), repaired])
            )
            _quarantine_facts(target, name, unrepairable)
        quarantined = unrepairable.withColumnRenamed(
            "topic_key", "stored_topic_key"
        ).drop("source_key")
        for action, facts in (("mended", repaired), ("quarantined", quarantined)):
            outcomes.append(
                facts.withColumns({"table_name": F.lit(name), "action": F.lit(action)})
            )
    enforce_constraints(
        target.star(), [rule for rule in CONSTRAINTS if rule.kind == "reference"]
    )
    target.publish()
    log_event("warehouse_repaired", warehouse=warehouse, version=target.version)

    report = with_dimension_names(
        union_all(outcomes).drop("news_site"), topics, sources
    )
    key_columns = ["table_name", "content_key", "date_key", "stored_topic_key"]
    flag_columns = repairs.MISSING_FLAGS.values()
    return report.select(
        *key_columns, *flag_columns, "action", "news_site", "topic_name"
    )


def _quarantine_facts(warehouse: Warehouse, name: str, facts: DataFrame) -> None:
    rejected = facts.select(*STAR[name].names, repairs.missing_reason().alias("reason"))
    quarantine_table = f"quarantined_{name}"
    warehouse.write(
        quarantine_table,
        warehouse.read(quarantine_table, rejected.schema).union(rejected),
    )
