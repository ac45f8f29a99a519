"""Load gold into the star schema and maintain the warehouse tables.

The ``stage_`` functions write tables that readers do not see until the warehouse is published.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.errors import ConstraintError
from feedlake.log import log_event
from feedlake.operators import dimensions, facts
from feedlake.operators.enrich import with_topic
from feedlake.operators.facts import (
    CONTENT_COLUMNS,
    CONTENT_REQUIRED_COLUMNS,
    TREND_REQUIRED_COLUMNS,
)
from feedlake.operators.tables import (
    create_lookup_table,
    require_columns,
    require_unique,
    union_all,
)
from feedlake.operators.warehouse_audits import (
    CONSTRAINTS,
    Constraint,
    count_constraint_violations,
)
from feedlake.plans.gold import CONTENT_TABLE
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.schemas import FACT_KEY, FOREIGN_KEYS, STAR, TREND_KEY
from feedlake.session import run_concurrently
from feedlake.skew import fits_broadcast
from feedlake.sources.scratch import materialize
from feedlake.sources.table_set import TableSet
from feedlake.sources.warehouse import Warehouse

StarTables = Mapping[str, DataFrame]

# Keys of all daily counts ever pruned. Exports delete these rows from the target database.
PRUNED_KEYS_TABLE = "pruned_trend_keys"

# Constraints checked after the facts are staged. Item uniqueness is validated before the write.
_LOAD_CONSTRAINTS = [
    r for r in CONSTRAINTS if r.table in FOREIGN_KEYS and "id_content" not in r.columns
]


def load_warehouse(
    spark: SparkSession,
    gold: str,
    warehouse: str,
    prune: bool = False,
    incremental: bool = False,
) -> DataFrame:
    """Merge published gold into the warehouse, creating it if absent; see ``load_tables``.

    An ``incremental`` load processes only the items updated in gold since the last load. It falls
    back to a full load if gold was rebuilt in between.
    """
    source = TableSet(spark, gold)
    target = Warehouse(spark, warehouse)
    content = source.read(CONTENT_TABLE)
    trends = source.read("trends_daily")
    changes = (
        source.changes_since(CONTENT_TABLE, target.notes.get(CONTENT_TABLE))
        if incremental
        else None
    )
    target.notes[CONTENT_TABLE] = source.revision(CONTENT_TABLE)
    if changes is None:
        return load_tables(content, trends, target, prune)
    return load_tables(changes, trends, target, prune, as_patch=True)


def load_tables(
    content: DataFrame,
    trends: DataFrame,
    warehouse: Warehouse,
    prune: bool = False,
    as_patch: bool = False,
) -> DataFrame:
    """Merge the three dimensions, then the two fact tables, and publish all five atomically.

    Incomplete rows are published to reject tables with a reason. With ``prune``, daily counts that
    no longer exist in gold are deleted. Returns a load summary with one row per table.
    """
    content = require_columns(content, CONTENT_COLUMNS, CONTENT_TABLE)
    trends = require_columns(trends, TREND_REQUIRED_COLUMNS, "trends_daily")
    incoming_facts = {
        "fact_content": facts.build_content_facts(content),
        "fact_trends_daily": facts.build_trend_facts(trends),
    }
    # The full text of rejected rows remains in gold, so omit it here to avoid rescanning all text.
    headlines = content.select(*CONTENT_REQUIRED_COLUMNS, "title")
    member_names, existing_tables, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(materialize, dimensions.member_names(content, trends), "members"),
            warehouse.star,
            warehouse.measure_keys,
            partial(
                stage_rejects,
                warehouse,
                "rejected_content",
                headlines,
                CONTENT_REQUIRED_COLUMNS,
            ),
            partial(
                stage_rejects,
                warehouse,
                "rejected_trends",
                trends,
                TREND_REQUIRED_COLUMNS,
            ),
        ],
    )
    members = dimensions.all_members(member_names)
    stage_dimensions(warehouse, only_grown=as_patch, **members)
    staged_facts = run_concurrently(
        warehouse.spark,
        [
            partial(
                stage_content_facts, warehouse, incoming_facts["fact_content"], as_patch
            ),
            partial(
                stage_trend_facts, warehouse, incoming_facts["fact_trends_daily"], prune
            ),
        ],
    )
    summary, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: _build_load_summary(
                existing_tables, members | incoming_facts, warehouse.star(), prune
            ),
            partial(check_loaded_rows, warehouse, *staged_facts),
        ],
    )
    warehouse.publish()
    log_event("warehouse_loaded", warehouse=warehouse.root, version=warehouse.version)
    return summary


def stage_dimensions(
    warehouse: Warehouse, only_grown: bool = True, **members: DataFrame
) -> None:
    """Merge members into the dimension named by each keyword argument.

    With ``only_grown``, existing dimensions with no new members are not rewritten. The check costs
    one Spark job per dimension, which is worthwhile for small loads.
    """

    def stage_dimension(name: str) -> None:
        existing = warehouse.table(name)
        key_column = dimensions.DIMENSION_KEYS[name]
        skip_if_unchanged = only_grown and name in warehouse
        if (
            skip_if_unchanged
            and dimensions.find_missing_members(name, existing, members[name]).isEmpty()
        ):
            return
        max_key = 0 if name == "dim_date" else warehouse.highest_key(key_column)
        warehouse.write(
            name, dimensions.merge_dimension(name, existing, members[name], max_key)
        )

    run_concurrently(
        warehouse.spark, [partial(stage_dimension, name) for name in members]
    )


def stage_content_facts(
    warehouse: Warehouse, named: DataFrame, as_patch: bool = False
) -> DataFrame:
    """Upsert rows from ``build_content_facts`` and return them as written.

    Their dimension members must already be staged, and duplicate items raise an error.
    ``as_patch`` writes only the incoming items' facts, which suits small loads.
    """
    lookups = {name: warehouse.table(name) for name in ("dim_topic", "dim_source")}
    max_key, _, *broadcast_flags = run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.highest_key, "content_key"),
            partial(require_unique, named, FACT_KEY, "the loaded content"),
            *(partial(fits_broadcast, dimension) for dimension in lookups.values()),
        ],
    )
    keyed_facts = named
    for (name, dimension), can_broadcast in zip(lookups.items(), broadcast_flags):
        keyed_facts = dimensions.with_dimension_keys(
            keyed_facts, name, dimension, FACT_KEY, can_broadcast
        )
    incoming = keyed_facts.drop("news_site", "topic_name")
    name, item_keys = "fact_content", named.select(*FACT_KEY)
    if as_patch:
        matched_keys = warehouse.read(name, STAR[name], matching=item_keys).select(
            *FACT_KEY, "content_key"
        )
        return warehouse.patch(
            name, facts.upsert_content(matched_keys, incoming, max_key), FACT_KEY
        )
    written = warehouse.write(
        name, facts.upsert_content(warehouse.table(name), incoming, max_key)
    )
    return written.join(item_keys, FACT_KEY, "left_semi")


def stage_trend_facts(
    warehouse: Warehouse, named: DataFrame, prune: bool = False
) -> DataFrame:
    """Upsert rows from ``build_trend_facts`` and return them with their dimension keys.

    Their dimension members must already be staged, and duplicate (date, topic) pairs raise an
    error. With ``prune``, existing counts that are absent from the input are deleted.
    """
    require_unique(named, ["date_key", "topic_name"], "the loaded counts")
    name = "fact_trends_daily"
    topics = warehouse.table("dim_topic")
    keyed_facts = dimensions.with_dimension_keys(
        named, "dim_topic", topics, ["date_key"]
    )
    existing = warehouse.table(name)
    incoming = keyed_facts.drop("topic_name")
    if prune:
        _record_pruned_keys(warehouse, existing.join(incoming, TREND_KEY, "left_anti"))
    warehouse.write(
        name, incoming if prune else facts.upsert_trends(existing, incoming)
    )
    return incoming


def stage_rejects(
    warehouse: Warehouse, name: str, rows: DataFrame, essentials: list[str]
) -> DataFrame:
    """Write rows missing required values to the table ``name``, with a rejection ``reason``."""
    return warehouse.write(name, facts.filter_incomplete_rows(rows, essentials))


def check_loaded_rows(
    warehouse: Warehouse, content: DataFrame, counts: DataFrame
) -> None:
    """Raise ``ConstraintError`` if the staged facts violate a star schema constraint.

    Violations in existing rows that are not part of this load do not block it.
    """
    loaded = {"fact_content": content, "fact_trends_daily": counts}
    enforce_constraints(warehouse.star() | loaded, _LOAD_CONSTRAINTS)


def enforce_constraints(star: StarTables, constraints: Sequence[Constraint]) -> None:
    """Raise ``ConstraintError`` if the tables violate any of the given constraints."""
    violations = (
        count_constraint_violations(star, constraints)
        .filter(F.col("violations") > 0)
        .collect()
    )
    if violations:
        raise ConstraintError(
            f"the star would break {[row.asDict() for row in violations]}"
        )


def prune_trends(warehouse: Warehouse, trends: DataFrame) -> DataFrame:
    """Delete daily counts whose (date, topic) pair is absent from a full refresh of ``trends``.

    An item that moved to another day or topic would otherwise be double-counted. Returns the
    deleted facts, which are also published as the table ``pruned_trends``.
    """
    existing = warehouse.table("fact_trends_daily")
    flagged = facts.mark_stale_trends(existing, trends, warehouse.table("dim_topic"))
    stale = flagged.filter("stale").select(
        "date_key", "topic_key", "topic_name", "items_count"
    )
    pruned = warehouse.write("pruned_trends", stale)
    warehouse.write("fact_trends_daily", existing.join(pruned, TREND_KEY, "left_anti"))
    _record_pruned_keys(warehouse, pruned)
    warehouse.publish()
    log_event("trends_pruned", warehouse=warehouse.root, version=warehouse.version)
    return pruned


def reclassify_facts(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reassign each content fact's topic by applying ``rules`` to its title.

    Returns the number of facts for each (``old_topic``, ``new_topic``) pair.
    """
    existing = warehouse.table("fact_content")
    old_topics = warehouse.table("dim_topic")
    classified = with_topic(existing, rules)
    transitions = warehouse.write(
        "topic_moves", classified.groupBy("topic_key", "topic").count()
    )
    stage_dimensions(warehouse, dim_topic=dimensions.topic_members(transitions))
    renamed = classified.drop("topic_key").withColumnRenamed("topic", "topic_name")
    topics = warehouse.table("dim_topic")
    rekeyed = dimensions.with_dimension_keys(
        renamed, "dim_topic", topics, ["content_key"]
    )
    warehouse.write("fact_content", rekeyed.select(*existing.columns))
    warehouse.publish()
    log_event("facts_reclassified", warehouse=warehouse.root, version=warehouse.version)

    joined = transitions.join(old_topics, "topic_key", "left")
    by_topic_pair = joined.groupBy(
        F.col("topic_name").alias("old_topic"), F.col("topic").alias("new_topic")
    )
    topic_changed = ~F.col("new_topic").eqNullSafe(F.col("old_topic"))
    return by_topic_pair.agg(F.sum("count").alias("facts")).withColumn(
        "moved", topic_changed
    )


def _record_pruned_keys(warehouse: Warehouse, counts: DataFrame) -> None:
    keys = counts.select(*TREND_KEY)
    warehouse.write(
        PRUNED_KEYS_TABLE,
        warehouse.read(PRUNED_KEYS_TABLE, keys.schema).union(keys).distinct(),
    )


def _build_load_summary(
    before: StarTables, loaded: StarTables, after: StarTables, prune: bool
) -> DataFrame:
    """Count each table's rows before and after the load, and the rows inserted and matched.

    With ``prune``, also report the ``deleted`` rows and the trend item totals before and after.
    """
    trends_table = "fact_trends_daily"
    tables_by_side = {"before": before, "loaded": loaded, "after": after}
    if prune:
        tables_by_side["deleted"] = {
            trends_table: before[trends_table].join(
                after[trends_table], TREND_KEY, "left_anti"
            )
        }
    labeled_dfs = [
        create_lookup_table(before[trends_table].sparkSession, STAR, "table_name")
    ]
    for side, tables in tables_by_side.items():
        for name, rows in tables.items():
            labels = [F.lit(name).alias("table_name"), F.lit(side).alias("side")]
            labeled_dfs.append(
                rows.select(*labels, *["items_count"] * (name == trends_table))
            )

    def rows(side: str) -> Column:
        return F.count_if(F.col("side") == side)

    def sum_items(side: str) -> Column:
        total = F.coalesce(
            F.sum(F.when(F.col("side") == side, F.col("items_count"))), F.lit(0)
        )
        return F.when(F.col("table_name") == trends_table, total)

    inserted = rows("after") - rows("before") + rows("deleted")
    summary = (
        union_all(labeled_dfs)
        .groupBy("table_name")
        .agg(
            rows("before").alias("rows_before"),
            inserted.alias("inserted"),
            (rows("loaded") - inserted).alias("matched"),
            rows("deleted").alias("deleted"),
            rows("after").alias("rows_after"),
            sum_items("before").alias("items_before"),
            sum_items("after").alias("items_after"),
        )
    )
    return summary if prune else summary.drop("deleted", "items_before", "items_after")
