"""Star schema audits for fact freshness and for constraints that file storage does not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import date_key
from feedlake.operators.tables import create_lookup_table, union_all
from feedlake.schemas import (
    FACT_KEY,
    FOREIGN_KEYS,
    OPTIONAL_COLUMNS,
    STAR,
    TREND_KEY,
    UNIQUE_KEYS,
)


class Constraint(NamedTuple):
    """An integrity constraint on a star schema table."""

    table: str
    kind: str
    columns: list[str]


CONSTRAINTS = [
    *(
        Constraint(table, "unique", key)
        for table, keys in UNIQUE_KEYS.items()
        for key in keys
    ),
    *(Constraint(table, "not_null", ["*"]) for table in STAR),
    *(
        Constraint(table, "reference", [key])
        for table, keys in FOREIGN_KEYS.items()
        for key in keys
    ),
]


def count_constraint_violations(
    star: Mapping[str, DataFrame], constraints: Sequence[Constraint] = CONSTRAINTS
) -> DataFrame:
    """Return one row per constraint with its number of ``violations``, including zeros.

    ``unique`` counts duplicates beyond the first row per key, ``not_null`` counts rows with a null
    in a required column, and ``reference`` counts facts with an orphaned foreign key.

    Each table is scanned once and all constraints share one aggregation. A row emits an entry for
    each applicable constraint, and dimension rows also emit referenced keys with ``offers`` set.
    A unique key may occur only once; any other entry needs a match with ``offers`` set.
    """
    value_counts = (
        union_all(
            df.select(F.inline(_constraint_entries(table, constraints)))
            for table, df in star.items()
        )
        .groupBy("number", "first", "second")
        .agg(F.count("*").alias("uses"), F.bool_or("offers").alias("offered"))
    )
    violation_counts = value_counts.groupBy("number").agg(
        F.sum(F.col("uses") - 1).alias("repeats"),
        F.sum(F.when(~F.col("offered"), F.col("uses"))).alias("unoffered"),
    )
    labels = [[c.table, c.kind, ",".join(c.columns)] for c in constraints]
    constraint_lookup = create_lookup_table(
        violation_counts.sparkSession, labels, "label"
    )
    table, kind, columns = (F.col("label")[index] for index in range(3))
    violations = F.when(kind == "unique", F.col("repeats")).otherwise(
        F.col("unoffered")
    )
    return constraint_lookup.join(violation_counts, "number", "left").select(
        table.alias("table_name"),
        kind.alias("rule"),
        columns.alias("column_names"),
        F.coalesce(violations, F.lit(0)).alias("violations"),
    )


def find_trend_mismatches(
    content_facts: DataFrame, trend_facts: DataFrame
) -> DataFrame:
    """Return the date and topic pairs whose stored count differs from the content fact count."""
    expected = content_facts.groupBy(*TREND_KEY).agg(
        F.count("*").alias("content_items")
    )
    stored = trend_facts.select(*TREND_KEY, F.col("items_count").alias("trend_items"))
    joined = stored.join(expected, TREND_KEY, "full").fillna({"content_items": 0})
    difference = F.coalesce("trend_items", F.lit(0)) - F.col("content_items")
    return joined.withColumn("difference", difference).filter(difference != 0)


def audit_freshness(items: DataFrame, facts_with_names: DataFrame) -> DataFrame:
    """Compare the full set of ``items`` with facts from ``with_dimension_names``, per content type.

    Counts the facts that are ``not_loaded``, ``only_stored``, ``up_to_date`` and ``outdated``, and
    breaks outdated facts down by attribute. Text is compared by hash to avoid shuffling it.
    """
    text_hash = F.xxhash64("title", F.isnull("title"), "summary")

    def build_comparison_struct(
        name: str, day: Column | str, topic_column: str
    ) -> Column:
        values = F.struct(day, "news_site", topic_column, text_hash)
        return values.cast(
            "struct<day: long, site: string, topic: string, text: long>"
        ).alias(name)

    incoming = items.select(
        F.col("id").alias("id_content"),
        "content_type",
        build_comparison_struct("new", date_key(F.col("published_date")), "topic"),
    )
    stored = facts_with_names.select(
        *FACT_KEY, build_comparison_struct("old", "date_key", "topic_name")
    )
    old, new = F.col("old"), F.col("new")
    attributes = ("day", "site", "topic", "text")
    return (
        stored.join(incoming, FACT_KEY, "full")
        .groupBy("content_type")
        .agg(
            F.count_if(old.isNull()).alias("not_loaded"),
            F.count_if(new.isNull()).alias("only_stored"),
            F.count_if(old == new).alias("up_to_date"),
            F.count_if(old != new).alias("outdated"),
            *(
                F.count_if((old != new) & ~old[name].eqNullSafe(new[name])).alias(
                    f"{name}_differs"
                )
                for name in attributes
            ),
        )
    )


def _constraint_entries(table: str, constraints: Sequence[Constraint]) -> Column:
    """Build a row's array of checked values and referenced keys, tagged by constraint index."""
    required = [name for name in STAR[table].names if name not in OPTIONAL_COLUMNS]
    entries = []
    for index, (constrained_table, kind, columns) in enumerate(constraints):
        if constrained_table != table:
            if (
                kind == "reference"
                and FOREIGN_KEYS[constrained_table][columns[0]] == table
            ):
                entries.append(_constraint_entry(index, columns, offers=True))
        elif kind == "unique":
            entries.append(_constraint_entry(index, columns))
        elif kind == "not_null":
            entries.append(
                F.when(
                    reduce(or_, map(F.isnull, required)), _constraint_entry(index, [])
                )
            )
        else:
            entries.append(
                F.when(F.isnotnull(columns[0]), _constraint_entry(index, columns))
            )
    return F.array(*entries)


def _constraint_entry(index: int, columns: list[str], offers: bool = False) -> Column:
    first, second, *_ = [*map(F.col, columns), F.lit(None), F.lit(None)]
    return F.struct(
        F.lit(index).alias("number"),
        first.cast("string").alias("first"),
        second.cast("string").alias("second"),
        F.lit(offers).alias("offers"),
    )
