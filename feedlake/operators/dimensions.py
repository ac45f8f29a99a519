"""Dimension members and surrogate keys for the star schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.times import date_key
from feedlake.operators.tables import require_columns, union_all
from feedlake.skew import fits_broadcast, join_lookup, get_split_count

# The primary key and natural key columns of each dimension.
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_topic": "topic_key",
    "dim_source": "source_key",
}
NATURAL_KEYS = {
    "dim_date": ["date_key"],
    "dim_topic": ["topic_name"],
    "dim_source": ["news_site", "content_type"],
}


def date_members(*tables: DataFrame) -> DataFrame:
    """Return the distinct publication dates in the tables, without filling gaps."""
    day = F.col("published_date")
    return _union_distinct(tables, ["published_date"]).select(
        date_key(day).alias("date_key"),
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
    )


def topic_members(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-blank topics in the tables, without trimming whitespace."""
    return (
        _union_distinct(tables, ["topic"])
        .filter(is_valid_topic(F.col("topic")))
        .toDF("topic_name")
    )


def source_members(*tables: DataFrame) -> DataFrame:
    """Return the distinct (site, content type) pairs in the tables. Blank sites are kept."""
    return _union_distinct(tables, NATURAL_KEYS["dim_source"])


def member_names(content: DataFrame, *trends: DataFrame) -> DataFrame:
    """Return the distinct (date, topic, site, type) rows in enriched items and daily trends.

    This lets ``all_members`` derive all three dimensions from one column-pruned scan of gold.
    """
    shared_cols = ["published_date", "topic"]
    items = require_columns(
        content, [*shared_cols, *NATURAL_KEYS["dim_source"]], "gold"
    )
    return union_all(
        [items, *(require_columns(t, shared_cols, "gold") for t in trends)]
    ).distinct()


def all_members(df: DataFrame) -> dict[str, DataFrame]:
    """Derive the members of all three dimensions from ``member_names`` output or enriched items."""
    return {
        "dim_date": date_members(df),
        "dim_topic": topic_members(df),
        "dim_source": source_members(df),
    }


def is_valid_topic(name: Column) -> Column:
    """Check that a topic name is neither null nor blank. The result is never null."""
    return name.isNotNull() & name.rlike(r"(?U)\S")


class SurrogateKeyAllocator:
    """Allocates keys greater than ``key_offset`` without moving all rows to a single partition.

    Rows are hashed by ``natural_key`` into buckets that are numbered independently. Their keys
    interleave, so few values are skipped. Keys do not depend on which task processes a row, so
    task retries produce the same keys.
    """

    def __init__(
        self, rows: DataFrame, natural_key: Sequence[str], key_offset: int
    ) -> None:
        self.count = get_split_count(rows)
        self.above = key_offset
        self.stripe = F.pmod(F.xxhash64(*natural_key), F.lit(self.count))

    def key(self, row_num: Column) -> Column:
        """Return a row's surrogate key from its 1-based position among its bucket's new rows."""
        return self.above + 1 + (row_num.cast("long") - 1) * self.count + self.stripe


def find_missing_members(
    name: str, existing: DataFrame, members: DataFrame
) -> DataFrame:
    """Filter the distinct ``members`` to those missing from the existing dimension."""
    return members.join(existing, NATURAL_KEYS[name], "left_anti")


def merge_dimension(
    name: str, existing: DataFrame, members: DataFrame, key_offset: int
) -> DataFrame:
    """Insert missing ``members`` into a dimension, leaving existing rows and keys unchanged.

    Dates use their natural key; other new members get surrogate keys greater than ``key_offset``.
    """
    key = DIMENSION_KEYS[name]
    natural_key = NATURAL_KEYS[name]
    new_members = find_missing_members(name, existing, members)
    if key not in natural_key:
        allocator = SurrogateKeyAllocator(new_members, natural_key, key_offset)
        row_num = F.row_number().over(
            Window.partitionBy(allocator.stripe).orderBy(*natural_key)
        )
        new_members = new_members.withColumn(key, allocator.key(row_num))
    return existing.unionByName(new_members)


def with_dimension_keys(
    rows: DataFrame,
    name: str,
    dimension: DataFrame,
    spread_by: Sequence[str],
    small: bool | None = None,
) -> DataFrame:
    """Add each row's dimension key, or null if no member matches.

    A duplicated natural key resolves to its lowest dimension key, so the join never fans out.
    Pass ``small`` if the result of ``fits_broadcast`` for the dimension is already known.
    """
    key = DIMENSION_KEYS[name]
    natural_key = NATURAL_KEYS[name]
    key_lookup = dimension.groupBy(*natural_key).agg(F.min(key).alias(key))
    small = fits_broadcast(dimension) if small is None else small
    return join_lookup(rows, key_lookup, natural_key, spread_by, "left", small)


def _union_distinct(tables: Sequence[DataFrame], columns: list[str]) -> DataFrame:
    combined = union_all(require_columns(table, columns, "gold") for table in tables)
    return combined.distinct().dropna()
