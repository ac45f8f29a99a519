"""Item deduplication, revision detection and version history."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import topic
from feedlake.operators.ordered import (
    next_row,
    previous_row,
    rows_before,
    with_window_scans,
)
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.schemas import ITEM_KEY
from feedlake.skew import build_hot_key_predicate

# The latest version sorts last in this order, with nulls first. Update time takes precedence, then
# ingestion date; the remaining columns are tiebreakers that keep reruns deterministic.
METADATA_ORDER = ["updated_at_ts", "ingestion_date", "published_at", "news_site"]
TEXT_TIEBREAKERS = ["title", "summary"]
VERSION_ORDER = [*METADATA_ORDER, *TEXT_TIEBREAKERS]


def get_ranking_columns(columns: Sequence[str]) -> list[str]:
    """Return the ordering columns needed to select ``columns`` from the latest version.

    Tiebreakers after the last requested column cannot affect the result and are omitted, so
    counting topics or sites never reads or shuffles the summaries.
    """
    extra_columns = [name for name in columns if name not in VERSION_ORDER]
    if extra_columns:
        return [*VERSION_ORDER, *extra_columns]
    return VERSION_ORDER[: max(map(VERSION_ORDER.index, columns)) + 1]


def get_latest_versions(
    silver: DataFrame,
    columns: Sequence[str] | None = None,
    key: Sequence[str] = ITEM_KEY,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest silver row per ``key``, with the given ``columns`` (all by default).

    ``aggregates`` are computed over all rows for the key. This uses an aggregation rather than a
    window, so each task shuffles one candidate per item, even for frequently updated articles.
    """
    columns = columns or [name for name in silver.columns if name not in key]
    latest = F.max(F.struct(*get_ranking_columns(columns))).alias("newest")
    items = silver.groupBy(*key).agg(
        latest, *(c.alias(name) for name, c in aggregates.items())
    )
    return items.select(*key, *(f"newest.`{name}`" for name in columns), *aggregates)


def detect_revisions(
    items: DataFrame,
    incoming: DataFrame,
    replaced_columns: Sequence[str],
    read_texts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``incoming`` rows that are new or supersede their stored version in ``items``.

    Both inputs have one row per item and are compared on ``METADATA_ORDER``. Stored text is needed
    only to break ties, so ``read_texts`` receives just the tied keys. The ``replaced`` struct holds
    the ``replaced_columns`` of the superseded row, and is null for a new item. ``incoming`` is
    read more than once.
    """
    rank = F.struct(*METADATA_ORDER)
    texts = F.struct(*(name for name in TEXT_TIEBREAKERS if name in incoming.columns))
    stored = items.select(
        *ITEM_KEY, rank.alias("_held"), F.struct(*replaced_columns).alias("replaced")
    )
    joined = incoming.join(stored, ITEM_KEY, "left")
    tied_keys = joined.filter(rank == F.col("_held")).select(*ITEM_KEY)
    stored_texts = read_texts(tied_keys).select(*ITEM_KEY, texts.alias("_texts"))
    is_newer = (
        F.col("_held").isNull() | (rank > F.col("_held")) | (texts > F.col("_texts"))
    )
    return (
        joined.join(stored_texts, ITEM_KEY, "left")
        .filter(is_newer)
        .drop("_held", "_texts")
    )


def build_version_history(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per item and parseable update time, with its validity interval and change flags."""
    dated = silver.filter(F.col("updated_at_ts").isNotNull())
    versions = get_latest_versions(
        dated, ["title", "summary"], key=[*ITEM_KEY, "updated_at_ts"]
    )
    tracked_columns = ("title", "summary", "topic")
    history = with_window_scans(
        versions.withColumn("topic", topic(F.col("title"), rules)),
        ITEM_KEY,
        ["updated_at_ts"],
        build_hot_key_predicate(silver, ITEM_KEY),
        earlier=rows_before(),
        before=previous_row(*tracked_columns),
        after=next_row("updated_at_ts"),
    )
    previous = F.col("before")
    return history.select(
        "content_type",
        "id",
        (F.col("earlier") + 1).alias("version_no"),
        F.col("updated_at_ts").alias("valid_from"),
        F.col("after.updated_at_ts").alias("valid_to"),
        "topic",
        *(
            (previous.isNotNull() & ~previous[name].eqNullSafe(F.col(name))).alias(
                f"{name}_changed"
            )
            for name in tracked_columns
        ),
    )
