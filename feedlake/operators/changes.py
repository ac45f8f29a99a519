"""Change detection: identify which fetched entries are new or updated.

The ingest state holds the latest update timestamp seen for each item. Only timestamps are
compared, never item content, and items are never deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.ordered import preceding_max, rows_before, with_window_scans
from feedlake.operators.pages import ARRIVAL_ORDER, CRAWL_KEY, filter_valid_entries
from feedlake.operators.tables import union_all
from feedlake.schemas import ENDPOINTS, INGEST_STATE, STATE_KEY
from feedlake.skew import build_hot_key_predicate

OUTCOMES = ("rejected", "new", "updated", "skipped")


def classify_changes(entries: DataFrame, state: DataFrame) -> DataFrame:
    """Add a ``decision`` to each valid entry: ``new``, ``updated`` or ``skipped``.

    The result is equivalent to processing entries sequentially in arrival order. State timestamps
    never decrease, so this reduces to a running maximum with the stored state as each item's
    first record. ``entries`` is read more than once.
    """
    history = with_window_scans(
        union_all([entries, state.select(*STATE_KEY, "updated_at")]),
        STATE_KEY,
        ARRIVAL_ORDER,
        build_hot_key_predicate(entries, STATE_KEY),
        times_seen=rows_before(),
        newest_seen=preceding_max(F.col("updated_at")),
    )
    updated_at = F.col("updated_at")
    newest_seen = F.col("newest_seen")
    is_newer = updated_at.isNotNull() & (
        newest_seen.isNull() | (updated_at > newest_seen)
    )
    is_new = F.col("times_seen") == 0
    decision = F.when(is_new, "new").when(is_newer, "updated").otherwise("skipped")
    fetched = history.filter(F.col("page_id").isNotNull())
    return fetched.select(*entries.columns, decision.alias("decision"))


def classify_entries(entries: DataFrame, state: DataFrame) -> DataFrame:
    """Classify the valid entries from ``explode_entries_with_payload``.

    Only new and updated entries keep their payload, in the ``line`` column.
    """
    classified = classify_changes(filter_valid_entries(entries), state)
    line = F.when(F.col("decision") != "skipped", F.col("payload"))
    return classified.withColumn("line", line).drop("payload")


def filter_changed_entries(classified: DataFrame) -> DataFrame:
    """Return the new and updated entries, which need to be written to bronze."""
    return classified.filter(F.col("decision") != "skipped")


def get_state_updates(changes: DataFrame) -> DataFrame:
    """Return the state rows to upsert for the output of ``filter_changed_entries``."""
    updates = changes.groupBy(*STATE_KEY).agg(F.max("updated_at").alias("updated_at"))
    return updates.select(*INGEST_STATE.names)


def advance_state(state: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert valid entries into the state and return the full state with a ``change`` column.

    ``change`` is ``inserted``, ``raised`` (timestamp advanced) or ``unchanged``. Entry order and
    duplicates do not affect the result.
    """
    stored = state.select(
        *STATE_KEY, F.col("updated_at").alias("stored"), F.lit(1).alias("known")
    )
    merged = (
        union_all([stored, entries.select(*STATE_KEY, "updated_at")])
        .groupBy(*STATE_KEY)
        .agg(*(F.max(name).alias(name) for name in ("known", "stored", "updated_at")))
    )
    latest = F.greatest("stored", "updated_at")
    change = (
        F.when(F.col("known").isNull(), "inserted")
        .when(latest.eqNullSafe(F.col("stored")), "unchanged")
        .otherwise("raised")
    )
    return merged.select(
        "endpoint", "item_id", latest.alias("updated_at"), change.alias("change")
    )


def ingest_counts(
    pages: DataFrame,
    rejected: DataFrame,
    classified: DataFrame,
    written: DataFrame,
    endpoints: Sequence[str] = ENDPOINTS,
) -> DataFrame:
    """Compute ingest counters per run and endpoint, with zeros for endpoints that had no data."""
    expected_endpoints = F.array_union(F.lit(list(endpoints)), F.array("endpoint"))
    events = union_all(
        [
            pages.select("run_id", F.explode(expected_endpoints).alias("endpoint")),
            rejected.select(*CRAWL_KEY, F.lit("rejected").alias("event")),
            classified.select(*CRAWL_KEY, F.col("decision").alias("event")),
            written.select(*CRAWL_KEY, F.lit("bronze_written").alias("event")),
        ]
    )
    event = F.col("event")
    counters = events.groupBy(*CRAWL_KEY).agg(
        F.count_if(event.isNull()).alias("pages"),
        F.count_if(event.isin(*OUTCOMES)).alias("fetched"),
        *(
            F.count_if(event == name).alias(name)
            for name in (*OUTCOMES, "bronze_written")
        ),
    )
    return counters.filter(F.col("pages") > 0).drop("pages")
