"""Audit ingestion for state mismatches, gaps, unversioned edits and schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.json_text import field_types
from feedlake.operators.ordered import top_k_per_group
from feedlake.operators.pages import explode_page_entries, filter_valid_entries
from feedlake.operators.tables import union_all
from feedlake.schemas import ENDPOINTS, STATE_KEY
from feedlake.sources.scratch import materialize


def find_state_mismatches(state: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile the ingest state with the silver rows and return the items that differ.

    The ``finding`` is ``not_landed``, ``not_in_state``, ``state_ahead`` (a change was recorded but
    never landed) or ``state_behind``. A null update timestamp counts as earlier than any other.
    """
    state_rows = state.select(
        *STATE_KEY,
        F.col("updated_at").alias("state_updated_at"),
        F.lit(1).alias("in_state")
    )
    lake_rows = silver.select(
        F.col("id").alias("item_id"),
        F.col("content_type").alias("endpoint"),
        F.col("updated_at_ts").alias("lake_updated_at"),
        F.lit(1).alias("in_lake"),
    )
    agg_columns = ("state_updated_at", "lake_updated_at", "in_state", "in_lake")
    grouped = union_all([state_rows, lake_rows]).groupBy(*STATE_KEY)
    comparison = grouped.agg(*(F.max(name).alias(name) for name in agg_columns))
    state_ts = F.col("state_updated_at")
    lake_ts = F.col("lake_updated_at")
    finding = (
        F.when(F.isnull("in_lake"), "not_landed")
        .when(F.isnull("in_state"), "not_in_state")
        .when(state_ts.eqNullSafe(lake_ts), None)
        .when(lake_ts.isNull() | (state_ts > lake_ts), "state_ahead")
        .otherwise("state_behind")
    )
    findings = comparison.select(
        "endpoint", "item_id", finding.alias("finding"), state_ts, lake_ts
    )
    return findings.filter(F.col("finding").isNotNull())


def find_ingestion_gaps(
    silver: DataFrame, endpoints: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Return the dates within the lake's date range on which an endpoint ingested no rows.

    The silver layer silently skips these dates. ``whole_feed`` is true when no endpoint ingested
    anything, which suggests a missed run rather than an endpoint with no new data.
    """
    ingested_dates = silver.select(
        F.col("content_type").alias("endpoint"), "ingestion_date"
    )
    ingested_dates = materialize(ingested_dates.distinct(), "landing-days")
    epoch_day = F.unix_date("ingestion_date")
    date_range = ingested_dates.agg(
        F.sequence(F.min(epoch_day), F.max(epoch_day)).alias("days")
    )
    expected = date_range.select(F.explode("days").alias("day")).withColumn(
        "endpoint", F.explode(F.lit(list(endpoints)))
    )
    calendar = expected.join(
        ingested_dates.withColumn("day", epoch_day), ["endpoint", "day"], "left"
    )
    endpoint_window = Window.partitionBy("endpoint").orderBy("day")
    daily_status = calendar.select(
        "endpoint",
        F.date_from_unix_date("day").alias("missing_date"),
        F.max("ingestion_date").over(endpoint_window).alias("last_landed"),
        (F.count("ingestion_date").over(Window.partitionBy("day")) == 0).alias(
            "whole_feed"
        ),
    )
    return daily_status.filter(~F.col("missing_date").eqNullSafe(F.col("last_landed")))


def find_unversioned_edits(pages: DataFrame) -> DataFrame:
    """Find item versions edited without a new ``updated_at``, which change detection misses.

    ``first_edit_page_id`` is the first page with a second variant of the title and summary.
    """
    version_keys = ["item_id", "endpoint", "updated_at"]
    entries = filter_valid_entries(explode_page_entries(pages, ["title", "summary"]))
    text_counts = entries.groupBy(*version_keys, "title", "summary").agg(
        F.count("*").alias("entries"), F.min("page_id").alias("page_id")
    )
    variants = materialize(text_counts.drop("title", "summary"), "variants")
    totals = variants.groupBy(*version_keys).agg(
        F.sum("entries").alias("entries"), F.count("*").alias("variants")
    )
    edited = totals.filter(F.col("variants") > 1)
    first_edits = top_k_per_group(variants, version_keys, ["page_id"], 2).filter(
        F.col("rank") == 2
    )
    # Union and group instead of joining, so that null update timestamps match each other.
    return (
        union_all(
            [
                edited,
                first_edits.select(
                    *version_keys, F.col("page_id").alias("first_edit_page_id")
                ),
            ]
        )
        .groupBy("endpoint", "item_id", "updated_at")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("entries", "variants", "first_edit_page_id")
            )
        )
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Count lines per endpoint, field and JSON type, with the first and last date seen."""
    fields = lines.select(
        "endpoint", "ingestion_date", F.inline(field_types(F.col("line")))
    )
    return fields.groupBy("endpoint", "field", "json_type").agg(
        F.count("*").alias("lines"),
        F.min("ingestion_date").alias("first_date"),
        F.max("ingestion_date").alias("last_date"),
    )
