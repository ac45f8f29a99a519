"""Parse and validate the entries in landed API response pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.binding import with_column_no_pushdown
from feedlake.functions.identity import (
    IDENTITY_FIELDS,
    identity_reject_reason,
    parse_id,
)
from feedlake.functions.json_text import parse_array_entries
from feedlake.functions.times import parse_timestamp
from feedlake.operators.ordered import top_k_per_group

ARRIVAL_ORDER = ["page_id", "position"]
CRAWL_KEY = ["run_id", "endpoint"]

# Maximum number of entries per run and endpoint in a trial extract.
TRIAL_ENTRY_LIMIT = 300


def explode_page_entries(
    pages: DataFrame, fields: Sequence[str] = (), payload: bool = False
) -> DataFrame:
    """Explode each page's ``results`` array into rows; pages without that array yield none.

    Each row keeps all page columns except the body, and adds ``position``, ``item_id``,
    ``updated_at``, ``reject_reason``, the requested ``fields`` as strings and, optionally, the
    full ``payload``. Other fields are skipped without being decoded.
    """
    page_columns = [name for name in pages.columns if name != "body"]
    entries = pages.select(
        *page_columns,
        F.posexplode(_parse_results(fields, payload)).alias("position", "entry"),
    )
    item = F.col("entry.item")
    return entries.select(
        *page_columns,
        "position",
        parse_id(item["id"]).alias("item_id"),
        parse_timestamp(item["updated_at"]).alias("updated_at"),
        identity_reject_reason(item).alias("reject_reason"),
        *(item[name].alias(name) for name in fields),
        *([F.col("entry.text").alias("payload")] if payload else []),
    )


def explode_entries_with_payload(pages: DataFrame) -> DataFrame:
    """Explode entries with their payload, keeping only the page columns needed to land them."""
    return explode_page_entries(
        pages.select("page_id", *CRAWL_KEY, "run_date", "body"), payload=True
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return entries whose identity fields are valid for change tracking."""
    return entries.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return entries that failed identity validation, with their ``reject_reason``."""
    return entries.filter(F.col("reject_reason").isNotNull())


def limit_entries_per_crawl(
    entries: DataFrame, limit: int = TRIAL_ENTRY_LIMIT
) -> DataFrame:
    """Keep the first ``limit`` entries per run and endpoint, valid or not, with ``arrival_no``."""
    return top_k_per_group(entries, CRAWL_KEY, ARRIVAL_ORDER, limit, "arrival_no")


def compute_fetch_progress(
    pages: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Count pages and entries per endpoint and time window, for batch or streaming input.

    There is no watermark, so late-arriving pages are always counted.
    """
    parsed = with_column_no_pushdown(
        pages, "results", _parse_results((), payload=False)
    )
    rejected = F.filter(
        "results", lambda entry: identity_reject_reason(entry["item"]).isNotNull()
    )
    counts = parsed.groupBy(F.window("fetched_at", window_duration), "endpoint").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("results").isNull()).alias("unusable_pages"),
        F.coalesce(F.sum(F.array_size("results")), F.lit(0)).alias("entries"),
        F.coalesce(F.sum(F.array_size(rejected)), F.lit(0)).alias("rejected"),
    )
    return counts.select(
        F.col("window.start").alias("window_start"), *counts.columns[1:]
    )


def _parse_results(fields: Sequence[str], payload: bool) -> Column:
    return parse_array_entries(
        F.col("body"), "results", [*IDENTITY_FIELDS, *fields], payload
    )
