"""Parse raw JSON lines into typed rows. Supports both batch and streaming DataFrames.

Every line is blank, rejected or valid, so the three counts add up to the input count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.binding import with_column_no_pushdown
from feedlake.functions.identity import (
    IDENTITY_FIELDS,
    identity_reject_reason,
    parse_id,
)
from feedlake.functions.json_text import (
    parse_object_fields,
    to_json_object,
    parse_object,
)
from feedlake.functions.times import parse_timestamp, utc_date
from feedlake.operators.endpoints import TIMESTAMP_FIELDS

TEXT_FIELDS = ("title", "summary", "news_site", "url", *TIMESTAMP_FIELDS)
LIST_FIELDS = ("authors", "events", "launches")


def refused_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines as is, with reason ``bad_json``, ``bad_id`` or ``bad_updated_at``."""
    validated = _validate_lines(
        lines.filter(F.col("line").rlike(r"(?U)\S")), IDENTITY_FIELDS
    )
    return validated.filter(F.col("reason").isNotNull()).select(
        *lines.columns, "reason"
    )


def parse_valid_lines(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return valid lines with ``content_type``, ``id``, ``updated_at_ts`` and ``fields``.

    The requested ``fields`` are returned as strings. Others are skipped without being decoded.
    """
    validated = _validate_lines(lines, list(dict.fromkeys([*IDENTITY_FIELDS, *fields])))
    item = F.col("item")
    return validated.filter(F.col("reason").isNull()).select(
        "line",
        F.col("endpoint").alias("content_type"),
        "ingestion_date",
        parse_id(item["id"]).alias("id"),
        *(f"item.`{name}`" for name in fields),
        parse_timestamp(item["updated_at"]).alias("updated_at_ts"),
    )


def build_silver_rows(lines: DataFrame) -> DataFrame:
    """Convert valid lines to silver rows, keeping duplicates and superseded versions.

    Lists stay JSON strings because their schema differs between endpoints. All remaining fields,
    known or not, go into the JSON object ``extra_fields``, so fields can be added or change type
    at any time. An unparseable publication time yields a null timestamp, not a rejected line.
    """

    def get_list_json(name: str) -> Column:
        return F.get(F.filter("others", lambda entry: entry["field"] == name), 0)[
            "value"
        ]

    valid_lines = parse_valid_lines(lines, [*TEXT_FIELDS, "featured"])
    remaining_fields = parse_object_fields(F.col("line"), skip=["id", *TEXT_FIELDS])
    extra_fields = F.filter("others", lambda entry: ~entry["field"].isin(*LIST_FIELDS))
    typed = with_column_no_pushdown(
        valid_lines, "others", remaining_fields
    ).withColumns(
        {
            "featured": F.col("featured").try_cast("boolean"),
            **{name: get_list_json(name) for name in LIST_FIELDS},
            "extra_fields": to_json_object(extra_fields),
            "published_at_ts": parse_timestamp(F.col("published_at")),
        }
    )
    published_date = utc_date(F.col("published_at_ts"))
    date_parts = {
        "published_year": F.year(published_date),
        "published_month": F.month(published_date),
    }
    return typed.withColumns(date_parts).drop("line", "others")


def _validate_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed = with_column_no_pushdown(lines, "item", parse_object(F.col("line"), fields))
    item = F.col("item")
    reason = F.when(item.isNull(), "bad_json").otherwise(identity_reject_reason(item))
    return parsed.withColumn("reason", reason)
