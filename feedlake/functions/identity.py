"""Validation of the fields needed to track a raw item: its id and update timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.times import parse_timestamp

IDENTITY_FIELDS = ("id", "updated_at")


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer; return null for decimals, surrounding whitespace or overflow."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("long"))


def identity_reject_reason(item: Column) -> Column:
    """Return a parsed item's reject reason: ``bad_id``, ``bad_updated_at``, or null if valid.

    A null or empty ``updated_at`` is allowed. Any other value must parse as a timestamp, or the
    item would be treated as never updated.
    """
    is_unparseable = (item["updated_at"] != "") & parse_timestamp(
        item["updated_at"]
    ).isNull()
    return F.when(parse_id(item["id"]).isNull(), "bad_id").when(
        is_unparseable, "bad_updated_at"
    )
