"""Timestamp parsing and date bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# A date, optionally followed by a time with optional fractional seconds and UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:T\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; null for invalid input.

    The format is validated first because a plain cast also accepts strings such as ``10:00`` and
    resolves them against the current date.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned_text = (
        F.when(F.octet_length(text) == 10, F.concat(text, F.lit("T00:00:00Z")))
        .when(has_zone, text.cast("string"))
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), zoned_text.try_cast("timestamp"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(date.cast("string"), "-", 2)


def month_index(date: Column) -> Column:
    """Return an integer month index in which consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)


def date_key(date: Column) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return (F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "long"
    )


def date_from_key(key: Column) -> Column:
    """Convert a ``date_key`` back to a date; null if it is not a valid ``yyyyMMdd`` date."""
    parts = [
        part.try_cast("int") for part in (key / 10_000, key / 100 % 100, key % 100)
    ]
    midnight = F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0))
    return F.when(key.between(1_01_01, 9999_12_31), midnight.cast("date"))
