"""Tests for timestamp parsing and UTC date bucketing."""

from datetime import date, datetime, timedelta, timezone

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.functions.times import date_key, month_label, parse_timestamp, utc_date
from tests.support import collect_records, table

TIMEZONES = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
DATETIMES = st.datetimes(
    datetime(1000, 1, 2), datetime(9999, 12, 30), timezones=st.none() | TIMEZONES
)


def read(spark, texts):
    timestamp_col = parse_timestamp(F.col("text"))
    date_col = utc_date(timestamp_col)
    texts_df = table(spark, "text string", [(text,) for text in texts])
    parsed_df = texts_df.select(
        timestamp_col, date_col, month_label(date_col), date_key(date_col)
    ).toDF(*"abcd")
    return [tuple(row.values()) for row in collect_records(parsed_df)]


@given(moments=st.lists(DATETIMES, min_size=30))
def test_parses_and_buckets_iso_timestamps_in_utc(spark, moments):
    utc_timestamps = [
        ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
        for ts in moments
    ]
    expected = [
        (ts, ts.date(), f"{ts:%Y-%m}", int(f"{ts:%Y%m%d}")) for ts in utc_timestamps
    ]
    assert read(spark, [ts.isoformat() for ts in moments]) == expected


def test_parses_offsets_date_only_strings_and_pre_epoch_timestamps(spark):
    assert read(
        spark, ["2024-01-31T23:30:00-02:00", "2024-02-29", "1969-12-31T23:59:59.5Z"]
    ) == [
        (datetime(2024, 2, 1, 1, 30), date(2024, 2, 1), "2024-02", 20240201),
        (datetime(2024, 2, 29), date(2024, 2, 29), "2024-02", 20240229),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            date(1969, 12, 31),
            "1969-12",
            19691231,
        ),
    ]


def test_invalid_timestamps_and_unsupported_formats_return_null(spark):
    invalid_timestamps = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-01-01T24:00:00",
    ]
    unsupported_inputs = [
        None,
        "",
        " ",
        "2024",
        "10:00",
        "now",
        "31/01/2024 10:00",
        "２０２４-01-01",
    ]
    assert set(read(spark, invalid_timestamps + unsupported_inputs)) == {
        (None, None, None, None)
    }
