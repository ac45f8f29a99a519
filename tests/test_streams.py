"""Tests for streaming queries with late data, restarts and replayed batches."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedlake.operators.dimensions import DIMENSION_KEYS
from feedlake.plans.extract import run_extract
from feedlake.sources.bronze import Bronze
from feedlake.sources.silver import read_silver
from feedlake.sources.table_set import TableSet
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming.batches import Pace, await_streams
from feedlake.streaming.items import (
    start_fact_stream,
    start_silver_stream,
    start_trend_stream,
)
from feedlake.streaming.pages import (
    PROGRESS_TABLE,
    start_change_stream,
    start_progress_stream,
)
from tests.feed import add_pages, make_item, line, make_lines_df, page
from tests.support import collect_tuples


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Run a stream that fails after publishing a batch but before Spark's checkpoint commit."""
    original_publish = TableSet.publish

    def publish_and_crash(tables):
        original_publish(tables)
        raise OSError("made-up outage")

    def run_until_crash(start_stream):
        with monkeypatch.context() as patcher:
            patcher.setattr(TableSet, "publish", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="outage"):
                await_streams(start_stream())

    return run_until_crash


def land_bronze_batch(spark, lake, batch_id, *payloads):
    lines_df = make_lines_df(
        spark, *(line(payload, batch_id=batch_id) for payload in payloads)
    )
    Bronze(spark, lake.bronze).land_backlog(lines_df)


def test_replayed_batch_preserves_change_decisions(
    spark, lake, checkpoint, crash_after_publishing
):
    decisions_path = f"{lake.progress}/decisions"
    common_args = (spark, lake.pages, lake.state, lake.bronze)
    start_stream = partial(
        start_change_stream,
        *common_args,
        decisions_path,
        lake.rejected_entries,
        checkpoint,
    )
    add_pages(lake.pages, page(1, make_item(1, updated=2), make_item("x")))
    crash_after_publishing(start_stream)
    add_pages(lake.pages, page(2, make_item(1, updated=1), make_item(1, updated=3)))
    await_streams(start_stream())

    assert collect_tuples(
        spark.read.parquet(decisions_path), "page_id", "position", "decision"
    ) == [
        (1, 0, "new"),
        (2, 0, "skipped"),
        (2, 1, "updated"),
    ]
    assert collect_tuples(
        spark.read.parquet(lake.rejected_entries), "reject_reason"
    ) == [("bad_id",)]
    extract_report_df = run_extract(*common_args, lake.rejected_entries)
    assert set(collect_tuples(extract_report_df, "new", "updated")) == {(0, 0)}
    assert Bronze(spark, lake.bronze).read().count() == 2


def test_silver_stream_processes_each_file_once(spark, lake, checkpoint):
    def run_stream():
        paths = (lake.bronze, lake.silver, lake.refused_lines, checkpoint)
        await_streams(start_silver_stream(spark, *paths, Pace(files_per_batch=1)))
        return collect_tuples(read_silver(spark, lake.silver), "id")

    land_bronze_batch(spark, lake, 2, make_item(1), make_item(1), "made-up garbage")
    land_bronze_batch(spark, lake, 3, make_item(2))
    assert run_stream() == run_stream() == [(1,), (1,), (2,)]
    land_bronze_batch(spark, lake, 1, make_item(3, reading_minutes=4))
    assert run_stream() == [(1,), (1,), (2,), (3,)]
    assert ('{"reading_minutes":4}',) in collect_tuples(
        read_silver(spark, lake.silver), "extra_fields"
    )
    assert collect_tuples(spark.read.parquet(lake.refused_lines), "reason") == [
        ("bad_json",)
    ]


def test_trend_stream_applies_updates_and_ignores_stale_versions(
    spark, lake, checkpoint, crash_after_publishing
):
    start_stream = partial(
        start_trend_stream, spark, lake.bronze, lake.gold, checkpoint
    )
    land_bronze_batch(
        spark,
        lake,
        1,
        make_item(1, updated=2),
        make_item(2, updated=2, published_at=None),
    )
    crash_after_publishing(start_stream)
    assert collect_tuples(TableSet(spark, lake.gold).read("trends_daily")) == [
        (None, "launch", 1),
        (date(2024, 2, 10), "launch", 1),
    ]

    land_bronze_batch(
        spark,
        lake,
        2,
        make_item(1, updated=3, title="Moon"),
        make_item(2, updated=1, title="Law"),
    )
    await_streams(start_stream())
    assert collect_tuples(TableSet(spark, lake.gold).read("trends_daily")) == [
        (None, "launch", 1),
        (date(2024, 2, 10), "science", 1),
    ]


def test_fact_stream_upserts_latest_complete_record_and_preserves_keys(
    spark, lake, checkpoint, crash_after_publishing
):
    def collect_facts(*columns):
        facts_df = Warehouse(spark, lake.warehouse).table("fact_content")
        return collect_tuples(facts_df, "id_content", *columns)

    start_stream = partial(
        start_fact_stream, spark, lake.bronze, lake.warehouse, checkpoint
    )
    land_bronze_batch(
        spark,
        lake,
        1,
        make_item(1, updated=2, title="first"),
        make_item(2, updated=2, title="stays"),
    )
    crash_after_publishing(start_stream)
    original_keys = collect_facts("content_key")

    stale_item = make_item(2, updated=1)
    incomplete_item = make_item(2, updated=3, news_site=None)
    updated_item = make_item(1, updated=3, title="second")
    new_item = make_item(3, title=None)
    land_bronze_batch(
        spark, lake, 2, stale_item, incomplete_item, updated_item, new_item
    )
    await_streams(start_stream())
    assert collect_facts("title") == [(1, "second"), (2, "stays"), (3, None)]
    assert collect_facts("content_key")[:2] == original_keys

    snapshot_before = Warehouse(spark, lake.warehouse)
    land_bronze_batch(
        spark,
        lake,
        3,
        make_item(1, updated=3, title="loses the tie"),
        make_item(2, 2, title="wins it"),
    )
    await_streams(start_stream())
    snapshot_after = Warehouse(spark, lake.warehouse)
    assert collect_facts("title") == [(1, "second"), (2, "wins it"), (3, None)]
    assert all(
        snapshot_before.revision(name) == snapshot_after.revision(name)
        for name in DIMENSION_KEYS
    )
    assert not {"title", "summary"} & set(
        snapshot_after.read("streamed_versions").columns
    )
    assert not Path(checkpoint, "state").exists()


def test_progress_stream_counts_page_arriving_days_late(spark, lake, checkpoint):
    noon = datetime(2024, 3, 1, 12)
    days_later = datetime(2024, 3, 9)
    add_pages(
        lake.pages,
        page(1, make_item(1), make_item("x")),
        page(2, fetched_at=days_later),
    )
    trigger_config = Pace(interval="100 milliseconds")
    (query,) = start_progress_stream(
        spark, lake.pages, lake.progress, checkpoint, trigger_config
    )
    try:
        query.processAllAvailable()
        add_pages(
            lake.pages, page(3, body=None, fetched_at=noon.replace(minute=9, second=59))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(TableSet(spark, lake.progress).read(PROGRESS_TABLE)) == [
        (noon, "articles", 2, 1, 2, 1),
        (days_later, "articles", 1, 0, 0, 0),
    ]
