"""Tests for change detection, the extract job and metadata snapshots. Corrupt input is synthetic."""

import json
import random
from datetime import date, datetime

import pytest

from feedlake.errors import UnfinishedBatchError
from feedlake.operators.changes import advance_state, classify_changes
from feedlake.plans.extract import STATE_TABLE, BatchSpec, reserve_batch, run_extract
from feedlake.plans.recovery import MISSING_TABLE, recover_lost_changes
from feedlake.plans.snapshot import read_snapshots, run_snapshot
from feedlake.queries.dataset import Dataset
from feedlake.schemas import FEED_INFO, INGEST_STATE
from feedlake.sources.bronze import Bronze
from feedlake.sources.landing import read_pages
from feedlake.sources.table_set import TableSet
from tests.feed import (
    DAY,
    add_parquet_file,
    add_pages,
    list_data_files,
    make_item,
    page,
)
from tests.support import sql_result, table, collect_tuples

ENTRIES_SCHEMA = (
    "page_id long, position int, endpoint string, item_id long, updated_at timestamp"
)


def make_timestamp(microsecond):
    return (
        None if microsecond is None else datetime(2024, 1, 1, microsecond=microsecond)
    )


def extract_and_get_counters(spark, lake, **options):
    counters = run_extract(
        spark, lake.pages, lake.state, lake.bronze, lake.rejected_entries, **options
    )
    return {
        (run_id, endpoint): tuple(counts)
        for run_id, endpoint, *counts in collect_tuples(counters)
    }


def read_bronze_items(spark, lake):
    return [
        json.loads(text)
        for (text,) in collect_tuples(Bronze(spark, lake.bronze).read(), "line")
    ]


def read_state_ids(spark, lake):
    state = TableSet(spark, lake.state).read(STATE_TABLE, INGEST_STATE)
    return [item_id for (item_id,) in collect_tuples(state, "item_id")]


def test_classifies_changes_for_each_stored_state(spark):
    cases = [
        ([], [None, None, 1], "new skipped updated"),
        ([], [2, 1, 2, 3], "new skipped skipped updated"),
        ([None], [None], "skipped"),
        ([None], [1], "updated"),
        ([2], [None, 1, 2], "skipped skipped skipped"),
        ([2], [5, 3, 4], "updated skipped skipped"),
    ]
    state, entries, expected = [], [], []
    for key, (stored, incoming, decisions) in enumerate(cases):
        state += [("blogs", key, make_timestamp(micros)) for micros in stored]
        entries += [
            (key, position, "blogs", key, make_timestamp(micros))
            for position, micros in enumerate(incoming)
        ]
        expected += decisions.split()
    classified_df = classify_changes(
        table(spark, ENTRIES_SCHEMA, entries), table(spark, INGEST_STATE, state)
    )
    assert [row[-1] for row in collect_tuples(classified_df)] == expected


def test_classification_and_state_match_sequential_processing(spark, either_scale):
    rng = random.Random(3)
    state = {
        ("articles", key): make_timestamp(rng.choice([None, 50, 400]))
        for key in range(0, 300, 2)
    }
    state_df = table(
        spark, INGEST_STATE, [(*key, updated_at) for key, updated_at in state.items()]
    )
    entries, expected = [], []
    for i in range(900):
        key = rng.choice(["articles", "blogs"]), rng.choice([0, rng.randrange(300)])
        updated_at = make_timestamp(rng.choice([None, i, i // 2, 50]))
        entries.append((i // 10 * 1_000, i % 10, *key, updated_at))
        is_newer = (
            updated_at is not None and (state.get(key) or datetime.min) < updated_at
        )
        decision = "new" if key not in state else "updated" if is_newer else "skipped"
        expected.append((*entries[-1], decision))
        if decision != "skipped":
            state[key] = updated_at

    entries_df = table(spark, ENTRIES_SCHEMA, rng.sample(entries, len(entries)))
    assert collect_tuples(classify_changes(entries_df, state_df)) == expected
    merged_df = advance_state(state_df, entries_df)
    assert {row[:2]: row[2] for row in collect_tuples(merged_df)} == state
    assert collect_tuples(
        advance_state(merged_df, entries_df).select("change").distinct()
    ) == [("unchanged",)]


def test_extract_writes_full_payloads_and_is_idempotent(spark, lake):
    complex_item = make_item(
        1, title="Café\n軌道", unknown={"kept": [1, None, 2.5]}, summary=None
    )
    add_pages(
        lake.pages,
        page(
            1,
            complex_item,
            complex_item,
            make_item("x"),
            make_item(2, updated_at="soon"),
        ),
    )

    assert extract_and_get_counters(spark, lake) == {
        ("run-a", "articles"): (4, 2, 1, 0, 1, 1),
        ("run-a", "blogs"): (0, 0, 0, 0, 0, 0),
        ("run-a", "reports"): (0, 0, 0, 0, 0, 0),
    }
    assert read_bronze_items(spark, lake) == [complex_item]
    assert all("endpoint=articles" in name for name in list_data_files(lake.bronze))
    rejects = collect_tuples(
        spark.read.parquet(lake.rejected_entries), "reject_reason", "payload"
    )
    assert [(reason, json.loads(payload)["id"]) for reason, payload in rejects] == [
        ("bad_id", "x"),
        ("bad_updated_at", 2),
    ]

    files = list_data_files(lake.bronze)
    assert extract_and_get_counters(spark, lake)["run-a", "articles"] == (
        4,
        2,
        0,
        0,
        2,
        0,
    )
    assert list_data_files(lake.bronze) == files
    assert read_state_ids(spark, lake) == [1]


def test_extract_publishes_merged_state(spark, lake, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    dataset.restore_state(lake)
    run_extract(
        spark,
        dataset.path("feed_pages"),
        lake.state,
        lake.bronze,
        lake.rejected_entries,
    )
    published_df = TableSet(spark, lake.state).read(STATE_TABLE)
    expected = sql_result(awkward_folder, "advance_state")
    assert set(collect_tuples(published_df)) == {
        tuple(row.values())[:3] for row in expected
    }
    assert published_df.count() == len(expected)


def test_late_pages_and_additional_runs_append_to_same_date(spark, lake):
    add_pages(lake.pages, page(1, make_item(1)))
    extract_and_get_counters(spark, lake)
    add_pages(
        lake.pages, page(2, make_item(2)), page(3, make_item(1, updated=2), run_id="")
    )
    counters = extract_and_get_counters(spark, lake)
    assert counters["", "articles"] == (1, 0, 0, 1, 0, 1)
    assert read_bronze_items(spark, lake) == [
        make_item(1),
        make_item(1, updated=2),
        make_item(2),
    ]


@pytest.mark.parametrize("owner, step", [(Bronze, "land"), (TableSet, "patch")])
def test_retry_after_failure_writes_each_change_exactly_once(
    spark, lake, monkeypatch, owner, step
):
    add_pages(lake.pages, page(1, make_item(1), make_item(2)))
    original_step = getattr(owner, step)

    def fail_after_step(*args):
        original_step(*args)
        raise OSError("made-up outage")

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(owner, step, fail_after_step)
        extract_and_get_counters(spark, lake)
    assert read_state_ids(spark, lake) == []

    extract_and_get_counters(spark, lake)
    assert read_bronze_items(spark, lake) == [make_item(1), make_item(2)]
    assert read_state_ids(spark, lake) == [1, 2]


def fail_between_bronze_and_state(spark, lake, monkeypatch, **options):
    def fail(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(TableSet, "patch", fail)
        extract_and_get_counters(spark, lake, **options)


def test_other_dates_can_run_before_failed_date_is_retried(spark, lake, monkeypatch):
    next_day = date(2024, 3, 2)
    add_pages(
        lake.pages,
        page(1, make_item(1), make_item(2)),
        page(2, make_item(2), make_item(3), run_date=next_day),
    )
    fail_between_bronze_and_state(spark, lake, monkeypatch, since=DAY, until=DAY)
    extract_and_get_counters(spark, lake, since=next_day, until=next_day)
    extract_and_get_counters(spark, lake, since=DAY, until=DAY)
    assert read_bronze_items(spark, lake) == [make_item(1), make_item(2), make_item(3)]
    assert read_state_ids(spark, lake) == [1, 2, 3]


def test_extract_raises_on_unfinished_streaming_batch(spark, lake):
    add_pages(lake.pages, page(1, make_item(1)))
    reserve_batch(TableSet(spark, lake.state), BatchSpec(job="change stream"))
    with pytest.raises(UnfinishedBatchError, match="change stream"):
        extract_and_get_counters(spark, lake)
    assert read_bronze_items(spark, lake) == []


def test_bronze_preserves_numeric_precision(spark, lake):
    text = '{"id":1,"price":12345678901234567.89,"range":[1e-400,1e400]}'
    add_pages(lake.pages, page(1, body=f'{{"results": [{text}]}}'))
    extract_and_get_counters(spark, lake)
    assert collect_tuples(Bronze(spark, lake.bronze).read(), "line") == [(text,)]


def test_recovery_backfills_changes_skipped_by_incorrect_state_exactly_once(
    spark, lake
):
    def recover():
        locations = (
            lake.pages,
            lake.state,
            lake.bronze,
            lake.silver,
            lake.rejected_entries,
        )
        columns = (
            "item_id",
            "finding",
            "landed_lines",
            "recovered_lines",
            "still_missing",
        )
        return collect_tuples(recover_lost_changes(spark, *locations), *columns)

    add_pages(lake.pages, page(1, make_item(1)))
    extract_and_get_counters(spark, lake)
    state = TableSet(spark, lake.state)
    updated_at = datetime(2024, 3, 1, 2)
    state.write(
        STATE_TABLE,
        table(spark, INGEST_STATE, [("articles", n, updated_at) for n in (1, 2)]),
    )
    state.publish()
    add_pages(lake.pages, page(2, make_item(1, updated=2), make_item(3)))

    assert recover() == [
        (1, "state_ahead", 1, 1, False),
        (2, "not_landed", 0, 0, True),
        (3, None, 1, 0, False),
    ]
    assert collect_tuples(
        TableSet(spark, lake.state).read(MISSING_TABLE), "item_id"
    ) == [(2,)]
    assert recover() == []
    assert read_bronze_items(spark, lake) == [
        make_item(1),
        make_item(1, updated=2),
        make_item(3),
    ]


def test_limit_selects_first_entries_in_date_range(spark, lake):
    earlier_page = page(1, make_item(9), run_id="run-0", run_date=date(2024, 2, 29))
    add_pages(
        lake.pages,
        earlier_page,
        page(3, make_item(3), make_item(4)),
        page(2, make_item("x"), make_item(2)),
    )
    assert (
        extract_and_get_counters(spark, lake, since=DAY, until=DAY, limit=3)[
            "run-a", "articles"
        ][0]
        == 3
    )
    assert read_state_ids(spark, lake) == [2, 3]


def test_read_pages_supports_json_lines(spark, lake, tmp_path):
    landed_page = page(1, make_item(1))
    (tmp_path / "pages.jsonl").write_text(json.dumps(landed_page, default=str))
    add_pages(lake.pages, landed_page)
    json_df = read_pages(spark, str(tmp_path / "pages.jsonl"))
    assert collect_tuples(json_df) == collect_tuples(read_pages(spark, lake.pages))


def test_snapshot_is_replaced_only_by_later_valid_document_for_same_date(
    spark, lake, tmp_path
):
    def upsert_snapshots(*documents):
        folder = str(tmp_path / f"fetch-{documents[0][0]}")
        fetched_at = datetime(2024, 4, 1)
        rows = [
            (fetch_id, date(2024, 3, day), fetched_at, payload)
            for fetch_id, day, payload in documents
        ]
        add_parquet_file(folder, FEED_INFO, rows)
        run_snapshot(spark, folder, lake.snapshots)
        return collect_tuples(
            read_snapshots(spark, lake.snapshots), "fetch_id", "payload"
        )

    assert upsert_snapshots((1, 1, '{"cut": ')) == []
    first_payload = '{\n  "site": "Émile"\r\n}'
    assert upsert_snapshots((4, 1, first_payload), (5, 2, "[]"), (6, 1, None)) == [
        (4, first_payload),
        (5, "[]"),
    ]
    assert upsert_snapshots((7, 2, "{}"), (8, 1, "{} tail"), (2, 1, "{}")) == [
        (4, first_payload),
        (7, "{}"),
    ]
