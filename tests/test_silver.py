"""Tests for bronze-to-silver loads and silver layout repair. Corrupt inputs are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from feedlake.errors import ConfigurationError, MissingColumnError
from feedlake.plans.silver import catch_up_silver, repair_layout, run_silver
from feedlake.schemas import SILVER
from feedlake.sources.bronze import Bronze
from feedlake.sources.silver import read_silver
from tests.feed import (
    DAY,
    list_data_files,
    make_item,
    line,
    make_lines_df,
    make_silver_df,
)
from tests.support import collect_records, table, collect_tuples

NEXT_DAY = date(2024, 3, 2)


def land(spark, lake, *lines):
    Bronze(spark, lake.bronze).land_backlog(make_lines_df(spark, *lines))


def run_silver_and_collect(spark, lake, *dates):
    run_silver(spark, lake.bronze, lake.silver, lake.refused_lines, dates)
    return collect_tuples(read_silver(spark, lake.silver), "ingestion_date", "id")


def test_parses_mixed_type_fields_into_silver_schema(spark):
    raw_item = make_item(
        "4", title=7, summary={"a": 1}, authors="Staff", events=[], featured=True
    )
    silver_df = make_silver_df(
        spark, line(raw_item | {"published_at": "2023-12-31T23:00:00-02:00"})
    )
    assert dict(silver_df.dtypes) == {
        field.name: field.dataType.simpleString() for field in SILVER
    }
    (row,) = collect_records(silver_df)
    assert (row["id"], row["title"], row["summary"], row["featured"]) == (
        4,
        "7",
        '{"a":1}',
        True,
    )
    assert (row["authors"], row["events"], row["launches"]) == ('"Staff"', "[]", None)
    assert (row["published_at_ts"], row["published_year"]) == (
        datetime(2024, 1, 1, 1),
        2024,
    )


def test_loads_valid_lines_rejects_invalid_and_skips_blank(spark, lake):
    valid_items = [
        make_item(1),
        make_item(1),
        make_item(2, published_at="soon", reading_minutes=4),
    ]
    invalid_items = ['{"id": 3', make_item(None), make_item(4, updated_at="soon")]
    land(spark, lake, *map(line, [*valid_items, *invalid_items, "", " \t"]))

    silver_rows = run_silver_and_collect(spark, lake, DAY)
    assert silver_rows == [(DAY, 1), (DAY, 1), (DAY, 2)]
    assert collect_tuples(spark.read.parquet(lake.silver), "extra_fields")[-1] == (
        '{"reading_minutes":4}',
    )
    assert collect_tuples(spark.read.parquet(lake.refused_lines), "reason", "line") == [
        ("bad_id", line(invalid_items[1])["line"]),
        ("bad_json", invalid_items[0]),
        ("bad_updated_at", line(invalid_items[2])["line"]),
    ]


def test_rerun_overwrites_only_requested_dates(spark, lake):
    land(
        spark,
        lake,
        line(make_item(1)),
        line(make_item(2), ingestion_date=NEXT_DAY, endpoint="blogs"),
    )
    run_silver_and_collect(spark, lake, DAY, NEXT_DAY)
    other_files = list_data_files(f"{lake.silver}/content_type=blogs")

    land(
        spark,
        lake,
        line(make_item(3), batch_id=2),
        line(make_item(4), batch_id=2, ingestion_date=NEXT_DAY),
    )
    assert run_silver_and_collect(spark, lake, DAY) == [
        (DAY, 1),
        (DAY, 3),
        (NEXT_DAY, 2),
    ]
    assert list_data_files(f"{lake.silver}/content_type=blogs") == other_files


def test_requires_dates_but_allows_missing_bronze_data(spark, lake):
    with pytest.raises(ConfigurationError):
        run_silver_and_collect(spark, lake)
    assert run_silver_and_collect(spark, lake, DAY) == []


def test_corrupt_file_fails_job(spark, lake):
    land(spark, lake, line(make_item(1)))
    (Path(list_data_files(lake.bronze).pop()).parent / "more.txt.gz").write_text(
        "not compressed"
    )
    with pytest.raises(Py4JJavaError, match="more.txt.gz"):
        run_silver_and_collect(spark, lake, DAY)
    assert list_data_files(lake.silver) == set()


def test_catch_up_processes_only_dates_with_new_files(spark, lake):
    def catch_up():
        return catch_up_silver(
            spark, lake.bronze, lake.silver, lake.refused_lines, lake.progress
        )

    assert catch_up() == []
    land(spark, lake, line(make_item(1)), line(make_item(2), ingestion_date=NEXT_DAY))
    assert catch_up() == [DAY, NEXT_DAY]
    assert catch_up() == []
    land(spark, lake, line(make_item(3), batch_id=2))
    assert catch_up() == [DAY]
    assert read_silver(spark, lake.silver).count() == 3


def test_repair_deduplicates_across_partition_layouts(spark, tmp_path):
    schema = "id long, authors array<string>, ingestion_date date"
    rows = [
        (1, None, DAY),
        (1, ["a", "b"], DAY),
        (1, ["b", "a"], DAY),
        (2, [], NEXT_DAY),
    ]
    source_path = str(tmp_path / "mixed")
    target_path = str(tmp_path / "repaired")
    table(spark, schema, rows[:3] * 2).write.partitionBy("ingestion_date").parquet(
        source_path
    )
    with_year_df = table(
        spark, f"{schema}, year int", [(*rows[0], 2024), (*rows[3], None)]
    )
    with_year_df.write.mode("append").partitionBy("year").parquet(source_path)
    with_year_df.write.mode("append").partitionBy("ingestion_date", "year").parquet(
        source_path
    )
    table(spark, schema, rows[1:2]).write.mode("append").parquet(source_path)
    files_before = list_data_files(source_path)

    assert collect_tuples(repair_layout(spark, source_path, target_path)) == [
        (DAY, 9, 3),
        (NEXT_DAY, 2, 1),
    ]
    assert collect_tuples(spark.read.parquet(target_path)) == rows
    assert list_data_files(source_path) == files_before
    rerun_report_df = repair_layout(spark, target_path, str(tmp_path / "again"))
    assert collect_tuples(rerun_report_df) == [(DAY, 3, 3), (NEXT_DAY, 1, 1)]
    with pytest.raises(AnalysisException, match="already exists"):
        repair_layout(spark, source_path, target_path)


def test_repair_requires_ingestion_date_column(spark, tmp_path):
    undated_df = table(spark, "id long, year int", [(1, 2024)])
    undated_df.write.partitionBy("year").parquet(f"{tmp_path}/a")
    with pytest.raises(MissingColumnError, match="ingestion_date"):
        repair_layout(spark, f"{tmp_path}/a", f"{tmp_path}/b")
