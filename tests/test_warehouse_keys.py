"""Tests for the star schema's surrogate key high-water marks."""

from feedlake.schemas import STAR
from feedlake.sources.warehouse import Warehouse
from tests.support import table


def test_precomputed_high_water_marks_are_published_and_avoid_rescans(
    spark, lake, monkeypatch
):
    warehouse = Warehouse(spark, lake.warehouse)
    rows_by_table = {
        "dim_topic": [{"topic_key": 4}],
        "dim_source": [],
        "fact_content": [{"content_key": 70, "source_key": 9, "topic_key": 2}],
    }
    for name, rows in rows_by_table.items():
        warehouse.write(name, table(spark, STAR[name].toNullable(), rows))
    warehouse.measure_keys()
    warehouse.publish()

    monkeypatch.setattr(Warehouse, "_read_part", None)
    reopened_warehouse = Warehouse(spark, lake.warehouse)
    key_columns = ("content_key", "source_key", "topic_key")
    assert [reopened_warehouse.highest_key(column) for column in key_columns] == [
        70,
        9,
        4,
    ]
