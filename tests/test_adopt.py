"""Tests for migrating raw files and database tables from another pipeline."""

import json

import pytest

from feedlake.errors import MissingInputError
from feedlake.plans.adopt import import_bronze, import_state, import_warehouse
from feedlake.schemas import INGEST_STATE
from feedlake.sources.bronze import Bronze
from tests.feed import DAY, make_item
from tests.support import table, collect_tuples


def test_raw_file_import_is_idempotent(spark, lake, tmp_path):
    path_template = f"{tmp_path}/raw/{{endpoint}}"
    with pytest.raises(MissingInputError):
        import_bronze(spark, path_template, lake.bronze)

    lines = [
        json.dumps(make_item(1, title="Café"), ensure_ascii=False),
        json.dumps(make_item(2)),
    ]
    partition_dir = tmp_path / "raw" / "blogs" / f"ingestion_date={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "items.jsonl").write_text("\n".join(lines) + "\n", "utf-8")
    for _ in range(2):
        import_bronze(spark, path_template, lake.bronze)
    bronze_rows = collect_tuples(
        Bronze(spark, lake.bronze).read(), "endpoint", "ingestion_date", "line"
    )
    assert bronze_rows == [("blogs", DAY, text) for text in lines]
