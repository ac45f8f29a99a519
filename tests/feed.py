"""Test data builders for a small feed. All sites, titles and URLs are fictional."""

import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake import schemas
from feedlake.operators.lines import build_silver_rows
from tests.support import make_arrow_table, table

DAY = date(2024, 3, 1)

STORED_STAR = {
    "dim_date": [(20240301, DAY, 2024, 3, 1)],
    "dim_topic": [(4, "launch")],
    "dim_source": [(7, "Orbit", "articles"), (8, "Orbit ", "articles")],
    "fact_content": [
        (10, "articles", 1, 20240301, 7, 4, "Rocket", "long " * 10_000, "[]", None),
        (20, "articles", 2, 20240301, 7, 4, "Crew rocket", "kept", None, None),
    ],
    "fact_trends_daily": [(20240301, 4, 2)],
}


def make_update_time(hour: int | None) -> str | None:
    """Return an ISO timestamp for the given hour of a fixed day, or None if ``hour`` is None."""
    return None if hour is None else f"2024-03-01T{hour:02}:00:00Z"


def make_item(item_id: object, updated: int | None = 1, **overrides: object) -> dict:
    """Build a complete raw item from default values and any field overrides."""
    defaults = {
        "title": "Rocket test",
        "news_site": "Orbit Daily",
        "published_at": "2024-02-10",
    }
    return {
        "id": item_id,
        "updated_at": make_update_time(updated),
        **defaults,
        **overrides,
    }


def page(page_id: int, *results: object, **columns: object) -> dict:
    """Build a landed page row with the given results, defaulting to the articles endpoint."""
    return {
        "page_id": page_id,
        "run_id": "run-a",
        "run_date": DAY,
        "endpoint": "articles",
        "page_no": page_id,
        "url": f"https://feed.example/{page_id}",
        "fetched_at": datetime(2024, 3, 1, 12),
        "body": json.dumps({"results": results}),
        **columns,
    }


def line(value: dict | str, **columns: object) -> dict:
    """Build a bronze row from an item or raw text, defaulting to the articles endpoint."""
    text = value if isinstance(value, str) else json.dumps(value)
    return {
        "batch_id": 1,
        "endpoint": "articles",
        "ingestion_date": DAY,
        "line": text,
        **columns,
    }


def make_lines_df(spark: SparkSession, *lines: dict) -> DataFrame:
    return table(spark, schemas.BRONZE_BACKLOG, lines)


def make_silver_df(spark: SparkSession, *lines: dict) -> DataFrame:
    return build_silver_rows(make_lines_df(spark, *lines))


def make_star_tables(spark: SparkSession, **overrides: list) -> dict[str, DataFrame]:
    """Build the ``STORED_STAR`` DataFrames, replacing the rows of any table in ``overrides``."""
    star_rows = STORED_STAR | overrides
    return {
        name: table(spark, schemas.STAR[name], rows) for name, rows in star_rows.items()
    }


def add_parquet_file(directory: str, schema: StructType, rows: list) -> None:
    """Atomically add a Parquet file to a directory, as the fetcher would."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    staging_path = Path(directory, ".incoming")
    pq.write_table(make_arrow_table(schema, rows), staging_path)
    staging_path.rename(Path(directory, f"{uuid.uuid4().hex}.parquet"))


def add_pages(directory: str, *pages: dict) -> None:
    add_parquet_file(directory, schemas.PAGES, list(pages))


def add_feed_info(directory: str) -> None:
    add_parquet_file(
        directory, schemas.FEED_INFO, [(1, DAY, datetime(2024, 3, 1), "{}")]
    )


def list_data_files(directory: str) -> set[str]:
    """Recursively list the data files in a directory. A rewrite changes their names."""
    return {str(path) for path in Path(directory).rglob("[!._]*.*") if path.is_file()}


def _make_golden_line(source, item_id, updated, published_at, title, summary) -> dict:
    endpoint, site = source
    fields = {
        "title": title,
        "summary": summary,
        "news_site": site,
        "published_at": published_at,
    }
    return line(make_item(item_id, updated, **fields), endpoint=endpoint)


_ORBIT = ("articles", "Orbit Daily")
_SKY = ("blogs", "Sky Notes")
_ROCKET_SUMMARY = "The rocket, a new rocket, flies in 2025."

# Seven lines for six distinct items, together covering every enrichment and load rule.
GOLDEN_LINES = [
    _make_golden_line(_ORBIT, 1, 1, "2024-01-30", "Falcon booster lands", "Draft"),
    _make_golden_line(
        _ORBIT, 1, 2, "2024-01-30", "NASA signs rocket contract", _ROCKET_SUMMARY
    ),
    _make_golden_line(
        _ORBIT, 2, None, "2024-01-31T23:30:00-02:00", "Telesat revenue grows", None
    ),
    _make_golden_line(_SKY, 1, 1, "2024-02-29", "A flaw in the US plan", "Plan B"),
    _make_golden_line(_SKY, 2, None, "2024-02-01T00:00:00Z", None, "It is on"),
    _make_golden_line(
        ("reports", None), 1, None, "2024-02-01T12:00:00Z", "Café tripod", ""
    ),
    _make_golden_line(
        ("reports", "Agency"), 2, None, "nope", "James Webb update", "update"
    ),
]
