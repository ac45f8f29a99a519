"""Helpers for building small tables and comparing results."""

import io
import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from fractions import Fraction
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake.queries.sql import load_statements
from feedlake.session import STARTUP_CONFIG


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample dataset directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def build_local_session() -> SparkSession:
    """Build a small local session in a time zone far from UTC to expose time zone dependence."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_CONFIG)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_arrow_table(schema: StructType, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Build a DataFrame, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, preserving order and converting timestamps to naive UTC datetimes."""

    def to_naive_utc(value: object) -> object:
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@cache
def sql_result(folder: str, name: str, *more_sql: Path) -> list[dict]:
    """Run one of the library's SQL statements on a dataset in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return collect_records(pa.table(conn.sql(load_statements(*more_sql)[name])))


def assert_same_rows(
    actual: list[dict], expected: list[dict], json_columns: Sequence[str] = ()
) -> None:
    """Assert that two lists contain the same rows, counting duplicates and ignoring order.

    Floats are compared within a tolerance, JSON columns by parsed value, and the rest exactly.
    """

    def to_row_key(row: dict) -> str:
        values = {
            name: "float" if isinstance(v, float) else v for name, v in row.items()
        }
        for name in json_columns:
            if values[name] is not None:
                values[name] = [json.loads(values[name], parse_float=Fraction)]
        return json.dumps(values, sort_keys=True, default=repr, ensure_ascii=False)

    actual_counts = Counter(map(to_row_key, actual))
    expected_counts = Counter(map(to_row_key, expected))
    assert not (
        actual_counts - expected_counts or expected_counts - actual_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    for left, right in zip(
        sorted(actual, key=to_row_key), sorted(expected, key=to_row_key)
    ):
        for name, value in left.items():
            if isinstance(value, float):
                assert math.isclose(value, right[name], rel_tol=1e-9, abs_tol=1e-12), (
                    left,
                    right,
                )
