"""Tests that the duplicate detection queries match their reference SQL."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from feedlake.llm.queries import embedding_duplicates, text_duplicates
from feedlake.llm.sql import EMBEDDING_DUPLICATES, TEXT_DUPLICATES
from tests.support import assert_same_rows, collect_records, get_sample_dir


def run_reference_sql(statement: str, data_dir: str, table_name: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        rows = collect_records(pa.table(conn.sql(statement)))
    assert {row["kept"] for row in rows} == {True, False}
    return rows


def test_text_duplicates(spark):
    data_dir = get_sample_dir("sf0.01")
    expected = run_reference_sql(TEXT_DUPLICATES, data_dir, "documents")
    assert_same_rows(collect_records(text_duplicates(spark, data_dir)), expected)


def test_embedding_duplicates(spark, tmp_path):
    # Use random walks so consecutive pairs fall on both sides of the similarity threshold.
    rng = np.random.default_rng(0)
    walks = rng.normal(size=(60, 1, 32)) + rng.normal(0, 0.3, (60, 5, 32)).cumsum(
        axis=1
    )
    invalid_vectors = [
        None,
        [0.0] * 32,
        *([value] + [1.0] * 31 for value in (None, np.nan, np.inf)),
    ]
    vectors = pa.array(
        walks.reshape(-1, 32).tolist() + invalid_vectors * 2, pa.list_(pa.float32())
    )
    embeddings = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = run_reference_sql(EMBEDDING_DUPLICATES, str(tmp_path), "embeddings")
    assert_same_rows(
        collect_records(embedding_duplicates(spark, str(tmp_path))), expected
    )
