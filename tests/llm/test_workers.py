"""Tests for Python worker memory usage and retention."""

from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F

from feedlake.llm.bpe import with_token_ids
from feedlake.llm.workers import apply_batch_udf
from tests.support import collect_tuples


def test_encoding_limits_batch_size_and_preserves_row_alignment(spark):
    def encode_all(texts):
        return pa.array(
            [[len(t), texts.nbytes] for t in texts.to_pylist()], pa.list_(pa.int32())
        )

    ids_df = spark.range(3_000, numPartitions=1).toDF("doc_id")
    docs_df = ids_df.withColumn(
        "text", F.repeat(F.lit("a"), F.col("doc_id").cast("int"))
    )
    encoded_df = with_token_ids(docs_df, SimpleNamespace(encode_all=encode_all))
    text_lengths, batch_bytes = zip(
        *(stats for _, stats in collect_tuples(encoded_df, "doc_id", "token_ids"))
    )
    assert text_lengths == tuple(range(3_000))
    assert max(batch_bytes) < 2**20


def test_worker_uses_system_memory_pool(spark):
    def get_pool_backend(values):
        return [pa.default_memory_pool().backend_name] * len(values)

    pools_df = spark.range(4).select(
        apply_batch_udf(get_pool_backend, "string", F.col("id")).alias("pool")
    )
    assert collect_tuples(pools_df) == [("system",)] * 4
