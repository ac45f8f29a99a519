"""Helpers for running streaming queries and publishing each micro-batch exactly once."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlake.log import log_event
from feedlake.sources.scratch import materialized
from feedlake.sources.table_set import TableSet

Tables = TypeVar("Tables", bound=TableSet)


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval. Without an interval, ``availableNow`` is used."""

    files_per_batch: int | None = None
    interval: str | None = None


def build_stream_writer(
    df: DataFrame, checkpoint: str, config: Pace
) -> DataStreamWriter:
    """Build a stream writer with the given checkpoint location and trigger configuration."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


def publish_batches(
    df: DataFrame,
    open_tables: Callable[[], Tables],
    apply_batch: Callable[[Tables, DataFrame], object],
    checkpoint: str,
    config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a table set and publishes it atomically.

    The batch ID is committed with the tables. If the job stops between that commit and Spark's
    checkpoint commit, the replayed batch is detected and skipped.
    """
    spark = df.sparkSession

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Replayed batches must also be evaluated so that Spark commits the query's state store.
        with materialized(spark, batch_df, "batch") as materialized_df:
            tables = open_tables()
            if tables.notes.get(query_id, -1) >= batch_id:
                log_event(
                    "batch_already_published", tables=tables.root, batch_id=batch_id
                )
                return
            apply_batch(tables, materialized_df)
            tables.notes[query_id] = batch_id
            tables.publish()
        log_event("batch_published", tables=tables.root, batch_id=batch_id)

    writer = build_stream_writer(df, checkpoint, config).outputMode(output_mode)
    return writer.foreachBatch(publish_batch).start()


def await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
