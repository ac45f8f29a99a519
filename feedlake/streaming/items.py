"""Streaming jobs that consume bronze files, which may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.dimensions import all_members
from feedlake.operators.enrich import enrich, with_time_buckets, with_topic
from feedlake.operators.facts import build_content_facts
from feedlake.operators.lines import parse_valid_lines, refused_lines, build_silver_rows
from feedlake.operators.rollups import (
    ROLLUPS,
    compute_rollup_deltas,
    apply_rollup_deltas,
)
from feedlake.operators.versions import (
    METADATA_ORDER,
    VERSION_ORDER,
    get_latest_versions,
    get_ranking_columns,
    detect_revisions,
)
from feedlake.plans.warehouse import stage_content_facts, stage_dimensions
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.schemas import FACT_KEY, ITEM_KEY, STAR, TRENDS_DAILY
from feedlake.session import run_concurrently
from feedlake.sources.bronze import Bronze
from feedlake.sources.scratch import materialized
from feedlake.sources.silver import SILVER_PARTITIONS
from feedlake.sources.table_set import TableSet
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming.batches import Pace, publish_batches, build_stream_writer

_COUNTS_TABLE = "trends_daily"
_COUNTED_ITEMS_TABLE = "counted_items"
_LOADED_VERSIONS_TABLE = "streamed_versions"


def start_silver_stream(
    spark: SparkSession,
    bronze: str,
    silver: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> list[StreamingQuery]:
    """Append valid bronze records to silver and rejected records to quarantine, exactly once.

    Readers see only the files recorded in the file sink's commit log, so ``silver`` must not be
    a directory that the batch job also writes to.
    """
    lines_df = Bronze(spark, bronze).stream(pace.files_per_batch)
    silver_writer = build_stream_writer(
        build_silver_rows(lines_df), f"{checkpoint}/silver", pace
    )
    quarantine_writer = build_stream_writer(
        refused_lines(lines_df), f"{checkpoint}/quarantine", pace
    )
    return [
        silver_writer.format("parquet").partitionBy(*SILVER_PARTITIONS).start(silver),
        quarantine_writer.format("parquet").start(quarantine),
    ]


def start_trend_stream(
    spark: SparkSession,
    bronze: str,
    trends: str,
    checkpoint: str,
    pace: Pace = Pace(),
    rules: Rules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Incrementally update ``trends_daily``, counting only the latest version of each item.

    Streaming aggregations do not support retractions, so each item's counted version is stored
    alongside the counts, and each micro-batch applies deltas computed from its revisions.
    """
    ranking_columns = get_ranking_columns(["title"])

    def apply_batch(tables: TableSet, batch_df: DataFrame) -> None:
        incoming_df = with_topic(
            with_time_buckets(get_latest_versions(batch_df, ranking_columns)), rules
        )
        read_counted = partial(tables.read, _COUNTED_ITEMS_TABLE, incoming_df.schema)
        counts_df = tables.read(_COUNTS_TABLE, TRENDS_DAILY)
        changes_df = detect_revisions(
            read_counted(batch_df.select(*ITEM_KEY)),
            incoming_df,
            ROLLUPS[_COUNTS_TABLE],
            read_counted,
        )
        with materialized(spark, changes_df, "revisions") as revisions_df:
            updated_df = apply_rollup_deltas(
                compute_rollup_deltas(counts_df, revisions_df, _COUNTS_TABLE),
                _COUNTS_TABLE,
            )
            run_concurrently(
                spark,
                [
                    partial(tables.write, _COUNTS_TABLE, updated_df),
                    partial(
                        tables.patch,
                        _COUNTED_ITEMS_TABLE,
                        revisions_df.drop("replaced"),
                        ITEM_KEY,
                    ),
                ],
            )

    lines_df = Bronze(spark, bronze).stream(pace.files_per_batch)
    parsed_df = parse_valid_lines(
        lines_df, ["published_at", "news_site", "title"]
    ).drop("line")
    return [
        publish_batches(
            parsed_df, partial(TableSet, spark, trends), apply_batch, checkpoint, pace
        )
    ]


def start_fact_stream(
    spark: SparkSession,
    bronze: str,
    warehouse: str,
    checkpoint: str,
    pace: Pace = Pace(),
    rules: Rules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Enrich items that have a publication date and site, and upsert them into ``fact_content``.

    The query itself is stateless. Each fact's version metadata, excluding text, is published with
    the facts so a stale, late-arriving record cannot overwrite a newer one. Each micro-batch writes
    only its own facts, as a patch, and only the dimensions that gain members.
    """

    def apply_batch(tables: Warehouse, batch_df: DataFrame) -> None:
        def read_stored_texts(keys_df: DataFrame) -> DataFrame:
            facts_df = tables.read(
                "fact_content", STAR["fact_content"], keys_df.toDF(*FACT_KEY)
            )
            return facts_df.withColumnRenamed("id_content", "id")

        version_columns = [*ITEM_KEY, *METADATA_ORDER]
        loaded_df = tables.read(
            _LOADED_VERSIONS_TABLE,
            batch_df.select(version_columns).schema,
            batch_df.select(*ITEM_KEY),
        )
        changes_df = detect_revisions(
            loaded_df,
            get_latest_versions(batch_df, VERSION_ORDER),
            ITEM_KEY,
            read_stored_texts,
        )
        with materialized(spark, enrich(changes_df, rules), "revisions") as content_df:
            stage_dimensions(tables, **all_members(content_df))
            run_concurrently(
                spark,
                [
                    partial(
                        stage_content_facts,
                        tables,
                        build_content_facts(content_df),
                        as_patch=True,
                    ),
                    partial(
                        tables.patch,
                        _LOADED_VERSIONS_TABLE,
                        content_df.select(version_columns),
                        ITEM_KEY,
                    ),
                ],
            )

    lines_df = Bronze(spark, bronze).stream(pace.files_per_batch)
    parsed_df = parse_valid_lines(
        lines_df, ["published_at", "news_site", "title", "summary"]
    )
    valid_df = with_time_buckets(parsed_df).dropna(
        subset=["published_date", "news_site"]
    )
    versions_df = valid_df.select(*ITEM_KEY, *VERSION_ORDER)
    open_warehouse = partial(Warehouse, spark, warehouse)
    return [publish_batches(versions_df, open_warehouse, apply_batch, checkpoint, pace)]
