"""Build the typed silver table from bronze lines, and repair mixed silver partition layouts."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.errors import ConfigurationError
from feedlake.log import log_event
from feedlake.operators.lines import refused_lines, build_silver_rows
from feedlake.operators.tables import require_columns, union_all
from feedlake.session import run_concurrently
from feedlake.skew import by_folder
from feedlake.sources import files
from feedlake.sources.bronze import Bronze
from feedlake.sources.journal import Journal
from feedlake.sources.silver import read_layouts, write_silver
from feedlake.sources.table_set import TableSet

_REPAIR_SUMMARY_SCHEMA = "ingestion_date date, rows_found long, rows_kept long"


def run_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    quarantine: str,
    dates: Sequence[date],
) -> None:
    """Rebuild the silver partitions for the given ingestion dates from all their bronze data.

    Other dates are not read or modified, and an endpoint with no bronze data for a date is skipped.
    Bronze is already partitioned like silver, so no shuffle is needed.
    """
    if not dates:
        raise ConfigurationError("name at least one ingestion date")
    lines = Bronze(spark, bronze).read_dates(dates)
    run_concurrently(
        spark,
        [
            partial(write_silver, build_silver_rows(lines), silver),
            partial(quarantine_lines, lines, quarantine),
        ],
    )
    Journal(spark, silver).record(dates)
    log_event("silver_finished", dates=len(dates), first=min(dates), last=max(dates))


def catch_up_silver(
    spark: SparkSession, bronze: str, silver: str, quarantine: str, checkpoint_path: str
) -> list[date]:
    """Rebuild silver for the dates with new bronze data since the checkpoint, and return them."""
    checkpoint = TableSet(spark, checkpoint_path)
    dates, checkpoint.notes["bronze"] = Journal(spark, bronze).news(
        checkpoint.notes.get("bronze")
    )
    if dates:
        run_silver(spark, bronze, silver, quarantine, dates)
        checkpoint.publish()
    return dates


def quarantine_lines(lines: DataFrame, quarantine: str) -> None:
    """Write rejected lines to quarantine, overwriting their ingestion date partitions."""
    files.overwrite_partitions(refused_lines(lines), quarantine, ["ingestion_date"])


def repair_layout(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Deduplicate a mixed-layout directory into ``target``, partitioned by ingestion date.

    The source is not modified, and the target must not exist. Columns that exist only as partition
    columns of some layouts are dropped. Returns the input and output row counts per date.
    """
    layouts = read_layouts(spark, source)
    if not layouts:
        return files.create_empty_dataframe(
            spark, StructType.fromDDL(_REPAIR_SUMMARY_SCHEMA)
        )
    for layout, df in layouts.items():
        require_columns(df, ["ingestion_date"], f"the layout {list(layout)}")
    common_columns = set.intersection(*(set(df.columns) for df in layouts.values()))
    input_df = union_all(
        df.drop(*set(layout) - common_columns) for layout, df in layouts.items()
    )

    deduplicated_df = by_folder(
        input_df.distinct(), ["ingestion_date"], sized_like=input_df
    )
    deduplicated_df.write.partitionBy("ingestion_date").parquet(target)
    output_df = spark.read.schema(input_df.schema).parquet(target)
    log_event("repair_finished", layouts=list(layouts), target=target)
    labeled_df = union_all(
        df.select("ingestion_date", F.lit(side).alias("side"))
        for side, df in {"found": input_df, "kept": output_df}.items()
    )
    return labeled_df.groupBy("ingestion_date").agg(
        F.count_if(F.col("side") == "found").alias("rows_found"),
        F.count_if(F.col("side") == "kept").alias("rows_kept"),
    )
