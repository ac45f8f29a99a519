"""Migration of an existing feed pipeline's raw files, ingest state and star schema.

Existing silver data needs no import, because the gold job reads it in place.
"""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedlake.errors import ConfigurationError, MissingInputError
from feedlake.log import log_event
from feedlake.operators.tables import conform_to_schema, union_all
from feedlake.plans.extract import STATE_TABLE
from feedlake.schemas import ENDPOINTS, INGEST_STATE, STAR, UNIQUE_KEYS
from feedlake.session import run_concurrently
from feedlake.skew import join_lookup
from feedlake.sources import files
from feedlake.sources.bronze import Bronze
from feedlake.sources.database import Database, read_table
from feedlake.sources.table_set import TableSet
from feedlake.sources.warehouse import Warehouse


def import_bronze(spark: SparkSession, pattern: str, bronze_path: str) -> None:
    """Import JSON Lines files matching a pattern such as ``raw/{endpoint}`` as the bronze backlog.

    Each endpoint's files must be in ``ingestion_date=<day>`` partition directories. Rerunning
    overwrites the previous import.
    """
    paths = {
        endpoint: pattern.replace("{endpoint}", endpoint) for endpoint in ENDPOINTS
    }
    tables = [
        spark.read.text(path).withColumn("endpoint", F.lit(endpoint))
        for endpoint, path in paths.items()
        if path != pattern and files.has_data(spark, path)
    ]
    if not tables:
        raise MissingInputError(f"no endpoint has files at {pattern}")
    lines = union_all(tables).withColumns(
        {"line": F.col("value"), "batch_id": F.lit(0)}
    )
    Bronze(spark, bronze_path).land_backlog(lines)
    log_event("bronze_imported", pattern=pattern, bronze=bronze_path)


def import_state(spark: SparkSession, database: Database, state_path: str) -> None:
    """Publish the database's ``ingest_state`` table as the first version of the state."""
    target = _require_unpublished(TableSet(spark, state_path))
    stored = read_table(spark, database, STATE_TABLE, "item_id")
    target.write(STATE_TABLE, conform_to_schema(stored, INGEST_STATE, STATE_TABLE))
    target.publish()
    log_event("state_imported", state=state_path)


def import_warehouse(
    spark: SparkSession, database: Database, warehouse_path: str
) -> None:
    """Publish the database's five star schema tables as the first warehouse version, preserving keys.

    If ``fact_content`` has no ``content_type`` column, it is looked up from ``dim_source``.
    """
    target = _require_unpublished(Warehouse(spark, warehouse_path))

    def copy_table(name: str) -> None:
        df = read_table(spark, database, name, UNIQUE_KEYS[name][0][0])
        if name == "fact_content" and "content_type" not in df.columns:
            content_types = target.read("dim_source").select(
                "source_key", "content_type"
            )
            df = join_lookup(df, content_types, ["source_key"], ["content_key"], "left")
        target.write(name, conform_to_schema(df, STAR[name], name))

    copy_table("dim_source")
    run_concurrently(
        spark, [partial(copy_table, name) for name in STAR if name not in target]
    )
    target.publish()
    log_event("warehouse_imported", warehouse=warehouse_path)


def _require_unpublished(tables: TableSet) -> TableSet:
    if tables.version:
        raise ConfigurationError(
            f"{tables.root} is in use already; import into a new location"
        )
    return tables
