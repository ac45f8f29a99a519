"""Queries that load and maintain the star schema, in full or one table at a time."""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.errors import ConfigurationError
from feedlake.operators import facts
from feedlake.operators.dimensions import (
    DIMENSION_KEYS,
    all_members,
    date_members,
    member_names,
    source_members,
    topic_members,
)
from feedlake.operators.enrich import enrich, with_time_buckets
from feedlake.operators.facts import CONTENT_REQUIRED_COLUMNS, filter_complete_rows
from feedlake.operators.reports import with_dimension_names
from feedlake.operators.rollups import compute_rollup
from feedlake.operators.tables import union_all
from feedlake.operators.warehouse_audits import audit_freshness
from feedlake.plans import warehouse as loads
from feedlake.plans.export import export_warehouse
from feedlake.plans.gold import refresh_gold
from feedlake.plans.merge import merge_star
from feedlake.plans.repair import repair_warehouse
from feedlake.queries.dataset import Dataset
from feedlake.schemas import FACT_KEY, FOREIGN_KEYS, OPTIONAL_COLUMNS, TREND_KEY
from feedlake.session import is_local_mode
from feedlake.sources.database import Database, trial_database
from feedlake.sources.scratch import materialize
from feedlake.sources.warehouse import Warehouse

# Spark config key for the JDBC URL of the export database.
DATABASE_SETTING = "spark.feedlake.jdbc.url"

CONTENT_STAR_TABLES = ("dim_date", "dim_topic", "dim_source", "fact_content")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, merge it into the existing warehouse, and return load counts per table."""
    return _load_existing_warehouse(Dataset(spark, data_dir), prune=False)


def warehouse_load_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse load and delete daily counts that are no longer in gold.

    This avoids double-counting items whose date or topic changed.
    """
    return _load_existing_warehouse(Dataset(spark, data_dir), prune=True)


def merge_into_foreign_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gold into a new warehouse and merge it into the existing one by natural key.

    Returns the merged facts. Each ``known_`` column holds a final key, or null if the key is new.
    """
    data = Dataset(spark, data_dir)
    source_lake = data.new_lake()
    target_lake = data.new_lake()
    refresh_gold(spark, data.silver_location, source_lake.gold)
    loads.load_warehouse(spark, source_lake.gold, source_lake.warehouse)
    existing_warehouse = data.restore_warehouse(target_lake)
    tables = merge_star(spark, source_lake.warehouse, target_lake.warehouse).star()

    all_facts = union_all(
        tables[name].withColumn("table_name", F.lit(name)) for name in FOREIGN_KEYS
    )
    denormalized = with_dimension_names(
        all_facts, tables["dim_topic"], tables["dim_source"]
    )
    identity_cols = [
        "table_name",
        "content_type",
        "id_content",
        "date_key",
        "news_site",
        "topic_name",
    ]
    existing_key_cols = [
        _key_if_existing(key, existing_warehouse.highest_key(key)).alias(f"known_{key}")
        for key in ("content_key", "source_key", "topic_key")
    ]
    return denormalized.select(
        *identity_cols, *existing_key_cols, *OPTIONAL_COLUMNS, "items_count"
    )


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair or quarantine stored facts with a missing date, source or topic, and return them."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    data.restore_warehouse(lake)
    return repair_warehouse(spark, lake.warehouse, data.silver_location)


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, load it into an empty warehouse, and read back the content facts."""
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    refresh_gold(spark, data.silver_location, lake.gold)
    loads.load_warehouse(spark, lake.gold, lake.warehouse)
    tables = Warehouse(spark, lake.warehouse).star()
    denormalized = with_dimension_names(
        tables["fact_content"], tables["dim_topic"], tables["dim_source"]
    )
    key_cols = ["content_key", "date_key", "source_key", "topic_key"]
    return denormalized.select(
        "content_type", "id_content", *key_cols, "news_site", "topic_name", "title"
    )


def warehouse_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the stored content facts lag behind silver, without running a load."""
    data = Dataset(spark, data_dir)
    existing_facts = with_dimension_names(
        *data.tables("fact_content", "dim_topic", "dim_source")
    )
    return audit_freshness(
        filter_complete_rows(data.described_items("summary"), CONTENT_REQUIRED_COLUMNS),
        existing_facts,
    )


def merge_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge gold's publication dates into the date dimension."""
    data = Dataset(spark, data_dir)
    merged = _merge_dimension(
        data, "dim_date", date_members(*_get_date_and_topic_inputs(data))
    )
    return merged.withColumn("is_new", F.isnull("stored_key")).drop("stored_key")


def merge_dim_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge gold's topics into the topic dimension."""
    data = Dataset(spark, data_dir)
    merged = _merge_dimension(
        data, "dim_topic", topic_members(*_get_date_and_topic_inputs(data))
    )
    return merged.select("topic_name", "topic_key", "stored_key")


def merge_dim_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge gold's sites and content types into the source dimension."""
    data = Dataset(spark, data_dir)
    members = materialize(source_members(data.items("news_site")), "sources")
    merged = _merge_dimension(data, "dim_source", members)
    return merged.select("news_site", "content_type", "source_key", "stored_key")


def upsert_fact_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert enriched items into the content fact table and return each fact with its action."""
    data = Dataset(spark, data_dir)
    warehouse = data.restore_warehouse(data.new_lake(), *CONTENT_STAR_TABLES)
    existing_keys = warehouse.table("fact_content").select(*FACT_KEY, "content_key")
    items = enrich(data.items("published_at", "news_site", "title", "summary"))
    content = materialize(items.select(*facts.CONTENT_COLUMNS), "content")
    loads.stage_dimensions(
        warehouse, **all_members(materialize(member_names(content), "members"))
    )
    staged = loads.stage_content_facts(warehouse, facts.build_content_facts(content))
    warehouse.publish()
    merged = facts.with_upsert_actions(
        warehouse.table("fact_content"), existing_keys, staged, FACT_KEY
    )
    denormalized = with_dimension_names(
        merged, warehouse.table("dim_topic"), warehouse.table("dim_source")
    )
    key_cols = ["content_key", F.col("stored.content_key").alias("stored_key")]
    value_cols = ["date_key", "news_site", "topic_name", *OPTIONAL_COLUMNS]
    return denormalized.select(
        "content_type", "id_content", *key_cols, "action", *value_cols
    )


def upsert_fact_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily topic counts into the trend fact table and return the old and new counts."""
    data = Dataset(spark, data_dir)
    warehouse = data.restore_warehouse(
        data.new_lake(), "dim_date", "dim_topic", "fact_trends_daily"
    )
    existing_facts = warehouse.table("fact_trends_daily")
    trends = materialize(
        compute_rollup(data.described_items(), "trends_daily"), "trends"
    )
    loads.stage_dimensions(
        warehouse, dim_date=date_members(trends), dim_topic=topic_members(trends)
    )
    staged = loads.stage_trend_facts(warehouse, facts.build_trend_facts(trends))
    warehouse.publish()
    merged = facts.with_upsert_actions(
        warehouse.table("fact_trends_daily"), existing_facts, staged, TREND_KEY
    )
    previous_count = F.col("stored.items_count").alias("stored_count")
    denormalized = merged.join(warehouse.table("dim_topic"), "topic_key")
    return denormalized.select(
        "date_key", "topic_name", "action", previous_count, "items_count"
    )


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the items rejected from the content fact table, with reject reasons."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, data.new_lake().warehouse)
    items = with_time_buckets(data.items("published_at", "news_site"))
    # The rules always assign a topic, so rejects can be found without reading titles.
    required_cols = [name for name in CONTENT_REQUIRED_COLUMNS if name != "topic"]
    rejects = loads.stage_rejects(warehouse, "rejected_content", items, required_cols)
    warehouse.publish()
    return rejects.select("content_type", "id", "reason", "published_at", "news_site")


def prune_stale_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stored daily counts that are no longer in gold and return the deleted rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.restore_warehouse(
        data.new_lake(), "dim_topic", "fact_trends_daily"
    )
    return loads.prune_trends(
        warehouse, compute_rollup(data.described_items(), "trends_daily")
    )


def reclassify_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current topic rules to the stored facts and report the topic changes."""
    data = Dataset(spark, data_dir)
    warehouse = data.restore_warehouse(data.new_lake(), "dim_topic", "fact_content")
    return loads.reclassify_facts(warehouse)


def warehouse_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the star schema tables into the database at ``spark.feedlake.jdbc.url``.

    In local mode, leave the URL unset to try the export on a database embedded in the driver JVM.
    Other processes cannot access that database, so a cluster requires an external one.
    """
    url = spark.conf.get(DATABASE_SETTING, None)
    if not url and not is_local_mode(spark):
        raise ConfigurationError(
            f"set {DATABASE_SETTING} to a database that executors can reach"
        )
    data = Dataset(spark, data_dir)
    lake = data.new_lake()
    data.restore_warehouse(lake)
    with nullcontext(Database(url)) if url else trial_database(spark) as database:
        return export_warehouse(spark, lake.warehouse, database)


def _get_date_and_topic_inputs(data: Dataset) -> tuple[DataFrame, DataFrame]:
    """Return the date and topic columns of the gold content, and their daily trends rollup."""
    content = materialize(
        data.described_items().select("published_date", "topic"), "content"
    )
    return content, compute_rollup(content, "trends_daily")


def _load_existing_warehouse(data: Dataset, prune: bool) -> DataFrame:
    lake = data.new_lake()
    data.restore_warehouse(lake)
    refresh_gold(data.spark, data.silver_location, lake.gold)
    return loads.load_warehouse(data.spark, lake.gold, lake.warehouse, prune)


def _merge_dimension(data: Dataset, name: str, members: DataFrame) -> DataFrame:
    """Merge and publish a dimension, then return it with ``stored_key`` (null for new members)."""
    warehouse = data.restore_warehouse(data.new_lake(), name)
    key = DIMENSION_KEYS[name]
    existing_keys = (
        warehouse.table(name).select(key, F.col(key).alias("stored_key")).distinct()
    )
    loads.stage_dimensions(warehouse, **{name: members})
    warehouse.publish()
    return warehouse.table(name).join(existing_keys, key, "left")


def _key_if_existing(key: str, max_existing_key: int) -> Column:
    """Return the key, or null if new. Existing keys never change and new keys are always larger."""
    return F.when(F.col(key) <= max_existing_key, F.col(key))
