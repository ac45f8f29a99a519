"""Machine learning queries over silver items: classification, topic discovery and forecasting."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlake.models.forecast import forecast_volume
from feedlake.models.themes import discover_themes
from feedlake.operators.enrich import with_topic
from feedlake.operators.rollups import compute_rollup
from feedlake.plans.learning import train_topic_model
from feedlake.queries.dataset import Dataset
from feedlake.sources.scratch import get_checkpoint_root

# Spark config key for the directory where trained models are saved.
MODELS_SETTING = "spark.feedlake.models.dir"


def learned_topic_classifier(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2024, 4, 1),
    location: str | None = None,
) -> DataFrame:
    """Train on summaries published before ``test_from`` and predict a topic for every item.

    The model is saved to ``location``. This defaults to a new directory under
    ``spark.feedlake.models.dir``, or under the checkpoint root if unset. The path is logged.
    """
    if location is None:
        models_dir = spark.conf.get(MODELS_SETTING, None) or get_checkpoint_root(spark)
        location = f"{models_dir.rstrip('/')}/topic-classifier-{uuid.uuid4().hex}"
    items = Dataset(spark, data_dir).described_items("summary")
    return train_topic_model(items, test_from, location).withColumnRenamed(
        "topic", "rule_topic"
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's discovered theme, the theme's top terms, and the rule-based topic."""
    items = with_topic(Dataset(spark, data_dir).items("title", "summary"))
    item_themes = discover_themes(items).withColumnRenamed("topic", "rule_topic")
    return item_themes.select(
        "content_type", "id", "rule_topic", "theme", "theme_words"
    )


def forecast_topic_volume(
    spark: SparkSession, data_dir: str, last_day: date = date(2024, 4, 16)
) -> DataFrame:
    """Return forecast and actual daily counts per topic for the two weeks after ``last_day``."""
    trends = compute_rollup(Dataset(spark, data_dir).described_items(), "trends_daily")
    return forecast_volume(trends, last_day)
