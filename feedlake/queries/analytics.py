"""Analytics queries on the topics, keywords, entities, sources and links of silver items."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import (
    coverage,
    entities,
    keywords,
    publishers,
    sketches,
    trends,
)
from feedlake.operators.enrich import (
    token_occurrences,
    with_entities,
    with_keywords,
    with_time_buckets,
    with_topic,
)
from feedlake.operators.rollups import compute_rollup
from feedlake.queries.dataset import Dataset
from feedlake.sources.table_set import TableSet


def topic_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's monthly share of items and its month-over-month growth."""
    return trends.compute_topic_shares(
        compute_rollup(Dataset(spark, data_dir).described_items(), "trends_monthly")
    )


def topic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each topic's daily volume against a baseline of the preceding four weeks."""
    return trends.topic_spikes(
        compute_rollup(Dataset(spark, data_dir).described_items(), "trends_daily")
    )


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late arrivals and revisions changed each month's topic counts after it closed."""
    return trends.compute_restatements(Dataset(spark, data_dir).silver())


def topic_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches, false positives and overridden matches for each topic rule keyword."""
    return keywords.rule_hits(Dataset(spark, data_dir).items("title"))


def top_keywords_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keywords per topic and month."""
    items = Dataset(spark, data_dir).described_items("summary")
    return keywords.top_keywords(with_keywords(items))


def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 keywords with the largest increase in each week."""
    items = with_time_buckets(
        Dataset(spark, data_dir).items("published_at", "title", "summary")
    )
    return keywords.rising_keywords(with_keywords(items))


def source_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most distinctive keywords for each site."""
    items = Dataset(spark, data_dir).items("news_site", "title", "summary")
    return keywords.distinctive_keywords(with_keywords(items))


def entity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title mentions and distinct sites per entity and month."""
    items = with_time_buckets(
        Dataset(spark, data_dir).items("published_at", "news_site", "title")
    )
    return entities.entity_trends(with_entities(items))


def entity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity pairs that co-occur in titles, with their lift."""
    return entities.entity_pairs(with_entities(Dataset(spark, data_dir).items("title")))


def source_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's item counts, pivoted by topic."""
    return publishers.pivot_topics_by_site(
        with_topic(Dataset(spark, data_dir).items("news_site", "title"))
    )


def site_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site name variants that split a site's counts in every report."""
    return publishers.find_site_name_variants(
        Dataset(spark, data_dir).items("news_site")
    )


def source_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's publishing cadence."""
    items = with_time_buckets(
        Dataset(spark, data_dir).items("published_at", "news_site")
    )
    return publishers.compute_publishing_cadence(
        compute_rollup(items, "sources_activity_daily")
    )


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity across articles and blogs."""
    return publishers.summarize_author_activity(
        Dataset(spark, data_dir).items_with_lists("authors")
    )


def launch_event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the coverage of each launch and event, including which site reported it first."""
    return coverage.link_coverage(
        Dataset(spark, data_dir).items_with_lists("launches", "events")
    )


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a story thread to each item that covers a launch or an event."""
    return coverage.story_threads(
        Dataset(spark, data_dir).items_with_lists("launches", "events")
    )


def source_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site's influence by how often other sites follow stories it reported first."""
    return coverage.site_influence(
        Dataset(spark, data_dir).items_with_lists("launches", "events")
    )


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a vocabulary sketch per month and topic, and estimate vocabulary sizes from them."""
    dataset = Dataset(spark, data_dir)
    occurrences = token_occurrences(dataset.described_items("summary"))
    gold = TableSet(spark, dataset.new_lake().gold)
    stored_sketches = gold.write(
        "vocabulary_sketches", sketches.build_vocabulary_sketches(occurrences)
    )
    gold.publish()
    return sketches.estimate_vocabulary_sizes(stored_sketches)


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens that make up at least 0.2% of a topic's text, with estimated counts."""
    items = with_topic(Dataset(spark, data_dir).items("title", "summary"))
    return sketches.find_frequent_tokens(token_occurrences(items))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail ingestion lag for each source."""
    return sketches.estimate_ingest_lag_quantiles(Dataset(spark, data_dir).silver())
