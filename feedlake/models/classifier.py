"""A topic classifier trained on item summaries, using rule-based labels derived from titles."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import tokens
from feedlake.rules import DEFAULT_RULES, Rules

# Feature hashing covers every word without collecting a vocabulary to the driver.
NUM_FEATURES = 2**18

# Most hash buckets are empty, so add-one smoothing would overwhelm the counts of a small topic.
_SMOOTHING = 0.05


def with_train_test_split(
    items: DataFrame, test_start: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add each item's ``role``: unlabelled, train or test.

    The split is by publication date because the model scores items newer than its training data.
    """
    role = (
        F.when(F.col("topic") == rules.default_topic, "unlabelled")
        .when(
            F.col("published_date") < F.lit(test_start.isoformat()).cast("date"),
            "train",
        )
        .otherwise("test")
    )
    return items.withColumn("role", role)


def with_words(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tokenize the summary into ``words``. The title is excluded to avoid label leakage."""
    return items.withColumn("words", tokens(F.coalesce("summary", F.lit("")), rules))


def train_classifier(items: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on the words of the training set, or return None if the set is empty."""
    train_df = items.filter(F.col("role") == "train")
    topics = sorted(topic for (topic,) in train_df.select("topic").distinct().collect())
    if not topics:
        return None
    labelled_df = StringIndexerModel.from_labels(topics, "topic", "label").transform(
        train_df
    )
    stages = [
        HashingTF(numFeatures=NUM_FEATURES, inputCol="words", outputCol="features"),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted_topic", labels=topics
        ),
    ]
    return Pipeline(stages=stages).fit(labelled_df)


def predict_topics(items: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_topic`` and its probability as ``confidence``, both null without a model."""
    if model is None:
        null_col = F.lit(None)
        return items.withColumns(
            {
                "predicted_topic": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(items).select(*items.columns, "predicted_topic", confidence)


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set's size, accuracy and majority-class baseline."""
    topic_counts = (
        predictions.filter(F.col("role") == "test")
        .groupBy("topic")
        .agg(
            F.count("*").alias("items"),
            F.count_if(F.col("predicted_topic") == F.col("topic")).alias("correct"),
        )
    )
    return topic_counts.agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("test_items"),
        (F.sum("correct") / F.sum("items")).alias("accuracy"),
        (F.max("items") / F.sum("items")).alias("majority_share"),
    )
