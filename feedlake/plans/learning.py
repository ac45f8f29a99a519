"""Training and batch inference for the topic classifier."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from feedlake.log import log_event
from feedlake.models import classifier
from feedlake.rules import DEFAULT_RULES, Rules
from feedlake.sources.scratch import materialize


def train_topic_model(
    items: DataFrame, test_from: date, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on enriched items published before ``test_from`` and return predictions for all items.

    The model and its test set accuracy are saved under ``path``, which must be a new directory.
    """
    tokenized = classifier.with_words(
        classifier.with_train_test_split(items, test_from, rules), rules
    )
    prepared = materialize(
        tokenized.select("content_type", "id", "topic", "role", "words"), "words"
    )
    model = classifier.train_classifier(prepared)
    predictions = classifier.predict_topics(prepared, model).drop("words")
    if model is not None:
        model.save(f"{path}/model")
        accuracy = classifier.held_out_accuracy(predictions)
        accuracy.write.json(f"{path}/accuracy")
        saved_accuracy = items.sparkSession.read.json(
            f"{path}/accuracy", accuracy.schema
        )
        log_event(
            "classifier_trained", location=path, **saved_accuracy.first().asDict()
        )
    return predictions


def predict_with_saved_model(
    items: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add topic predictions using the model that ``train_topic_model`` saved under ``path``."""
    model = PipelineModel.load(f"{path}/model")
    return classifier.predict_topics(classifier.with_words(items, rules), model).drop(
        "words"
    )
