"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

``documents``   ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
``labels``      ``doc_id`` and ``toxic``, for a subset of the documents
``embeddings``  ``vec_id`` and ``embedding``

Each query returns one row per input row. Large results are reported as SHA-256 digests, which is
enough to compare two runs. A fixed fold of the ids, flagged ``held_out``, is excluded from model
training so it can be used for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.errors import ConfigurationError
from feedlake.llm.bpe import Vocabulary, with_token_ids
from feedlake.llm.embedding_dedup import find_near_duplicate_vectors
from feedlake.llm.language import fit_language_model, with_language
from feedlake.llm.license_templates import FAMILY_NAMES
from feedlake.llm.licenses import build_license_index, with_licenses
from feedlake.llm.minhash import cluster_near_duplicates
from feedlake.llm.mixing import assign_round_robin_weights, with_sampling_plan
from feedlake.llm.personal_data import fit_span_model, with_personal_data
from feedlake.llm.personal_data_labelers import DETECTORS
from feedlake.llm.secret_rules import GENERIC_RULES
from feedlake.llm.secret_scan import with_secrets
from feedlake.llm.toxicity import fit_toxicity, with_toxicity

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load ``VOCABULARY_FILE`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.from_file(Path(folder, VOCABULARY_FILE))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and the word positions of its base matches.

    Base matches are matches of the four license family names.
    """
    docs = read_table(spark, folder)
    all_matches = F.col("licenses")
    base_matches = F.filter(
        all_matches, lambda match: match["template"] < len(FAMILY_NAMES)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return with_licenses(docs, build_license_index(docs)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["score"]), F.lit(0.0)).alias("score"),
    )


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans. Base spans are those flagged ``certain``."""
    docs = read_table(spark, folder)
    spans = F.col("personal_data")
    base = F.filter(spans, lambda span: span["certain"])
    kinds = [detector.kind for detector in DETECTORS if detector.certain]
    return with_personal_data(docs, fit_span_model(docs)).select(
        _span_report(spans, base, kinds)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return words sampled per document for a mix of 150% of the corpus, with up to two copies."""
    docs = read_table(spark, folder)
    plan = with_sampling_plan(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbor count and duplicate cluster at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the ids."""
    docs = read_table(spark, folder)
    held_out = _in_fold(0, folds=5)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = with_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "reading"
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ids = F.col("token_ids")
    return with_token_ids(
        read_table(spark, folder), load_default_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on ``lang`` for 75% of the ids."""
    docs = read_table(spark, folder)
    held_out = _in_fold(2, folds=4)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans. Base spans are those matched by ``GENERIC_RULES``."""
    spans = F.col("secrets")
    kinds = [rule.kind for rule in GENERIC_RULES]
    base = F.filter(spans, lambda span: span["kind"].isin(kinds))
    return with_secrets(read_table(spark, folder)).select(
        _span_report(spans, base, kinds)
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _span_report(spans: Column, base: Column, kinds: list[str]) -> list[Column]:
    """Build the output columns of a span scan.

    These are the document id, the per-kind counts and digest of the ``base`` spans, and all spans
    formatted as ``kind:start:end``.
    """

    def format_spans(items: Column) -> Column:
        parts = F.transform(
            items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base, lambda span: span["kind"] == kind)).cast("long")

    return [
        F.col("doc_id"),
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
