"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.bpe import with_token_ids
from feedlake.llm.language import UNDETERMINED, fit_language_model, with_language
from feedlake.llm.minhash import drop_near_duplicates
from feedlake.llm.mixing import (
    assign_round_robin_weights,
    explode_copies,
    with_sampling_plan,
)
from feedlake.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    load_default_vocabulary,
    read_table,
)
from feedlake.llm.secret_scan import redact_secrets
from feedlake.sources.scratch import materialize

# The predicted language must be at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no confident language prediction, and fill null ``lang``.

    The model is trained on the documents' own ``lang`` labels. If no document is labelled,
    prediction is skipped and all non-empty documents are kept.
    """
    model = fit_language_model(docs)
    if not model.trees:
        return docs.filter(F.col("text") != "")
    predictions_df = with_language(_select_inputs_with_row(docs, "text"), model)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    filled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return (
        predictions_df.filter(is_confident)
        .select(filled_row.alias("row"))
        .select("row.*")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` where the text changed. No rows are dropped."""
    text, row = F.col("text"), F.col("row")
    updated_row = row.withField("text", text).withField(
        "n_chars", F.length(text).cast("long")
    )
    redacted_df = redact_secrets(_select_inputs_with_row(docs, "text"))
    output_row = F.when(text != row["text"], updated_row).otherwise(row)
    return redacted_df.select(output_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents share an id."""
    input_df = _select_inputs_with_row(docs, "doc_id", "text", "source")
    return explode_copies(
        with_sampling_plan(
            input_df, assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
        )
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count, ``n_tokens``.

    Also adds ``decoded_sha256``, the hash of the round-trip decoded text, so that consumers can
    verify they are decoding with the same vocabulary.
    """
    encoded_df = with_token_ids(docs, load_default_vocabulary(), round_trip=True)
    with_counts_df = encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))
    return with_counts_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("identify_language", identify_language),
    ("drop_duplicates", drop_duplicates),
    ("remove_secrets", remove_secrets),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_inputs_with_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as a ``row`` struct, safe from column overwrites."""
    return docs.select(*input_cols, F.struct("*").alias("row"))
