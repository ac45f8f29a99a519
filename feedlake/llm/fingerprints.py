"""I-Match document fingerprinting using only DataFrame operations.

A signature is a hash of a text's sorted, distinct lexicon terms. The lexicon contains terms whose
inverse document frequency (IDF) is within a given range (Chowdhury et al., 2002). Changes to common
words, rare words, case, word order and repetition do not affect the signature. Changing a single
lexicon term does, so a fingerprint also includes signatures for random subsets of the lexicon
(Kołcz et al., 2004).
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.columns import digest, sanitize_text
from feedlake.skew import join_lookup
from feedlake.sources.scratch import materialize

# IDF range for terms that appear in 0.1% to 10% of documents.
IDF_BAND = (log(10), log(1_000))

# Fraction of the lexicon used for each signature. The first is standard I-Match. Large subsets
# tolerate small edits and rarely match by chance; small subsets also tolerate heavy edits.
SUBSET_FRACTIONS = (1, *[2 / 3] * 3, *[1 / 4] * 4, *[1 / 16] * 4, *[1 / 64] * 4)

# Minimum number of lexicon terms needed for a meaningful signature.
MIN_TERMS = 3


def extract_terms(text: Column) -> Column:
    """Extract the distinct lowercase alphanumeric terms from a text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def build_idf_lexicon(
    docs_df: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    text_column: str = "text",
) -> DataFrame:
    """Return the hashes of all terms whose IDF is within ``idf_band``, as a ``term`` column.

    IDF is ln(total rows / rows containing the term), counting duplicate rows and rows without text.
    Regardless of corpus size, the lexicon size is at most exp(upper IDF bound) times the mean
    number of terms per text.
    """
    words_df = docs_df.select(
        F.explode(extract_terms(sanitize_text(text_column))).alias("word")
    )
    frequencies_df = words_df.groupBy(F.xxhash64("word").alias("term")).count()
    idf = F.round(F.log(F.lit(docs_df.count()) / F.col("count")), 9)
    lexicon_df = frequencies_df.filter(
        idf.between(*(round(bound, 9) for bound in idf_band))
    )
    return materialize(lexicon_df.select("term"), "lexicon")


def compute_fingerprints(
    df: DataFrame,
    lexicon_df: DataFrame,
    text_columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
    fractions: Sequence[float] = SUBSET_FRACTIONS,
) -> DataFrame:
    """Return the ``keep`` columns and one fingerprint per text column for each input row.

    ``text_columns`` maps output names to text columns and defaults to ``{"fingerprint": "text"}``.
    A fingerprint is an array with one signature per entry in ``fractions``, null where the subset
    contains none of the text's terms. Texts with fewer than ``MIN_TERMS`` lexicon terms are hashed
    verbatim, so they only match exact duplicates. Null text is treated as empty, and identical
    texts have identical fingerprints. Duplicate rows are preserved, ``keep`` columns may contain
    nulls, and other columns are ignored.

    Raw text is not shuffled: each row's lexicon terms are aggregated as four-byte hashes.
    """
    text_columns = text_columns or {"fingerprint": "text"}
    keep = [name for name in keep if name not in text_columns]
    sanitized_texts = [sanitize_text(column) for column in text_columns.values()]
    header = F.struct(
        F.struct(*keep).alias("kept"),
        F.array(*map(F.xxhash64, sanitized_texts)).alias("verbatim"),
    )
    texts_df = df.select(
        header.alias("header"), F.array(*sanitized_texts).alias("texts")
    ).select(digest(F.to_json("header")).alias("row"), "header", "texts")
    texts_df = texts_df.select(
        "row.*", "header", F.posexplode("texts").alias("slot", "text")
    )

    # Prepend an empty-string sentinel to each text's terms. Only the sentinel carries the header,
    # and it always matches in the lexicon join.
    is_sentinel = F.col("word") == ""
    terms_df = texts_df.withColumn(
        "word", F.explode(F.array_prepend(extract_terms(F.col("text")), ""))
    ).select(
        "high",
        "low",
        "slot",
        F.xxhash64("word").alias("term"),
        F.when(is_sentinel & (F.col("slot") == 0), F.col("header")).alias("header"),
    )
    sentinel_df = df.sparkSession.range(1, numPartitions=1).select(
        F.xxhash64(F.lit("")), F.lit(None)
    )
    lookup_df = lexicon_df.select("term", F.hash("term").alias("code")).union(
        sentinel_df
    )
    term_hash_arrays = (
        F.sort_array(F.collect_set(F.when(F.col("slot") == text_index, F.col("code"))))
        for text_index in range(len(text_columns))
    )
    aggregated_df = (
        join_lookup(terms_df, lookup_df, ["term"], ["low"])
        .groupBy("high", "low")
        .agg(
            F.first("header", ignorenulls=True).alias("header"),
            F.count("header").alias("repeats"),
            F.array(*term_hash_arrays).alias("codes"),
        )
    )
    fingerprints = (
        _compute_signatures(
            F.col("codes")[text_index], F.col("header.verbatim")[text_index], fractions
        ).alias(name)
        for text_index, name in enumerate(text_columns)
    )
    result_df = aggregated_df.select(
        F.struct("header.kept.*", *fingerprints).alias("result"), "repeats"
    )
    return result_df.select(
        "result", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select("result.*")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring positions null on both sides."""
    matches = F.zip_with(
        left, right, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    num_matches = F.size(F.filter(matches, lambda is_match: is_match))
    return F.coalesce(
        F.try_divide(num_matches, F.size(F.array_compact(matches))), F.lit(0.0)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format the signatures as colon-separated hex, using an empty string for null signatures."""
    return F.array_join(
        F.transform(fingerprint, lambda value: F.lower(F.hex(value))), ":", ""
    )


def _compute_signatures(
    term_hashes: Column, text_hash: Column, fractions: Sequence[float]
) -> Column:
    def sample_terms(seed: int, fraction: float) -> Column:
        max_hash = round(fraction * 2**32) - 2**31 - 1
        return F.filter(
            term_hashes, lambda term_hash: F.hash(term_hash, F.lit(seed)) <= max_hash
        )

    subsets = F.array(
        *(sample_terms(seed, fraction) for seed, fraction in enumerate(fractions))
    )
    signatures = F.transform(
        subsets, lambda subset, i: F.when(F.size(subset) > 0, F.xxhash64(i, subset))
    )
    fallback_signatures = F.array_repeat(text_hash, len(fractions))
    return F.when(F.size(term_hashes) >= MIN_TERMS, signatures).otherwise(
        fallback_signatures
    )
