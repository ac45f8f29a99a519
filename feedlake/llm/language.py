"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest
context in which it was observed, with an escape cost for each longer context (method C with
exclusions; Moffat, "Implementing the PPM Data Compression Scheme", 1990). The model is not updated
during scoring, and the predicted language is the one that encodes the text in the fewest bits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.errors import ConfigurationError
from feedlake.llm.columns import sanitize_text, with_struct_fields
from feedlake.llm.workers import apply_batch_udf, apply_row_udf
from feedlake.skew import join_lookup
from feedlake.sources.scratch import materialize

UNDETERMINED = "und"

# Start-of-text padding. This byte never occurs in valid UTF-8.
_START_BYTE = 0xFF
# Code lengths are summed as fixed-point integers so that totals do not depend on batching.
_UNITS_PER_BIT = 2**24
_WINDOW_BYTES = 2**20
_TEXTS_PER_LANGUAGE = 1_000


@dataclass(frozen=True)
class ContextLevel:
    """One level of a context tree. Each n-gram packs a context and its next byte into an integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A static PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[ContextLevel] = []
        for depth in range(order + 1):
            level_ngrams, ngram_indices = np.unique(
                _suffixes(ngrams, depth), return_inverse=True
            )
            level_counts = np.bincount(ngram_indices, counts)
            contexts, context_indices, num_symbols = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_indices, level_counts) + num_symbols
            # After an escape, bytes seen in this context are excluded from the shorter context.
            # This saves the same number of bits for all other bytes, so deduct it from the escape.
            excluded_prob = np.bincount(
                context_indices, np.exp2(-self.code_lengths(level_ngrams))
            )
            escape_bits = np.log2(context_totals / num_symbols * (1 - excluded_prob))
            ngram_bits = np.log2(context_totals[context_indices] / level_counts)
            self.levels.append(
                ContextLevel(level_ngrams, ngram_bits, contexts, escape_bits)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _suffixes(ngrams[pending], depth)
            found, indices = _search_sorted(level.grams, suffixes)
            bits[pending[found]] += level.gram_bits[indices]
            pending = pending[~found]
            found, indices = _search_sorted(level.contexts, suffixes[~found] >> 8)
            bits[pending[found]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: Sequence[str]) -> np.ndarray:
        """Return the total code length in bits of each lowercased text for each language."""
        total_costs = np.zeros((len(texts), len(self.trees)), np.int64)
        for ngrams, text_slice, text_offsets in _iter_ngram_windows(texts, self.order):
            dict_encoded = pc.dictionary_encode(pa.array(ngrams))
            unique_ngrams = dict_encoded.dictionary.to_numpy()
            indices = dict_encoded.indices.to_numpy()
            for language_index, tree in enumerate(self.trees.values()):
                bits = np.where(
                    unique_ngrams & 0xFF == _START_BYTE,
                    0,
                    tree.code_lengths(unique_ngrams),
                )
                costs = np.rint(bits * _UNITS_PER_BIT).astype(np.int64)
                total_costs[text_slice, language_index] += np.add.reduceat(
                    costs[indices], text_offsets
                )
        return total_costs / _UNITS_PER_BIT

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's predicted language and its probability under a uniform prior.

        Even text in an unknown script has a best match, often by a wide margin, so the score is set
        to 0 when the best code length exceeds the text's uncompressed size.
        """
        if not self.trees:
            return [(UNDETERMINED, 0.0)] * len(texts)
        bits = self.code_lengths(texts)
        languages = list(self.trees)
        scores = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        scores[
            bits.min(axis=1) > [8 * len(text.lower().encode()) for text in texts]
        ] = 0
        return [
            (
                (languages[best_index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best_index, score in zip(texts, bits.argmin(axis=1), scores)
        ]


def fit_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 * 2**20,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on rows with a language label and non-empty text, ignoring other rows.

    The ``sample_bytes`` budget is split evenly across languages. For each language, distinct texts
    are sampled whole in hash order until its budget or about 1,000 texts is reached. This bounds
    the size of the model, which every task loads, and stops heavily duplicated texts from
    dominating a language.
    """
    if not 0 <= order <= 6:
        raise ConfigurationError("the context order must lie between 0 and 6")
    texts = labelled_df.select(
        F.col(language_column).cast("string"), sanitize_text(text_column)
    )
    texts = texts.toDF("language", "text").filter("language IS NOT NULL AND text != ''")

    def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
        windows = [ngrams for ngrams, _, _ in _iter_ngram_windows([text], order)]
        return tuple(np.unique(np.concatenate(windows), return_counts=True))

    ngram_counts = apply_row_udf(
        count_ngrams, "gram array<long>, times array<long>", F.col("text")
    )
    counts_table = (
        _sample_training_texts(texts, sample_bytes)
        .select("language", ngram_counts.alias("counted"))
        .select("language", F.inline(F.arrays_zip("counted.gram", "counted.times")))
        .groupBy("language", "gram")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    trees = {}
    for language in sorted(counts_table["language"].unique().to_pylist()):
        language_counts = counts_table.filter(pc.field("language") == language)
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(),
            language_counts["times"].to_numpy(),
            order,
        )
    return LanguageModel(trees, order)


def with_language(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), based only on each row's full text.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Text that no language compresses gets the best match, also with score 0. Ties
    are broken by language name. No shuffle is needed, and texts of any length are scored one window
    at a time.
    """
    prediction = apply_batch_udf(
        lambda texts: model.predict(texts.to_pylist()),
        "lang_pred string, score double",
        sanitize_text(text_column),
    )
    return with_struct_fields(docs_df, prediction)


def _sample_training_texts(texts: DataFrame, sample_bytes: int) -> DataFrame:
    hashed_df = texts.withColumn("draw", F.xxhash64("text"))
    sizes_df = hashed_df.groupBy("language", "draw").agg(
        F.max(F.octet_length("text")).alias("bytes")
    )
    sizes_df = materialize(sizes_df, "draws")
    language_counts_df = materialize(sizes_df.groupBy("language").count(), "languages")
    # Hashes are uniformly distributed, so a text's rank can be estimated without sorting.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    joined_df = join_lookup(sizes_df, language_counts_df, ["language"], ["draw"])
    candidates_df = joined_df.filter(approx_rank <= _TEXTS_PER_LANGUAGE)
    bytes_per_language = sample_bytes / max(language_counts_df.count(), 1)
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("language").orderBy("draw")
    ) - F.col("bytes")
    sample_df = candidates_df.withColumn("before", preceding_bytes).filter(
        F.col("before") < bytes_per_language
    )
    sample_df = materialize(sample_df.select("language", "draw"), "sample")
    return join_lookup(
        hashed_df, sample_df, sample_df.columns, ["draw"]
    ).dropDuplicates(sample_df.columns)


def _iter_ngram_windows(
    texts: Sequence[str], order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield (n-grams, slice of texts covered, text offsets) per window of the concatenated texts."""
    padded = [
        bytes([_START_BYTE]) * order + text.lower().encode() + bytes([_START_BYTE])
        for text in texts
    ]
    stream = np.frombuffer(b"".join(padded), np.uint8)
    text_offsets = np.cumsum([0, *map(len, padded)])[:-1]
    for start in range(0, len(stream) - order - 1, _WINDOW_BYTES):
        window = stream[:-1][start : start + _WINDOW_BYTES + order]
        ngrams = np.zeros(len(window) - order, np.int64)
        for offset in range(order + 1):
            ngrams <<= 8
            ngrams |= window[offset : offset + len(ngrams)]
        lo, hi = np.searchsorted(
            text_offsets, [start, start + len(ngrams) - 1], "right"
        )
        text_slice = slice(lo - 1, hi)
        yield ngrams, text_slice, np.maximum(text_offsets[text_slice] - start, 0)


def _suffixes(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & (256 ** (depth + 1) - 1)


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up values in the sorted keys, returning a match mask and the matching key indices."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    found = keys[indices] == values
    return found, indices[found]
