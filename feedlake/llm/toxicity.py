"""Score toxicity from the clauses matched by a weighted finite-state grammar.

The weight of a matched clause (a "reading") is its offensive word's weight times its context
factors. Clause weights sum to a hazard, and a text is toxic with probability 1 - exp(-hazard). A
single toxic clause is therefore enough, and adding benign text never lowers the score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import expm1, log, prod

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedlake.llm.columns import sanitize_text, with_struct_fields
from feedlake.llm.toxicity_grammar import (
    ENGLISH,
    INSULT,
    PRIOR_FACTORS,
    Grammar,
    stems,
    tokenize,
)
from feedlake.llm.workers import apply_row_udf
from feedlake.skew import join_lookup
from feedlake.sources.scratch import materialize

# Priors for the weight of a lexicon word and for the background hazard of any text.
_PRIOR_WORD = 0.5
_PRIOR_BACKGROUND = 0.001
# Strength of the priors, in pseudo-counts.
_WORD_EVIDENCE, _FACTOR_EVIDENCE = 0.25, 5.0
_EM_STEPS = 150


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar with word and context factor weights. Defaults to the untrained priors."""

    grammar: Grammar = field(default_factory=lambda: Grammar(ENGLISH))
    words: Mapping[str, float] = field(default_factory=dict)
    factors: Mapping[str, float] = field(default_factory=lambda: PRIOR_FACTORS)
    background: float = _PRIOR_BACKGROUND

    def judge(self, text: str) -> tuple[float, str | None]:
        """Return the text's score and its highest-weighted reading, such as ``idiot targeted``."""
        ranked = sorted(
            (count * self._weight(word, factors), " ".join([word, *factors]))
            for (word, factors), count in self.grammar.readings(text).items()
        )
        hazard = self.background + sum(weight for weight, _ in ranked)
        return -expm1(-hazard), ranked[-1][1] if ranked else None

    def _weight(self, word: str, factors: Sequence[str]) -> float:
        return self.words.get(word, _PRIOR_WORD) * prod(
            self.factors[name] for name in factors
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Mapping[str, str] = ENGLISH,
    sample_rows: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit all weights and learn additional insults from binary ``labels`` keyed by document id.

    At most ``sample_rows`` labeled ids are sampled by hash, and only their readings are collected
    to the driver. Null ids and labels are ignored, an id with conflicting labels is treated as
    toxic, and duplicate rows each count once. With no labels, the model keeps its prior weights.
    """
    labeled = labels.select(id_column, F.col(label_column).cast("int") > 0).toDF(
        "id", "toxic"
    )
    labeled = labeled.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    label_sample = materialize(
        labeled.orderBy(F.xxhash64("id"), "id").limit(sample_rows), "labels"
    )
    texts = docs.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    sample = materialize(join_lookup(texts, label_sample, ["id"], ["text"]), "examples")

    base = Grammar(lexicon)
    grammar = Grammar(
        dict.fromkeys(_find_candidate_insults(sample, base), INSULT) | base.lexicon
    )
    readings = apply_row_udf(
        lambda text: sorted(
            (*reading, n) for reading, n in grammar.readings(text).items()
        ),
        "array<struct<word: string, factors: array<string>, times: long>>",
        F.col("text"),
    )
    examples = sample.select(readings.alias("readings"), "toxic").groupBy(
        "readings", "toxic"
    )
    words, factors, background = _estimate_weights(
        sorted(examples.count().collect()), base.offending
    )
    # Drop candidates that merely co-occur with real insults: they fall below the background prior.
    words = {
        w: weight
        for w, weight in words.items()
        if w in lexicon or weight > _PRIOR_BACKGROUND
    }
    fitted_grammar = Grammar(dict.fromkeys(words, INSULT) | base.lexicon)
    return ToxicityModel(fitted_grammar, words, factors, background)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the highest-weighted ``reading``.

    Text with no matched clause, including null or empty text, gets the model's small background
    score and a null reading. Ties go to the reading that sorts last by name. Each row is scored
    independently using only its full text, so no shuffle is needed.
    """
    result = apply_row_udf(
        model.judge, "score double, reading string", sanitize_text(text_column)
    )
    return with_struct_fields(docs, result)


def _find_candidate_insults(sample: DataFrame, grammar: Grammar) -> list[str]:
    """Find words and stems that predict toxicity in texts the grammar does not match.

    Some words correlate by chance, so to correct for multiple comparisons a word's likelihood
    ratio must exceed the vocabulary size. Stemming pools the evidence from inflections that may be
    too rare to reach that threshold individually.
    """

    def extract_terms(text: str) -> list[str]:
        if grammar.readings(text):
            return []
        words = set(tokenize(text))
        return ["", *words.union(*map(stems, words))]

    terms = apply_row_udf(extract_terms, "array<string>", F.col("text"))
    by_word = sample.select(F.explode(terms).alias("word"), "toxic").groupBy("word")
    counts = by_word.agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    counts = materialize(counts, "words")
    n_toxic = F.col("toxic")
    n_texts = F.col("texts")
    total = counts.filter(F.col("word") == "").first()
    if total is None or total.toxic in (0, total.texts):
        return []
    base_rate = total.toxic / total.texts
    n_clean = n_texts - n_toxic
    llr = n_toxic * (F.log(n_toxic / n_texts) - log(base_rate))
    llr += F.when(
        n_clean > 0, n_clean * (F.log(n_clean / n_texts) - log(1 - base_rate))
    ).otherwise(0)
    candidates = counts.filter(
        (n_toxic / n_texts > max(base_rate, 0.5)) & (llr > log(counts.count()))
    )
    return [row.word for row in candidates.select("word").collect()]


def _estimate_weights(
    examples: Sequence[Row], lexicon_words: frozenset[str]
) -> tuple[dict[str, float], dict[str, float], float]:
    """Estimate word weights, context factors and background hazard by expectation-maximization.

    The E-step splits responsibility for each toxic text among its readings in proportion to their
    weights. The M-step sets each weight to its responsibility per unit of exposure, smoothed
    toward its prior. Words outside the lexicon have a zero prior, so they retain weight only by
    explaining texts that other words do not.
    """
    is_toxic = np.array([example.toxic for example in examples], bool)
    counts = np.array([example["count"] for example in examples], float)
    readings = [reading for example in examples for reading in example.readings]
    row_ids = np.repeat(
        np.arange(len(examples)), [len(example.readings) for example in examples]
    )
    occurrences = np.array([reading.times for reading in readings], float)
    vocab, word_ids = np.unique(
        np.array([r.word for r in readings], object), return_inverse=True
    )
    masks = {
        f: np.array([f in r.factors for r in readings], bool) for f in PRIOR_FACTORS
    }
    prior = np.array([_PRIOR_WORD * (word in lexicon_words) for word in vocab])

    def multipliers() -> np.ndarray:
        return occurrences * prod(
            np.where(masks[name], factors[name], 1) for name in factors
        )

    weights = np.full(len(vocab), _PRIOR_WORD)
    factors = dict(PRIOR_FACTORS)
    background = _PRIOR_BACKGROUND
    for _ in range(_EM_STEPS):
        hazards = weights[word_ids] * multipliers()
        scale = (
            is_toxic
            * counts
            / -np.expm1(-background - np.bincount(row_ids, hazards, len(counts)))
        )
        responsibility = hazards * scale[row_ids]
        background = (background * scale.sum() + _PRIOR_BACKGROUND) / (counts.sum() + 1)
        exposure = (
            np.bincount(word_ids, counts[row_ids] * multipliers()) + _WORD_EVIDENCE
        )
        weights = (
            np.bincount(word_ids, responsibility) + _WORD_EVIDENCE * prior
        ) / exposure
        for name, mask in masks.items():
            exposure = (counts[row_ids] * weights[word_ids] * multipliers())[
                mask
            ].sum() / factors[name]
            smoothed_count = (
                responsibility[mask].sum() + _FACTOR_EVIDENCE * PRIOR_FACTORS[name]
            )
            factors[name] = float(smoothed_count / (exposure + _FACTOR_EVIDENCE))
    return dict(zip(vocab, weights.tolist())), factors, float(background)
