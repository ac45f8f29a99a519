"""Detect personal data (PII) with weak supervision, using only DataFrame operations.

Based on Ratner et al., "Data Programming" (2016). Regexes extract candidate spans, and pattern,
gazetteer and context labelers vote on them. Expectation-maximisation estimates each labeler's
reliability from its agreement with the others across the corpus, without ground truth. The
resulting soft labels train a span classifier on shapes and neighbouring words, which also covers
spans where all labelers abstain.
"""

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.binding import let, with_column_no_pushdown
from feedlake.llm.columns import double_array_literal, prefix_scan, sanitize_text
from feedlake.llm.personal_data_labelers import (
    DETECTORS,
    LABELERS,
    SpanDetector,
    apply_labelers,
)

_CONTEXT_CHARS = 48
_FEATURE_BUCKETS = 2_048
_FEATURES_PER_SPAN = 3
# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# Labelers are designed to be better than random, but none is assumed to be perfect.
_RELIABILITY_RANGE = (0.6, 0.99)
_EM_STEPS = 100


@dataclass(frozen=True)
class SpanModel:
    """Span classifier with a reliability per labeler and a log-odds weight per hashed feature."""

    reliabilities: dict[str, float]
    feature_weights: tuple[float, ...]

    def probability(self, span: Column) -> Column:
        """Return the probability that a span is personal data, given its votes and features."""
        log_odds = [
            log(accuracy / (1 - accuracy)) for accuracy in self.reliabilities.values()
        ]
        vote_score = sum(
            span["votes"][labeler] * weight for labeler, weight in enumerate(log_odds)
        )
        weights = double_array_literal(self.feature_weights)
        feature_score = F.aggregate(
            span["features"], F.lit(0.0), lambda acc, f: acc + weights[f]
        )
        return 1 / (1 + F.exp(-vote_score - feature_score / _FEATURES_PER_SPAN))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and counts."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        posterior = _soft_labels(votes, reliabilities)[:, None]
        correct_votes = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        num_votes = counts @ (votes != 0)
        estimate = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            num_votes + _PRIOR_VOTES
        )
        reliabilities = np.clip(estimate, *_RELIABILITY_RANGE)
    return reliabilities


def fit_span_model(docs: DataFrame, text_column: str = "text") -> SpanModel:
    """Fit the model on all candidate spans, falling back to the priors if there are none.

    Both training steps use a single aggregation that counts spans by votes and feature bucket. Its
    result has at most 3 ** 5 * 2,048 rows, regardless of corpus size.
    """
    spans = docs.select(F.inline(_find_candidate_spans(sanitize_text(text_column))))
    grouped = spans.select("votes", F.explode("features").alias("slot")).groupBy(
        "slot", "votes"
    )
    rows = sorted(
        (bucket, count, *pattern)
        for bucket, pattern, count in grouped.count().collect()
    )
    table = np.array(rows, np.int64).reshape(-1, 2 + len(LABELERS))
    buckets = table[:, 0]
    counts = table[:, 1]
    votes = table[:, 2:]

    reliabilities = estimate_reliabilities(votes, counts / _FEATURES_PER_SPAN)
    posterior = _soft_labels(votes, reliabilities)
    # Exclude spans where all labelers abstain, since they provide no evidence.
    counts = counts * votes.any(axis=1)
    positives = (
        np.bincount(buckets, counts * posterior, _FEATURE_BUCKETS) + _PRIOR_VOTES / 2
    )
    negatives = (
        np.bincount(buckets, counts * (1 - posterior), _FEATURE_BUCKETS)
        + _PRIOR_VOTES / 2
    )
    weights = np.round(np.log(positives / negatives), 4)
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist())), tuple(weights.tolist())
    )


def with_personal_data(
    docs: DataFrame,
    model: SpanModel,
    threshold: float = 0.75,
    text_column: str = "text",
) -> DataFrame:
    """Add ``personal_data``: the spans found in the row's full text, sorted by start and detector.

    Each span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a
    ``probability``. Well-formed email and IP addresses, card numbers and international phone
    numbers are marked ``certain`` and always reported. Values with an invalid checksum are never
    reported. Other spans must meet ``threshold`` and are dropped if they overlap a ``certain`` or
    earlier span. A null or empty text has no spans. Rows are scanned independently, so no shuffle
    is needed.
    """

    def score_span(span: Column) -> Column:
        fields = (
            span[name].alias(name)
            for name in ("start", "finder", "end", "kind", "certain")
        )
        return F.struct(*fields, model.probability(span).alias("probability"))

    def is_reported(span: Column) -> Column:
        return F.coalesce(span["certain"], span["probability"] >= threshold)

    def format_span(span: Column) -> Column:
        return span.dropFields("finder").withField(
            "certain", span["certain"].isNotNull()
        )

    reported = F.filter(
        F.transform(_find_candidate_spans(sanitize_text(text_column)), score_span),
        is_reported,
    )
    spans = let(
        F.transform(F.sort_array(reported), format_span), _drop_overlapping_spans
    )
    return with_column_no_pushdown(docs, "personal_data", spans)


def _soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-votes @ np.log(reliabilities / (1 - reliabilities))))


def _find_candidate_spans(text: Column) -> Column:
    """Return candidate spans from all detectors, evaluating each distinct hint regex only once."""
    hints = sorted({detector.hint for detector in DETECTORS if detector.hint})

    def search(text: Column, hint_matches: Column) -> Column:
        def prefilter(detector: SpanDetector) -> Column:
            if detector.hint is None:
                return text
            return F.when(hint_matches[hints.index(detector.hint)], text).otherwise("")

        return F.concat(
            *(
                _find_spans(i, detector, prefilter(detector))
                for i, detector in enumerate(DETECTORS)
            )
        )

    return let(
        text, lambda t: let(F.array(*map(t.rlike, hints)), lambda hits: search(t, hits))
    )


def _find_spans(detector_id: int, detector: SpanDetector, text: Column) -> Column:
    """Return one detector's spans. Offsets are cumulative sums of match and gap lengths."""

    def to_span(value: Column, end: Column, before: Column, after: Column) -> Column:
        is_valid = detector.check(value) if detector.check else F.lit(True)
        # True always reports the span, false rejects it, and null defers to the model.
        certain = is_valid if detector.certain else F.when(~is_valid, False)
        return F.struct(
            (end - F.length(value)).alias("start"),
            F.lit(detector_id).alias("finder"),
            end.alias("end"),
            F.lit(detector.kind).alias("kind"),
            certain.alias("certain"),
            apply_labelers(detector, value, before, after).alias("votes"),
            _hash_span_features(detector_id, value, before, after).alias("features"),
        )

    def locate(matches: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            width = F.lit(_CONTEXT_CHARS)
            return F.transform(
                matches,
                lambda v, i: to_span(
                    v, ends[i], F.right(gaps[i], width), F.left(gaps[i + 1], width)
                ),
            )

        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(prefix_scan(lengths, lambda acc, x: acc + x), build_spans)

    def locate_if_nonempty(matches: Column) -> Column:
        spans = let(F.split(text, detector.pattern), lambda gaps: locate(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_if_nonempty
    )


def _hash_span_features(
    detector_id: int, value: Column, before: Column, after: Column
) -> Column:
    """Hash a span's shape and its two neighbouring words into its detector's bucket range."""
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")
    prev_word = F.regexp_extract(F.lower(before), r"(?<!\p{L})(\p{L}++)\P{L}*+$", 1)
    next_word = F.regexp_extract(F.lower(after), r"\p{L}+", 0)
    width = _FEATURE_BUCKETS // len(DETECTORS)
    hashes = (
        F.hash(F.lit(i), feature)
        for i, feature in enumerate((shape, prev_word, next_word))
    )
    return F.array(
        *(detector_id * width + F.pmod(hashed, F.lit(width)) for hashed in hashes)
    )


def _drop_overlapping_spans(spans: Column) -> Column:
    """Drop the uncertain spans that overlap an earlier span or a later certain one."""
    certain_starts = F.transform(
        spans, lambda span: F.when(span["certain"], span["start"])
    )

    def prune(max_ends: Column, next_starts: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            overlaps = (F.get(max_ends, i - 1) > span["start"]) | (
                next_starts[i] < span["end"]
            )
            return span["certain"] | ~F.coalesce(overlaps, F.lit(False))

        return F.filter(spans, should_keep)

    next_starts = F.reverse(prefix_scan(F.reverse(certain_starts), F.least))
    return let(
        prefix_scan(spans["end"], F.greatest),
        lambda e: let(next_starts, lambda s: prune(e, s)),
    )
