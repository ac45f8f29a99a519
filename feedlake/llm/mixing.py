"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Based on Hainmueller, "Entropy Balancing for Causal Effects" (2012). Each document gets a sampling
rate between 0 and ``max_copies``. The rates maximise entropy under two sets of token constraints:
every source meets its target, and every document length bucket keeps its share of the tokens, so
that reweighting sources does not bias the mix towards short or long texts. The length constraints
are relaxed when they conflict with the targets. The solution is an exponential tilting of the odds:

    rate / (max_copies - rate) = exp(source tilt + length bucket tilt)

The tilts are found by minimising a convex dual with Newton's method. Sources stay in a DataFrame
regardless of their number; only a few sums per length bucket are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.errors import ConfigurationError
from feedlake.functions.binding import let, with_column_no_pushdown
from feedlake.llm.columns import double_array_literal, unique_column_name, sanitize_text
from feedlake.llm.rounding import copy_count, build_rounding_rules
from feedlake.skew import join_lookup
from feedlake.sources.scratch import materialize

# Word counts at which a new length bucket starts.
LENGTH_BOUNDS = (64, 256, 1_024, 4_096, 16_384)

_LENGTH_BUCKETS = range(len(LENGTH_BOUNDS) + 1)
# Fraction by which a length bucket may deviate from its token target, per unit of tilt.
_LENGTH_SLACK = 0.01
_NEWTON_STEPS = 40
_TOLERANCE = 1e-4
_RATE_STEPS = 2**22


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = docs.select(
        F.col(source_column).cast("string").alias("source")
    ).distinct()
    ranges = sources.repartitionByRange(order).withColumn(
        "range", F.spark_partition_id()
    )
    ranges = materialize(ranges, "sources")
    sizes = dict(ranges.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    local_index = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    index = (double_array_literal(offsets)[F.col("range")] + local_index) % len(weights)
    return ranges.select(
        "source", double_array_literal(weights)[index.cast("int")].alias("weight")
    )


def with_sampling_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and integer ``copies`` to every row.

    ``budget`` times the total word count is allocated in proportion to the ``weight`` of each
    ``source`` in ``weights``. Targets are capped at ``max_copies`` times the source size, and the
    excess is redistributed. A source's sampled word count differs from its target by at most half
    its largest document. Duplicate rows count as one document, as they get the same copy count.
    Results are deterministic regardless of input partitioning.

    A null source is treated like any other. A source without a positive weight is not sampled, and
    one listed twice uses the larger weight. A null text has size 0. Ids only affect the random draw
    and may be null. Empty input returns no rows. Texts are not shuffled unless there are too many
    sources to broadcast one row for each.
    """
    if budget < 0 or max_copies < 1:
        raise ConfigurationError(
            "the budget may not be negative, and max_copies must be positive"
        )
    text = sanitize_text(text_column)
    key, stats, plan = (
        unique_column_name(docs, name) for name in ("key", "own", "plan")
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text), 12) + 0.5
    doc_stats = F.struct(word_count(text).alias("size"), (draw / 2**52).alias("draw"))
    keyed_docs = with_column_no_pushdown(docs, stats, doc_stats).withColumn(
        key, _source_join_key(F.col(source_column))
    )
    doc_sizes = materialize(
        keyed_docs.select(F.col(key).alias("key"), f"{stats}.*"), "sizes"
    )

    sources = _with_targets(_source_totals(doc_sizes, weights), budget, max_copies)
    length_tilts = _solve_length_tilts(sources, max_copies)
    tilts = _with_source_tilts(sources, length_tilts, max_copies)
    tilts = materialize(
        tilts.select("key", "rows", "source_size", "target", "tilt"), "tilts"
    )

    def compute_rate(tilt: Column, size: Column) -> Column:
        # Quantize the rate: a near-integer value would put an entire source in one rounding bin.
        fraction = _logistic(
            tilt + double_array_literal(length_tilts)[_length_bucket(size)]
        )
        return F.rint(max_copies * fraction * _RATE_STEPS) / _RATE_STEPS

    joined = join_lookup(doc_sizes, tilts, ["key"], ["draw"])
    rules = build_rounding_rules(
        joined.withColumn("rate", compute_rate(F.col("tilt"), F.col("size")))
    )
    plans = tilts.join(rules, "key", "left")
    plans = plans.select("key", F.struct("source_size", "target", "tilt", "rule")).toDF(
        key, plan
    )

    size = F.col(stats)["size"]
    source_plan = F.col(plan)
    rate = compute_rate(source_plan["tilt"], size)
    new_columns = {
        "size": size,
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "rate": rate,
        "copies": copy_count(rate, F.col(stats)["draw"], source_plan["rule"]),
    }
    planned_docs = join_lookup(keyed_docs, materialize(plans, "mix"), [key], [stats])
    return planned_docs.withColumns(new_columns).drop(key, stats, plan)


def explode_copies(planned_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    sampled = planned_docs.filter(F.col("copies") > 0)
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _source_totals(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each source's ``rows``, ``source_size``, per-bucket ``tokens`` and ``weight``."""
    size = F.col("size")
    tokens = [
        F.sum(F.when(_length_bucket(size) == k, size).otherwise(0))
        for k in _LENGTH_BUCKETS
    ]
    totals = doc_sizes.groupBy("key").agg(
        F.count("*").alias("rows"),
        F.sum(size).alias("source_size"),
        F.array(*tokens).alias("tokens"),
    )
    max_weights = weights.groupBy(_source_join_key(F.col("source")).alias("key")).agg(
        F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    )
    sources = totals.join(max_weights, "key", "left")
    return materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "totals"
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: split the remaining budget among uncapped sources."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        total, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = (budget * total - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped


def _solve_length_tilts(sources: DataFrame, max_copies: int) -> np.ndarray:
    """Solve for the length tilts with Newton's method on the dual, solving source tilts per row.

    Each iteration runs one aggregation. Eliminating the source tilts leaves the Schur complement of
    the Hessian, which has one row per length bucket.
    """
    bucket_sums = (F.sum(F.col("tokens")[k]) for k in _LENGTH_BUCKETS)
    target, *bucket_tokens = sources.agg(F.sum("target"), *bucket_sums).first()
    tilts = np.zeros(len(_LENGTH_BUCKETS))
    if not target:
        return tilts
    bucket_targets = target * np.array(bucket_tokens) / sum(bucket_tokens)
    slack = _LENGTH_SLACK * (bucket_targets + 1)
    for _ in range(_NEWTON_STEPS):
        bucket_stats = with_column_no_pushdown(
            _with_source_tilts(sources, tilts, max_copies),
            "cells",
            _length_bucket_stats(F.col("tilt"), tilts, max_copies),
        )
        source_slope = F.greatest(_array_sum(F.col("cells.slope")), F.lit(1e-300))
        by_bucket = bucket_stats.select(
            F.transform("cells.slope", lambda slope: slope / source_slope).alias(
                "shares"
            ),
            F.posexplode("cells").alias("class", "cell"),
        ).groupBy("class")
        coupling_sums = (
            F.sum(F.col("cell.slope") * F.col("shares")[k]) for k in _LENGTH_BUCKETS
        )
        sums = by_bucket.agg(
            F.sum("cell.taken"), F.sum("cell.slope"), *coupling_sums
        ).collect()
        _, expected_tokens, slopes, *couplings = np.array(sorted(sums)).T
        gradient = expected_tokens - bucket_targets + slack * tilts
        step = np.linalg.solve(np.diag(slopes + slack) - np.array(couplings), gradient)
        # Round so that results are reproducible regardless of the summation order across tasks.
        tilts = np.round(tilts - step / max(1.0, np.abs(step).max()), 6)
        if np.abs(step).max() < _TOLERANCE:
            break
    return tilts


def _with_source_tilts(
    sources: DataFrame, length_tilts: np.ndarray, max_copies: int
) -> DataFrame:
    """Add the ``tilt`` that meets each source's target: -inf for a zero target, inf at the cap."""
    target = F.col("target")
    cap = F.col("source_size") * max_copies

    def update_tilt(tilt: Column, _: Column) -> Column:
        def newton_step(stats: Column) -> Column:
            slope = F.greatest(_array_sum(stats["slope"]), F.lit(1e-300))
            return F.greatest(
                F.lit(-1),
                F.least(F.lit(1), (_array_sum(stats["taken"]) - target) / slope),
            )

        return tilt - let(
            _length_bucket_stats(tilt, length_tilts, max_copies), newton_step
        )

    steps = F.sequence(F.lit(1), F.lit(_NEWTON_STEPS))
    tilt = (
        F.when(target <= 0, float("-inf"))
        .when(target >= cap, float("inf"))
        .otherwise(F.aggregate(steps, F.log(target / (cap - target)), update_tilt))
    )
    return with_column_no_pushdown(sources, "tilt", tilt)


def _length_bucket_stats(
    tilt: Column, length_tilts: np.ndarray, max_copies: int
) -> Column:
    """Compute a source's expected tokens (``taken``) and tilt derivative (``slope``) per bucket."""

    def compute_stats(tokens: Column, length_tilt: Column) -> Column:
        fraction = _logistic(tilt + length_tilt)
        expected = max_copies * tokens * fraction
        return F.struct(
            expected.alias("taken"), (expected * (1 - fraction)).alias("slope")
        )

    return F.zip_with("tokens", double_array_literal(length_tilts), compute_stats)


def _source_join_key(source: Column) -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _length_bucket(size: Column) -> Column:
    return sum((size >= bound).cast("int") for bound in LENGTH_BOUNDS)


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
