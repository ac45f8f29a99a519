"""Round document sampling rates to integer copy counts while keeping each source on target.

Independent Bernoulli sampling would miss a small source's target by a wide margin. Instead, each
source's documents are ranked by a random priority that favors large fractional rates
(Rosén, "On Sampling with Probability Proportional to Size", 1997) and rounded up in that order
until the word budget is used up. Priorities are binned: the cumulative sum runs over bin totals
only, and just the two bins at the cutoff are processed row by row. A source of n documents
therefore never sends more than about 2 sqrt(n) of them to one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.skew import join_lookup
from feedlake.sources.scratch import materialize

_MIN_BIN_ROWS = 256


def build_rounding_rules(doc_rates: DataFrame) -> DataFrame:
    """Build the ``rule`` that ``copy_count`` applies for each source ``key``.

    Sources whose rates can all be rounded up get no rule. ``doc_rates`` has one row per document,
    with its ``size``, ``rate`` and uniform random ``draw`` from (0, 1), plus its source's ``key``,
    row count (``rows``) and ``target``.
    """
    row_count = F.col("rows")
    rate = F.col("rate")
    size = F.col("size")
    bin_count = F.ceil(F.least(F.sqrt(row_count), row_count / _MIN_BIN_ROWS))
    binned = doc_rates.withColumn(
        "turn", _round_up_priority(rate, F.col("draw"))
    ).select(
        "key",
        "target",
        "turn",
        F.floor(F.col("turn") * bin_count).alias("bin"),
        (size * F.floor(rate)).alias("sure"),
        F.when(F.col("turn") < 1, size).otherwise(0).alias("words"),
    )
    bin_totals = binned.groupBy("key", "target", "bin").agg(
        F.sum("sure").alias("sure"), F.sum("words").alias("words")
    )
    window = Window.partitionBy("key")
    running_total = F.sum("sure").over(window) + F.sum("words").over(
        window.orderBy("bin")
    )
    bin_budgets = bin_totals.withColumn(
        "room", F.col("target") - running_total + F.col("words")
    )
    cutoffs = bin_budgets.filter(F.col("words") > F.col("room")).groupBy("key")
    cutoffs = cutoffs.agg(F.min("bin").alias("edge"), F.max("room").alias("room"))

    cutoff_docs = join_lookup(
        binned, materialize(cutoffs, "edges"), ["key"], ["turn"]
    ).filter(
        F.col("bin").between(F.col("edge"), F.col("edge") + 1) & (F.col("words") > 0)
    )
    candidates = cutoff_docs.groupBy("key", "room", "turn").agg(
        F.sum("words").alias("words")
    )
    queue = F.sort_array(F.collect_list(F.struct("turn", "words"))).alias("queue")
    queues = candidates.groupBy("key", "room").agg(queue)
    return queues.select(
        "key", _allocate_round_ups(F.col("queue"), F.col("room")).alias("rule")
    )


def copy_count(rate: Column, draw: Column, rule: Column) -> Column:
    """Round the rate up if the source's rule selects the document's priority, otherwise down."""
    priority = _round_up_priority(rate, draw)
    is_selected = (priority < rule["cut"]) | F.array_contains(rule["fillers"], priority)
    return (F.floor(rate) + F.coalesce(is_selected, priority < 1).cast("int")).cast(
        "int"
    )


def _round_up_priority(rate: Column, draw: Column) -> Column:
    """Return a priority from 0 to 1, where lower values are rounded up first.

    The probability that it is below 0.5 equals the fractional part of the rate.
    """
    fraction = rate - F.floor(rate)
    numerator = draw * (1 - fraction)
    return numerator / (numerator + fraction * (1 - draw))


def _allocate_round_ups(queue: Column, budget: Column) -> Column:
    """Greedily allocate the word budget in priority order, returning ``cut`` and ``fillers``.

    ``cut`` is the priority of the first candidate that exceeds the remaining budget. ``fillers``
    are the priorities rounded up despite the cutoff: later candidates that still fit, plus the
    smallest rejected one if overshooting with it lands closer to the target.
    """

    def allocate(state: Column, item: Column) -> Column:
        budget, cut, fillers, least = (
            state[name] for name in ("room", "cut", "fillers", "least")
        )
        new_fillers = F.when(cut.isNull(), fillers).otherwise(
            F.array_append(fillers, item["turn"])
        )
        rejected = F.array(item["words"].cast("double"), item["turn"])
        return F.when(
            item["words"] <= budget,
            pack(budget - item["words"], cut, new_fillers, least),
        ).otherwise(
            pack(
                budget, F.coalesce(cut, item["turn"]), fillers, F.least(least, rejected)
            )
        )

    def pack(budget: Column, cut: Column, fillers: Column, least: Column) -> Column:
        return F.struct(
            budget.alias("room"),
            cut.alias("cut"),
            fillers.alias("fillers"),
            least.alias("least"),
        )

    def finalize_rule(state: Column) -> Column:
        words = state["least"][0]
        priority = state["least"][1]
        fillers = F.when(
            words < 2 * state["room"], F.array_append(state["fillers"], priority)
        )
        return F.struct(
            state["cut"].alias("cut"),
            fillers.otherwise(state["fillers"]).alias("fillers"),
        )

    null = F.lit(None)
    initial_state = pack(
        budget,
        null.cast("double"),
        F.array().cast("array<double>"),
        null.cast("array<double>"),
    )
    return F.aggregate(queue, initial_state, allocate, finalize_rule)
