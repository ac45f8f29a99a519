"""Graph algorithms as iterative joins. Every step is saved in the shared checkpoint directory.

Self-joined tables are materialized as Parquet. A checkpoint would preserve Spark's size estimate,
which a self-join squares on every iteration until planning takes longer than execution.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.skew import fits_broadcast, join_lookup
from feedlake.sources.scratch import truncate_lineage, materialize


def follow_chains(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Find nodes reachable from ``start_nodes`` (``node``) along ``edges`` (``node``, ``next``).

    Each node has at most one successor. Returns ``node`` and its shortest distance in ``steps``.
    Pointer jumping doubles the stride each iteration, so a chain of n nodes takes log n iterations.
    """
    jumps = edges.filter(F.col("next").isNotNull())
    visited = truncate_lineage(start_nodes.withColumn("steps", F.lit(0).cast("long")))
    can_broadcast = fits_broadcast(jumps)
    stride = 1
    while True:
        successors = visited.join(jumps, "node").groupBy(F.col("next").alias("node"))
        new_nodes = successors.agg((F.min("steps") + stride).alias("steps"))
        new_nodes = truncate_lineage(new_nodes.join(visited, "node", "left_anti"))
        if new_nodes.isEmpty():
            return visited
        visited = visited.unionByName(new_nodes)
        next_jumps = jumps.toDF("next", "beyond")
        doubled = join_lookup(
            jumps, next_jumps, ["next"], ["node"], small=can_broadcast
        )
        jumps = materialize(
            doubled.select("node", F.col("beyond").alias("next")), "jumps"
        )
        stride *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected two-column ``edges`` to its component's minimum node.

    That minimum node, the ``root``, has no row of its own. Alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never add
    edges and flatten even a long path in a logarithmic number of iterations.
    """
    node_columns = edges.columns
    # Orient every edge from the larger node to the smaller one.
    pairs = edges.select(
        F.greatest(*node_columns).alias("node"), F.least(*node_columns).alias("root")
    )
    pairs = truncate_lineage(pairs.filter(F.col("node") != F.col("root")).distinct())
    # One broadcast check is enough: no later lookup has more rows than the initial edge count.
    lookup_join = partial(join_lookup, small=fits_broadcast(pairs))
    while not _is_star_forest(pairs):
        # Large star: replace each edge's smaller node with the minimum node that it points to.
        min_neighbours = _min_neighbours(pairs).toDF("root", "least")
        large_star = lookup_join(pairs, min_neighbours, ["root"], ["node"], "left")
        pairs = large_star.select("node", F.coalesce("least", "root").alias("root"))

        # Small star: connect each node and its smaller neighbours to the minimum among them.
        small_star = lookup_join(pairs, _min_neighbours(pairs), ["node"], ["root"])
        source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("root")
        )
        pairs = materialize(
            small_star.select(source_node, "least").toDF("node", "root").distinct(),
            "edges",
        )
    return pairs


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over a fixed number of iterations.

    ``edges`` has ``node``, ``target`` and ``weight``. Scores start out uniform. Each node
    distributes its score in proportion to its outgoing edge weights, or evenly to all nodes if it
    has no outgoing edges, so the scores always sum to 1.
    """
    nodes = truncate_lineage(nodes.select("node"))
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))
    join_on_node = partial(
        join_lookup, on=["node"], spread_by=["target"], small=fits_broadcast(nodes)
    )
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    transitions = join_on_node(edges, out_weights).select(
        "node", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    transitions = truncate_lineage(
        transitions.union(nodes.select("node", "node", F.lit(0.0)))
    )

    scores = nodes.withColumn("score", F.lit(1 / node_count))
    for _ in range(iterations):
        contributions = join_on_node(transitions, scores).groupBy(
            F.col("target").alias("node")
        )
        inflows = truncate_lineage(
            contributions.agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        )
        # Distribute the remaining mass (teleportation and dangling nodes) evenly across all nodes.
        base_score = (1 - inflows.agg(F.sum("inflow")).scalar()) / node_count
        scores = inflows.select("node", (F.col("inflow") + base_score).alias("score"))
    return scores


def _min_neighbours(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether each node points to exactly one root and no root has an outgoing edge."""
    edge_ends = pairs.select(
        F.stack(F.lit(2), "node", F.lit(1), "root", F.lit(0)).alias("end", "out")
    )
    degrees = edge_ends.groupBy("end").agg(
        F.sum("out").alias("out"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("out") > 0) & (F.col("edges") > 1)).isEmpty()
