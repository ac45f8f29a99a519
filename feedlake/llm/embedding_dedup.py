"""Near-duplicate vector detection using multi-probe cross-polytope LSH.

Follows Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each vector is
rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the
nearest signed axis. Several hashes combine into its home bucket key in each table, and the next
closest buckets are also probed. Candidate pairs are verified by exact cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.errors import ConfigurationError
from feedlake.llm.columns import digest
from feedlake.llm.tiles import Tile, compare_within_tiles, label_components
from feedlake.llm.workers import apply_batch_udf
from feedlake.operators.graphs import connected_components
from feedlake.skew import join_lookup
from feedlake.sources.scratch import materialize

_BUCKETS_PER_VECTOR = 32
# Below this width, sign flips and Hadamard transforms give too few rotations to behave randomly.
_MIN_WIDTH = 64
_CALIBRATION_PAIRS = 2_000


@dataclass(frozen=True)
class CrossPolytope:
    """Cross-polytope LSH with ``tables`` hash tables and ``hashes`` hash functions per table.

    Vectors are zero-padded to ``width``, which must be a power of two.
    """

    width: int
    hashes: int
    tables: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, dimensions: int, threshold: float, recall: float
    ) -> "CrossPolytope":
        """Choose enough hashes to keep false positives rare and enough tables to reach ``recall``.

        Collision probability depends only on the angle between two vectors, so the per-table
        probability is estimated from random pairs whose similarity equals the threshold.
        """
        width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        num_hashes = max(
            2, ceil(log(_BUCKETS_PER_VECTOR * max(num_vectors, 1), 2 * width))
        )
        single_table = cls(width, num_hashes, tables=1)
        left, orthogonal = np.random.default_rng(0).normal(
            size=(2, _CALIBRATION_PAIRS, width)
        )
        left = _l2_normalize(left)
        orthogonal = _l2_normalize(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + sqrt(1 - threshold**2) * orthogonal
        left_keys = single_table.buckets(left)[:, 0]
        right_keys = single_table.buckets(right)[:, 0]
        collision_prob = np.clip(
            (
                _probes_home_bucket(left_keys, right_keys)
                | _probes_home_bucket(right_keys, left_keys)
            ).mean(),
            0.001,
            0.9,
        )
        return replace(
            single_table, tables=ceil(log(1 - recall) / log(1 - collision_prob))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys with shape (vectors, tables, probes). Probe 0 is the home bucket.

        Keys depend on the number of dimensions, so vectors of different lengths never collide.
        """
        num_vectors, dimensions = vectors.shape
        rng = np.random.PCG64([self.seed, dimensions])
        padded = np.zeros((self.width, self.hashes, num_vectors), np.float32)
        padded[:dimensions] = vectors.T[:, None]
        keys = []
        for _ in range(self.tables):
            rotated = padded
            for sign_flips in rng.random_raw((3, self.width, self.hashes, 1)) & 1:
                rotated = hadamard_transform(
                    rotated * (1 - 2 * sign_flips.astype(np.float32))
                )
            keys.append(self._probe(rotated, rng.random_raw((self.hashes, 1)) | 1))
        return np.stack(keys, axis=1).view(np.int64)

    def _probe(self, rotated: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the home key, then probe keys that use one hash's second or third nearest axis."""
        magnitudes = np.abs(rotated)
        hash_terms, top_magnitudes = [], []
        for _ in range(3):
            axis = magnitudes.argmax(axis=0)[None]
            coordinate = np.take_along_axis(rotated, axis, 0)[0]
            hash_terms.append(
                (1 + 2 * axis[0] + (coordinate < 0)).astype(np.uint64) * multipliers
            )
            top_magnitudes.append(np.abs(coordinate))
            np.put_along_axis(magnitudes, axis, -1, 0)
        home_keys = hash_terms[0].sum(axis=0)
        probe_keys = np.concatenate(
            [home_keys - hash_terms[0] + term for term in hash_terms[1:]]
        )
        probe_costs = np.concatenate(
            [top_magnitudes[0] - coordinate for coordinate in top_magnitudes[1:]]
        )
        best_probes = probe_costs.argsort(axis=0, kind="stable")[: self.probes - 1]
        return np.ascontiguousarray(
            np.vstack([home_keys, np.take_along_axis(probe_keys, best_probes, 0)]).T
        )


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Compute the unscaled Walsh-Hadamard transform along the first axis in O(n log n) time."""
    result = np.array(values, order="C")
    for level in range(len(values).bit_length() - 1):
        halves = result.reshape(2**level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's integer ID with ``n_links``, ``component_id`` and ``kept``.

    Two rows share an edge if their double-precision cosine similarity is at least ``threshold``,
    and ``n_links`` is a row's degree. Pairs exactly at the threshold are found with probability
    ``recall`` regardless of input size. Recall is higher for closer pairs, and exact duplicates are
    always found. Each connected component is labelled with its minimum ID, and only that row is
    marked ``kept``.

    Vectors that are null, empty or zero, or contain null or non-finite values, have no edges.
    Vectors of different lengths never match. A row with a null ID has no edges and a null component,
    and is kept. Repeated rows count as exact duplicates, and different vectors with the same ID may
    merge their components. Empty input gives an empty result, and other columns are ignored.

    Identical vectors are deduplicated before comparison. Counting edges among m distinct near
    duplicates takes O(m^2) dot products, distributed across tiles. Each tile emits only a count and
    one edge per member.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ConfigurationError(
            "the threshold must lie in (0, 1] and the recall in (0, 1)"
        )
    typed_df = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    is_valid = (
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x) < float("inf"))
        & F.exists("vector", lambda x: x != 0)
    )
    keyed_df = typed_df.withColumn("key", F.when(is_valid, digest(F.col("vector"))))
    index_df = _build_lsh_index(
        keyed_df.filter(F.col("key").isNotNull()), threshold, recall
    )

    edges_df = compare_within_tiles(
        _bucket_members(index_df),
        index_df.drop("buckets"),
        lambda tile: _find_tile_edges(tile, threshold),
        "key struct<high: long, low: long>, links long, id long, other long",
    )
    edges_df = materialize(edges_df, "links")
    roots_df = connected_components(edges_df.select("id", "other")).toDF("id", "root")
    degrees_df = edges_df.groupBy("key").agg(F.sum("links").alias("links"))
    components_df = index_df.join(degrees_df, "key", "left").join(
        roots_df, "id", "left"
    )
    components_df = components_df.select(
        "key",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component"),
    )
    components_df = materialize(components_df, "classes")
    component_id = F.coalesce("component", "id")
    return join_lookup(
        keyed_df.drop("vector"), components_df, ["key"], ["id"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _build_lsh_index(df: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return the minimum ID, row count, unit vector and bucket keys for each distinct vector."""
    num_vectors, dimensions = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    lsh = CrossPolytope.sized_for(num_vectors, dimensions or 1, threshold, recall)

    def assign_buckets(vectors: pa.ListArray) -> list[tuple]:
        assignments = [None] * len(vectors)
        lengths = vectors.value_lengths().to_numpy()
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            unit_vectors = _l2_normalize(
                vectors.take(row_indices).flatten().to_numpy().reshape(-1, length)
            )
            for i, unit_vector, buckets in zip(
                row_indices, unit_vectors, lsh.buckets(unit_vectors)
            ):
                assignments[i] = (
                    unit_vector.tobytes(),
                    list(map(bytes, buckets)),
                    buckets.tolist(),
                )
        return assignments

    distinct_df = df.groupBy("key").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    assignments = apply_batch_udf(
        assign_buckets,
        "unit binary, probes array<binary>, buckets array<array<long>>",
        F.col("vector"),
    )
    index_df = distinct_df.withColumn("placed", assignments).select(
        "key", "id", "copies", "placed.*"
    )
    return materialize(index_df, "vectors")


def _bucket_members(index_df: DataFrame) -> DataFrame:
    """Explode the index into one row per vector and probed bucket.

    Outside its home bucket a vector is ``passive``: it is only compared with non-passive members.
    """
    tables_df = index_df.select(
        "key",
        F.octet_length("unit").alias("bytes"),
        F.explode("buckets").alias("table"),
    )
    members_df = tables_df.select(
        "key", "bytes", F.posexplode("table").alias("probe", "group")
    )
    return members_df.select(
        "group", "key", "bytes", (F.col("probe") > 0).alias("passive")
    )


def _find_tile_edges(tile: Tile, threshold: float) -> Iterator[tuple]:
    """Yield each matched member's count of matching rows in this tile and a spanning forest edge."""
    left, right = tile.pairs(
        lambda a, b: a @ b.T >= threshold, tile.matrix("unit", np.float64)
    )
    if not len(left):
        return
    probes = tile.columns["probes"]
    buckets = np.frombuffer(b"".join(map(b"".join, probes)), np.int64)
    buckets = buckets.reshape(tile.size, len(probes[0]), -1)
    is_first_bucket = _first_shared_bucket(buckets, left, right) == tile.group
    left = left[is_first_bucket]
    right = right[is_first_bucket]
    row_counts = np.array(tile.columns["copies"])
    ids = tile.columns["id"]
    degrees = np.zeros(tile.size, np.int64)
    np.add.at(degrees, left, row_counts[right])
    np.add.at(degrees, right, row_counts[left])
    roots = label_components(tile.size, left, right)
    for member in np.flatnonzero(degrees):
        yield tile.columns["key"][member], degrees[member], ids[member], ids[
            roots[member]
        ]


def _first_shared_bucket(
    buckets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the first bucket in which each pair collides, so that it is counted only once."""
    shared_keys = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    for table in buckets.swapaxes(0, 1):
        left_keys = table[left[pending]]
        right_keys = table[right[pending]]
        in_left_home = _probes_home_bucket(right_keys, left_keys)
        in_right_home = _probes_home_bucket(left_keys, right_keys)
        use_left = in_left_home & (
            ~in_right_home | (left_keys[:, 0] < right_keys[:, 0])
        )
        shared_keys[pending] = np.where(use_left, left_keys[:, 0], right_keys[:, 0])
        pending = pending[~(in_left_home | in_right_home)]
        if not len(pending):
            break
    return shared_keys


def _probes_home_bucket(query_keys: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
    return (query_keys == target_keys[:, :1]).any(axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by a power of two first: this is exact and prevents overflow when squaring.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
