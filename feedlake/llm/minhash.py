"""Near-duplicate detection with b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010).

1. Compute one sketch per distinct text: LSH band keys from its minimum hashes, and a packed
   signature of their low bits.
2. Filter texts that share a band by the similarity estimated from their signatures. Those that
   pass form candidate clusters. No text is shuffled up to this point.
3. Verify the edges within each candidate cluster using the full shingle sets.

Steps 2 and 3 first compare every member with a pivot, the group's most central member. Members that
match the pivot are already connected and are not compared with each other, so a large group of near
duplicates takes linear time. The remaining members are compared with the whole group, in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feedlake.errors import ConfigurationError
from feedlake.llm.columns import digest, unique_column_name, sanitize_text
from feedlake.llm.tiles import Tile, compare_within_tiles, label_components
from feedlake.llm.workers import apply_batch_udf, apply_row_udf
from feedlake.operators.graphs import connected_components
from feedlake.skew import join_lookup
from feedlake.sources.scratch import materialize

_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle set holds 64-bit shingle
    hashes; a text with fewer than ``shingle_words`` words forms a single shingle. Two texts match
    if the Jaccard similarity of their sets is at least ``threshold``. The signature filter accepts
    estimates up to ``deviations`` standard errors below it. With the defaults, banding and
    filtering together miss about four in a million pairs that lie exactly at the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    permutations: int = 256
    band_rows: int = 5
    bits: int = 2
    deviations: float = 5.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.permutations % 64 or not 0 < self.threshold <= 1:
            raise ConfigurationError(
                "MinHash takes permutations in 64s and a threshold in (0, 1]"
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return the text's distinct shingle hashes in sorted order."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        hashes = np.sort(
            sum(word_hashes[i : i + count] * self._factors[i] for i in range(width))
        )
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def sketch(self, text: str) -> tuple[int, bytes, list[int]]:
        """Return the text's distinct shingle count, packed signature and LSH band keys."""
        hashes = (self.shingles(text) >> 32).astype(np.uint32)
        if not len(hashes):
            return 0, b"", []
        minima = np.full(self.permutations, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            permuted = (
                hashes[start : start + _SHINGLES_PER_STEP, None] * self._permutations
            )
            np.minimum(minima, permuted.min(axis=0), out=minima)
        # A product's low bits depend only on its factors' low bits, so mix in the high bits.
        minima ^= minima >> 11
        bit_planes = (minima >> np.arange(self.bits, dtype=np.uint32)[:, None]) & 1
        banded = (minima * self._factors)[
            : self.permutations - self.permutations % self.band_rows
        ]
        band_keys = banded.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        return len(hashes), np.packbits(bit_planes).tobytes(), band_keys.tolist()

    def estimate(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures stored as 64-bit words along the last axis.

        A signature has one plane per bit. The estimate corrects for different minima colliding in
        all planes, which happens with probability 1 / 2 ** ``bits``.
        """
        words_per_plane = self.permutations // 64
        mismatches = 0
        for word in range(words_per_plane):
            diff_bits = 0
            for index in range(word, self.bits * words_per_plane, words_per_plane):
                diff_bits = diff_bits | (first[..., index] ^ second[..., index])
            mismatches = mismatches + np.bitwise_count(diff_bits).astype(np.int32)
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    def may_link(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return whether the estimated similarity meets the threshold within the error margin."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return (
            self.estimate(first, second) >= self.threshold - self.deviations * std_error
        )

    def links(self, intersection_size: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether the exact Jaccard similarity for these set sizes meets the threshold."""
        return intersection_size / (size_sum - intersection_size) >= self.threshold

    @cached_property
    def _factors(self) -> np.ndarray:
        return np.random.PCG64(self.seed).random_raw(self.permutations) | 1

    @cached_property
    def _permutations(self) -> np.ndarray:
        return self._factors.astype(np.uint32)


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and only that document is kept.
    Null, empty and blank texts have no shingles and never match. Rows with a null id never match
    either; they get a null component and are kept. Duplicate rows each get the same result.
    Different texts that share an id may merge their clusters. Empty input returns no rows, and
    other columns are ignored.
    """
    keyed_texts = _select_keyed_texts(docs, id_column, text_column)
    clusters = _cluster_distinct_texts(keyed_texts, minhash)
    clustered = join_lookup(keyed_texts.drop("text"), clusters, ["key"], ["id"])
    can_match = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    component = F.when(can_match, F.col("component")).otherwise(F.col("id"))
    return clustered.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns.

    If several rows share a cluster's smallest id, one of them is chosen deterministically.
    """
    clusters = _cluster_distinct_texts(
        _select_keyed_texts(docs, id_column, text_column), minhash
    )
    key = unique_column_name(docs, "key")
    component = unique_column_name(docs, "component")
    duplicates = (
        clusters.filter("has_duplicates")
        .select("key", "component")
        .toDF(key, component)
    )
    keyed = docs.withColumn(
        key, F.when(F.col(id_column).isNotNull(), digest(sanitize_text(text_column)))
    )
    clustered = join_lookup(keyed, duplicates, [key], [id_column], "left")
    input_columns = [docs[f"`{name}`"] for name in docs.columns]
    row = F.struct(*input_columns)
    grouped = clustered.filter(F.col(id_column) == F.col(component)).groupBy(component)
    canonical = grouped.agg(
        F.min_by(row, F.xxhash64(F.to_json(row))).alias(key)
    ).select(f"{key}.*")
    return (
        clustered.filter(F.col(component).isNull())
        .select(*input_columns)
        .union(canonical)
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = sanitize_text(text_column)
    return docs.select(F.col(id_column).cast("long"), digest(text), text).toDF(
        "id", "key", "text"
    )


def _cluster_distinct_texts(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component`` and ``has_duplicates`` per distinct text."""
    sketch = apply_row_udf(
        minhash.sketch,
        "n_shingles long, signature binary, bands array<long>",
        F.col("text"),
    )
    by_text = docs.select("key", "id", sketch.alias("sketch")).groupBy("key")
    texts = by_text.agg(
        F.min("id").alias("id"),
        F.count("id").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    texts = materialize(texts.select("key", "id", "copies", "sketch.*"), "sketches")

    banded = _find_lsh_candidates(texts.filter(F.col("id").isNotNull()))
    candidates = _assign_components(_find_spanning_edges(banded, minhash)).join(
        banded.drop("groups"), "id"
    )
    candidates = materialize(candidates, "suspects")
    shingles = apply_row_udf(
        lambda text: minhash.shingles(text).tobytes(), "binary", F.col("text")
    )
    shingled = (
        join_lookup(docs, candidates, ["key", "id"], ["id"])
        .dropDuplicates(["key"])
        .withColumns({"groups": F.array("component"), "shingles": shingles})
        .drop("component", "text")
    )
    verified = _assign_components(
        _find_spanning_edges(materialize(shingled, "sets"), minhash)
    )

    has_exact_duplicates = (F.col("copies") > 1) & (F.col("n_shingles") > 0)
    clusters = texts.join(verified, "id", "left").select(
        "key",
        "n_shingles",
        F.coalesce("component", "id").alias("component"),
        (F.col("component").isNotNull() | has_exact_duplicates).alias("has_duplicates"),
    )
    return materialize(clusters, "classes")


def _find_lsh_candidates(texts: DataFrame) -> DataFrame:
    """Find texts in shared LSH buckets (``groups``), summing bucket sizes into ``centrality``."""
    bands = texts.select("key", F.explode("bands").alias("band"))
    shared_bands = materialize(
        bands.groupBy("band").count().filter(F.col("count") > 1), "bands"
    )
    by_text = join_lookup(bands, shared_bands, ["band"], ["key"]).groupBy("key")
    groups = by_text.agg(
        F.collect_list("band").alias("groups"), F.sum("count").alias("centrality")
    )
    return materialize(
        texts.select("key", "id", "signature").join(groups, "key"), "candidates"
    )


def _assign_components(edges: DataFrame) -> DataFrame:
    """Map every ``id`` in the edge list to its connected ``component``."""
    members = connected_components(edges).toDF("id", "component")
    return members.union(members.select("component", "component").distinct())


def _find_spanning_edges(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges that give the same components as comparing all pairs within the ``groups``.

    Texts are compared by ``shingles`` if that column is present, otherwise by signature.
    """
    is_exact = "shingles" in texts.columns
    column, compare = (
        ("shingles", _compare_shingle_sets)
        if is_exact
        else ("signature", _compare_signatures)
    )
    members = texts.withColumn("group", F.explode("groups"))
    pivot = F.max(F.struct("centrality", "key", "id", column)).alias("pivot")
    pivots = materialize(members.groupBy("group").agg(pivot), "pivots")
    non_pivots = join_lookup(members, pivots, ["group"], ["key"]).filter(
        "key != pivot.key"
    )
    matches_pivot = apply_batch_udf(
        lambda *arrays: compare(minhash, *arrays),
        "boolean",
        F.col(column),
        F.col("pivot")[column],
    )
    compared = non_pivots.select(
        "group",
        "key",
        "id",
        F.col("pivot.id").alias("other"),
        F.octet_length(column).alias("bytes"),
        matches_pivot.alias("passive"),
    )
    compared = materialize(compared, "members")
    tile_edges = compare_within_tiles(
        compared,
        texts.drop("groups", "centrality"),
        lambda tile: _find_tile_edges(minhash, tile),
        "id long, other long",
    )
    return compared.filter("passive").select("id", "other").union(tile_edges)


def _compare_signatures(
    minhash: MinHash, first: pa.Array, second: pa.Array
) -> pa.Array:
    arrays = (
        np.frombuffer(b"".join(array.to_pylist()), np.uint64)
        for array in (first, second)
    )
    return pa.array(
        minhash.may_link(*(array.reshape(len(first), -1) for array in arrays))
    )


def _compare_shingle_sets(
    minhash: MinHash, first: pa.Array, second: pa.Array
) -> list[bool]:
    def is_match(left: bytes, right: bytes) -> bool:
        combined = np.sort(np.frombuffer(left + right, np.uint64))
        return bool(
            minhash.links(
                np.count_nonzero(combined[1:] == combined[:-1]), len(combined)
            )
        )

    return list(map(is_match, first.to_pylist(), second.to_pylist()))


def _find_tile_edges(minhash: MinHash, tile: Tile) -> Iterator[tuple[int, int]]:
    """Return the edges of a spanning forest over the tile's matching pairs."""
    signatures = tile.matrix("signature", np.uint64)
    first, second = tile.pairs(
        lambda a, b: minhash.may_link(a[:, None], b[None]), signatures
    )
    if len(first) and "shingles" in tile.columns:
        roots = _union_verified_pairs(minhash, tile, first, second)
    else:
        roots = label_components(tile.size, first, second)
    ids = tile.columns["id"]
    return (
        (doc_id, ids[root]) for doc_id, root in zip(ids, roots) if doc_id != ids[root]
    )


def _union_verified_pairs(
    minhash: MinHash, tile: Tile, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Merge the components of pairs whose shingle sets match, skipping already connected pairs."""
    shingle_sets = tile.columns["shingles"]
    sizes = np.array([len(packed) // 8 for packed in shingle_sets])
    unique, codes = np.unique(
        np.frombuffer(b"".join(shingle_sets), np.uint64), return_inverse=True
    )
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
    in_member_set = np.zeros(len(unique), bool)
    roots = np.where(tile.columns["passive"], tile.size - 1, np.arange(tile.size))
    members, starts = np.unique(first, return_index=True)
    for member, candidates in zip(members, np.split(second, starts[1:])):
        in_member_set[encoded_sets[member]] = True
        for candidate in candidates[roots[candidates] != roots[member]].tolist():
            if roots[candidate] != roots[member]:
                intersection_size = np.count_nonzero(
                    in_member_set[encoded_sets[candidate]]
                )
                if minhash.links(intersection_size, sizes[member] + sizes[candidate]):
                    roots[roots == roots[candidate]] = roots[member]
        in_member_set[encoded_sets[member]] = False
    return roots
