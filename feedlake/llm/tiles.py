"""Tiled all-pairs comparison within groups of any size.

Each group is partitioned into blocks of bounded size, and each pair of blocks forms one tile. A
task loads one tile at a time and emits a summary, so pairs are never materialized or shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake.llm.workers import prepare_workers, release_memory
from feedlake.skew import join_lookup
from feedlake.sources.scratch import materialize

# Each member counts as its own size plus MEMBER_BYTES, which caps a block at about 1,000 members.
BLOCK_BYTES = 4 * 2**20
MEMBER_BYTES = 4 * 2**10

_TILE_KEY = ("group", "low", "high")
_RESULT_ROWS = 10_000


@dataclass(frozen=True)
class Tile:
    """The members of one or two blocks. The second block, if any, starts at index ``split``."""

    group: int
    columns: dict[str, tuple]
    split: int

    @property
    def size(self) -> int:
        """The number of members."""
        return len(self.columns["key"])

    def matrix(self, column: str, dtype: type) -> np.ndarray:
        """Decode a fixed-length binary column into a matrix with one row per member."""
        return np.frombuffer(b"".join(self.columns[column]), dtype).reshape(
            self.size, -1
        )

    def pairs(
        self,
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
        rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of this tile's pairs that satisfy a vectorized pairwise predicate."""
        if self.split == self.size:
            return np.nonzero(np.triu(predicate(rows, rows), 1))
        left, right = np.nonzero(predicate(rows[: self.split], rows[self.split :]))
        return left, right + self.split


def compare_within_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: Callable[[Tile], Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each pair of members in a group exactly once.

    ``members`` has the columns ``group``, ``key``, ``bytes`` (member size) and ``passive``; pairs
    of two passive members may be skipped. ``payloads`` has one row per ``key`` with the columns
    that ``compare`` reads, and is joined only for members that take part in a comparison.
    """
    prepare_workers(members.sparkSession)
    rows = _assign_tiles(members).join(payloads, "key")
    column_names = ["second", "passive", *payloads.columns]
    schema = StructType.fromDDL(result_ddl)
    result_type = pa.struct(to_arrow_schema(schema))

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        results = chain.from_iterable(map(compare, _read_tiles(batches, column_names)))
        while chunk := list(islice(results, _RESULT_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, result_type))
        release_memory()

    partitioned = rows.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "second"
    )
    return partitioned.select(*_TILE_KEY, *column_names).mapInArrow(
        compare_partition, schema
    )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given the edges."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return one row per member and tile, numbering a group's active blocks before passive ones."""
    passive = F.col("passive")
    row_bytes = (F.col("bytes") + MEMBER_BYTES).cast("long")
    groups = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum(F.when(~passive, row_bytes).otherwise(0)) / BLOCK_BYTES).alias(
            "actives"
        ),
        F.ceil(F.sum(F.when(passive, row_bytes).otherwise(0)) / BLOCK_BYTES).alias(
            "passives"
        ),
    )
    n_active = F.col("actives")
    n_passive = F.col("passives")
    groups = groups.where((F.col("members") > 1) & (n_active > 0)).drop("members")
    hashed = F.xxhash64("key")
    block = F.when(passive, n_active + F.pmod(hashed, n_passive)).otherwise(
        F.pmod(hashed, n_active)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(passive, n_active).otherwise(n_active + n_passive) - 1
    )
    assignments = join_lookup(
        members, materialize(groups, "groups"), ["group"], ["key"]
    ).select(
        "group",
        "key",
        "passive",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    return assignments.select(
        "group",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        (F.col("block") > F.col("partner")).alias("second"),
        "passive",
        "key",
    )


def _read_tiles(
    batches: Iterator[pa.RecordBatch], column_names: list[str]
) -> Iterator[Tile]:
    """Group sorted rows into tiles, skipping tiles with no pairs to compare."""
    rows = chain.from_iterable(
        zip(*(c.to_pylist() for c in batch.columns)) for batch in batches
    )
    for (group, low, high), members in groupby(rows, itemgetter(0, 1, 2)):
        columns = dict(zip(column_names, list(zip(*members))[len(_TILE_KEY) :]))
        tile = Tile(group, columns, columns["second"].count(False))
        if tile.size > 1 and (low == high or 0 < tile.split < tile.size):
            yield tile
