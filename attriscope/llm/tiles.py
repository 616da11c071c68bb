"""Comparing the members of groups of any size in tasks of bounded size.

A group is cut into blocks of members, and each pair of blocks makes a tile. A
member goes to one tile for each block, so tiles stay small however large a group
grows, and together they hold every pair of the group once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512


def into_tiles(members: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """Add `tile`, and `side`: 0 or 1 for the two blocks of a tile, 2 in a block's tile with itself.

    Groups with one member are dropped. Rows come sorted by tile within partitions.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks"), F.count(F.lit(1)).alias("_n")) \
        .where("_n > 1").drop("_n")
    placed = members.join(sizes, group) \
        .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks"))) \
        .withColumn("_other", F.explode(F.expr("sequence(0L, _blocks - 1)")))
    tiled = placed.withColumns({
        "tile": F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")),
        "side": F.when(F.col("_own") == F.col("_other"), 2).otherwise((F.col("_own") > F.col("_other")).cast("int"))})
    return tiled.drop("_blocks", "_own", "_other").repartition("tile").sortWithinPartitions("tile")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole tiles, and the row where each tile starts, with the row count at the end."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("tile").to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (rest and rest[-1].column("tile")[-1].as_py() != keys[0]):
            done = pa.Table.from_batches([*rest, batch.slice(0, cut)])
            yield done, _starts(done)
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        done = pa.Table.from_batches(rest)
        yield done, _starts(done)


def _starts(table: pa.Table) -> np.ndarray:
    keys = table.column("tile").to_numpy()
    return np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])


def comparable(side: np.ndarray) -> np.ndarray:
    """Which pairs (row, column) of a tile's members belong to it: each pair once."""
    pairs = np.triu(np.ones((len(side), len(side)), bool), 1)
    return pairs if side[0] == 2 else pairs & (side[:, None] != side[None, :])


class Forest:
    """Disjoint sets over the members of one tile; `joins` are the pairs that merged two sets."""

    def __init__(self, size: int):
        self.up, self.joins = list(range(size)), []

    def top(self, a: int) -> int:
        while self.up[a] != a:
            self.up[a] = self.up[self.up[a]]
            a = self.up[a]
        return a

    def link(self, a: int, b: int) -> None:
        x, y = self.top(a), self.top(b)
        if x != y:
            self.up[max(x, y)] = min(x, y)
            self.joins.append((a, b))
