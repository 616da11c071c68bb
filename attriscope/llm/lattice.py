"""Near-duplicate embeddings by lattice hashing.

Random projections take a unit vector to eight dimensions, where it is rounded to
the nearest point of the E8 lattice. Close vectors mostly share a lattice cell or
lie in neighbouring ones, which are probed too; several tables with projections of
their own make up for unlucky roundings. Vectors that meet in a cell are compared
by their exact cosine.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.folders import keep
from .components import connected_components
from .tiles import Forest, comparable, into_tiles, whole_tiles
from .words import mix

# Of pairs with a cosine of exactly 0.9, 0.1 % meet in no cell of these; of closer ones, fewer.
TABLES, PROBES, CELL_WIDTH = 16, 4, 1.0
# Each vector is shuffled once for each of its cells, so only the cells of a few tables are on disk at a time.
TABLES_AT_ONCE = 2
_TABLE_SHIFT = np.uint64(57)


@functools.cache
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: from a lattice point to its neighbours."""
    pairs = [[s if k == i else t if k == j else 0 for k in range(8)]
             for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(pairs + halves)


def _nearest_even(y: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    near = np.rint(y)
    odd = np.flatnonzero(near.sum(1) % 2)
    gap = y[odd] - near[odd]
    worst = np.abs(gap).argmax(1)
    near[odd, worst] += np.where(gap[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def nearest_e8(y: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point to each row."""
    whole, half = _nearest_even(y), _nearest_even(y - 0.5) + 0.5
    closer = ((y - half) ** 2).sum(1) < ((y - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def cell_keys(unit: np.ndarray, tables: int, probes: int, width: float) -> np.ndarray:
    """The cells of each unit vector: its own and the nearest `probes` others, for each table."""
    keys = np.empty((len(unit), tables, 1 + probes), np.uint64)
    weights = mix(np.arange(1, 9, dtype=np.uint64))
    for table in range(tables):
        spin = np.random.default_rng(table).standard_normal((unit.shape[1], 8))
        y = unit @ spin / width
        home = nearest_e8(y)
        nearest = np.argsort(-(y - home) @ neighbours().T, axis=1, kind="stable")[:, :probes]
        points = np.concatenate([home[:, None], home[:, None] + neighbours()[nearest]], 1)
        hashed = mix(((2 * points).astype(np.int64).astype(np.uint64) * weights).sum(2))
        keys[:, table] = (hashed >> np.uint64(7)) | (np.uint64(table) << _TABLE_SHIFT)
    return keys.reshape(len(unit), -1).astype(np.int64)


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = np.asarray(rows.flatten(), np.float64).reshape(len(rows), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _close_pairs(unit: np.ndarray, side: np.ndarray, starts: np.ndarray, similarity: float) -> np.ndarray:
    """The pairs of rows in a common tile whose cosine reaches `similarity`."""
    tile = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    small = (np.diff(starts) <= 32)[tile]
    pairs = []
    for step in range(1, 32):
        a = np.flatnonzero((tile[:-step] == tile[step:]) & small[step:])
        if not len(a):
            break
        a = a[(side[a] == 2) | (side[a] != side[a + step])]
        a = a[np.einsum("ij,ij->i", unit[a], unit[a + step]) >= similarity]
        pairs.append(np.stack([a, a + step], 1))
    for at, end in zip(starts[:-1], starts[1:], strict=True):
        if end - at > 32:
            own = unit[at:end]
            pairs.append(np.argwhere(comparable(side[at:end]) & (own @ own.T >= similarity)) + at)
    return np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)


def _met_here(pairs: np.ndarray, keys: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """The pairs for which this is the lowest cell they share, so that each pair counts once.

    Cells of earlier tables are lower, so `keys` may leave out those of later tables.
    """
    kept = []
    for at in range(0, len(pairs), 20_000):
        part = pairs[at:at + 20_000]
        x, y = keys[part[:, 0]], keys[part[:, 1]]
        same = x[:, :, :, None] == y[:, :, None, :]
        lowest = np.where(same, x[:, :, :, None], np.iinfo(np.uint64).max).reshape(len(part), -1).min(1)
        kept.append(part[lowest == cell[part[:, 0]]])
    return np.concatenate(kept) if kept else pairs


def link_vectors(vectors: DataFrame, similarity: float = 0.9, tables: int = TABLES, probes: int = PROBES,
                 width: float = CELL_WIDTH) -> DataFrame:
    """(vec_id, n_links, component_id) for each row of (vec_id, embedding).

    n_links counts the other vectors found with a cosine of at least `similarity`,
    component_id is the smallest vec_id reachable over links. Equal vectors are
    compared once and counted as often as they occur. Vectors that are null, empty
    or zero, or that hold null, infinite or NaN components, link with nothing, and so
    do vectors of different lengths. Other columns are ignored; an empty table gives
    an empty table. Rows that repeat a vec_id count as separate vectors.
    """
    vector_type = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select("vec_id", F.col("embedding").cast(vector_type).alias("embedding"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.coalesce(fine, F.lit(False)))
    kinds = keep(usable.groupBy("embedding").agg(F.min("vec_id").alias("kind"), F.count(F.lit(1)).alias("copies")),
                 "vectors")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = cell_keys(_units(part.column("embedding")), tables, probes, width)
                keys ^= int(size) << 32
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
                        pa.list_(pa.int64()))], names=["embedding", "kind", "copies", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_tiles(batches):
            unit, side = _units(table.column("embedding")), table.column("side").to_numpy()
            keys = np.asarray(table.column("keys").combine_chunks().flatten()).view(np.uint64) \
                .reshape(len(unit), -1, 1 + probes)
            cell = table.column("cell").to_numpy().view(np.uint64)
            kind, copies = table.column("kind").to_numpy(), table.column("copies").to_numpy()
            pairs = _met_here(_close_pairs(unit, side, starts, similarity), keys, cell)
            links = np.bincount(pairs[:, 0], copies[pairs[:, 1]], len(unit)) \
                + np.bincount(pairs[:, 1], copies[pairs[:, 0]], len(unit))
            forest, linked = Forest(len(unit)), np.flatnonzero(links)
            for a, b in pairs.tolist():
                forest.link(a, b)
            joins = np.array(forest.joins, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([kind[linked], kind[joins[:, 0]]])),
                pa.array(np.concatenate([kind[linked], kind[joins[:, 1]]])),
                pa.array(np.concatenate([links[linked].astype(np.int64), np.zeros(len(joins), np.int64)]))],
                names=["a", "b", "links"])

    keyed = keep(kinds.select("embedding", "kind", "copies").mapInArrow(
        cells, f"embedding {vector_type}, kind long, copies long, keys array<long>"), "cells")
    found = None
    for first in range(0, tables, TABLES_AT_ONCE):
        start, end = (t * (1 + probes) for t in (first, min(first + TABLES_AT_ONCE, tables)))
        placed = keyed.withColumns({"keys": F.slice("keys", 1, end),
                                    "cell": F.explode(F.slice("keys", start + 1, end - start))})
        links = keep(into_tiles(placed, "cell", "kind").mapInArrow(compare, "a long, b long, links long"), "links")
        found = links if found is None else found.union(links)
    components = connected_components(found.where("a <> b").select("a", "b"))
    counts = found.groupBy(F.col("a").alias("kind")).agg(F.sum("links").alias("links"))
    known = kinds.join(counts, "kind", "left").join(components.withColumnRenamed("node", "kind"), "kind", "left") \
        .select(F.col("embedding").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                F.coalesce("component", "kind").alias("component"))
    return rows.join(known, F.col("embedding") == F.col("_vector"), "left") \
        .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
