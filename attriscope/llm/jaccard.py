"""Exact Jaccard join of documents on word n-grams, with one way for small sets and one for large.

Two sets of sizes n and m with a Jaccard similarity of at least t differ in at most
(n + m) * (1 - t) / (1 + t) members. Small sets, which then differ in one member at
most, enumerate their subsets of n and n - 1 members: linked sets share a subset.
Large sets are cut by hash into more blocks than they can differ in, so linked sets
share a whole block; an inverted list for each block holds the sets that contain
it. The size at which the lists become cheaper is the boundary between the two.
Below a similarity of about 0.9 such blocks would be too small to tell sets of over
100 members apart; these are then cut several times into larger ones, and a pair
right at the threshold is missed once in 400 times.

Lists only tell who may be linked. They tie the sets together into groups, and
within a group every pair that isn't connected yet is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.folders import discard, keep
from .components import connected_components
from .tiles import Forest, comparable, into_tiles, whole_tiles
from .words import inside, mix, text_slices, windows, word_hashes

# Reading and comparing an entry of an inverted list costs about as much as writing eight subsets.
LIST_COST = 8
CLASS_RATIO = 1.5
# Members that a block needs on average to tell sets apart.
BLOCK_MEMBERS = 8
# Sets of up to so many members make do with smaller blocks.
FEW_MEMBERS = 100
# Blocks that linked sets are to share on average where no number of blocks ensures one.
SHARED_BLOCKS = 6
RECUTS = 6
# Up to so many (document, group) pairs, 16 MB, go to every task; beyond, texts are shuffled to them.
BROADCAST_ROWS = 1 << 20


class Sizes:
    """What set sizes mean at a similarity of `percent` in a hundred."""

    def __init__(self, percent: int):
        self.percent = percent
        self.boundary = 0
        while self.difference(self.boundary + 1, self.boundary + 1) <= 1 \
                and self.boundary + 2 <= LIST_COST * self.blocks(self.boundary + 1):
            self.boundary += 1

    def difference(self, n: int, m: int) -> int:
        """The most members in which linked sets of these sizes differ."""
        return (n + m) * (100 - self.percent) // (100 + self.percent)

    def spare(self, n: int) -> int:
        """Blocks beyond those needed, so that a set may have as many empty ones."""
        return 1 + self.difference(n, n) // (32 if self.difference(n, n) < n / BLOCK_MEMBERS else 8)

    def blocks(self, n: int) -> int:
        """Blocks of which sets of at most n members share a filled one if they are linked."""
        return self.difference(n, n) + 1 + self.spare(n)

    def classes(self, largest: int) -> list[tuple[int, int, int, int]]:
        """(smallest size, largest size, blocks, cuts) of each class of large sets.

        With 0 cuts, one cut ensures that linked sets share a block.
        """
        low, out = self.boundary + 1, []
        while low <= largest * 100 // self.percent + 1:
            high = int(low * CLASS_RATIO)
            apart = self.difference(high, high)
            if apart < high / BLOCK_MEMBERS or high <= FEW_MEMBERS:
                out.append((low, high, self.blocks(high), 0))
            else:
                blocks = max(1, high // (BLOCK_MEMBERS + 2))
                out.append((low, high, blocks, math.ceil(SHARED_BLOCKS / blocks * math.exp(apart / blocks))))
            low = high + 1
        return out


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, end to end, and where each text's begin.

    A text with fewer than n words has all of them as its one n-gram.
    """
    words, bounds = word_hashes(texts)
    start, text = inside(bounds, n)
    grams = windows(words, list(range(n)))[start]
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = [int(windows(words[bounds[i]:bounds[i + 1]], list(range(counts[i])))[0]) for i in short.tolist()]
    grams, text = np.concatenate([grams, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _block_keys(grams: np.ndarray, owner: np.ndarray, sets: np.ndarray, blocks: int, spare: int, cuts: int,
                salt: int) -> tuple:
    """(set, key) of every block of the given sets. `owner` is the place of a gram's set in `sets`.

    Sets are cut `cuts` times, each time by another hash. With 0 cuts one is enough,
    but for sets with more than `spare` empty blocks, which say nothing about a set:
    they are cut again, and only after several cuts are empty blocks used as keys.
    """
    out = []
    for cut in range(cuts or RECUTS):
        code = np.uint64(salt * 1000 + cut)
        block = ((mix(grams + code) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        cell = owner * blocks + block
        order = np.argsort(cell, kind="stable")
        starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
        filled = cell[order][starts]
        total = np.add.reduceat(mix(grams[order]), starts) if len(starts) else np.empty(0, np.uint64)
        label = mix((filled % blocks).astype(np.uint64) + (code << np.uint64(32)))
        out.append((sets[filled // blocks], mix(total + label)))
        if cuts:
            continue
        rest = np.bincount(filled // blocks, minlength=len(sets)) < blocks - spare
        if not rest.any():
            break
        if cut == RECUTS - 1:
            empty = np.setdiff1d((np.flatnonzero(rest)[:, None] * blocks + np.arange(blocks)).ravel(), filled)
            out.append((sets[empty // blocks], mix((empty % blocks).astype(np.uint64) + (code << np.uint64(32)))))
        kept = rest[owner]
        grams, owner, sets = grams[kept], (np.cumsum(rest) - 1)[owner[kept]], sets[rest]
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def candidate_keys(grams: np.ndarray, bounds: np.ndarray, sizes: Sizes) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) such that linked sets have a key in common."""
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    total = np.add.reduceat(np.append(mix(grams), np.uint64(0)), bounds[:-1]) if len(counts) else np.empty(0, np.uint64)
    small = np.flatnonzero((counts > 0) & (counts <= sizes.boundary))
    less = np.flatnonzero(np.isin(owner, small) & (counts[owner] > 1))
    sets, keys = [small, owner[less]], [mix(total[small]), mix(total[owner[less]] - mix(grams[less]))]
    for number, (low, high, blocks, cuts) in enumerate(sizes.classes(int(counts.max(initial=0)))):
        own = np.flatnonzero((counts * 100 >= low * sizes.percent) & (counts <= high))
        if len(own):
            place = np.full(len(counts), -1)
            place[own] = np.arange(len(own))
            inner = place[owner] >= 0
            found = _block_keys(grams[inner], place[owner[inner]], own, blocks, sizes.spare(high),
                                cuts, number + 1)
            sets.append(found[0])
            keys.append(found[1])
    return np.concatenate(sets), np.concatenate(keys)


def _profiles(docs: DataFrame, n: int, sizes: Sizes) -> DataFrame:
    """(doc_id, n_shingles, sum, check, keys): the set's size, two hashes of the whole set, and its keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams, bounds = shingle_sets(part.column("text"), n)
                sets, keys = candidate_keys(grams, bounds, sizes)
                order = np.argsort(sets, kind="stable")
                ends = np.searchsorted(sets[order], np.arange(part.num_rows + 1)).astype(np.int32)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(s)))]) for s in (1, 2)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(bounds)),
                    *[pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums],
                    pa.ListArray.from_arrays(ends, keys[order].view(np.int64))],
                    names=["doc_id", "n_shingles", "sum", "check", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum long, check long, keys array<long>")


def _parity(grams: np.ndarray) -> np.ndarray:
    """1024 bits, each telling whether an odd number of members falls on it."""
    odd = np.bincount((grams & np.uint64(1023)).astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def linked_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Linked pairs of one tile that connect all its linked sets.

    Sets differ at least in the bits in which their parities differ, which rules out
    most pairs at once; pairs that are connected already aren't compared.
    """
    sizes = np.array([len(s) for s in sets])
    bits = np.stack([_parity(s) for s in sets])
    forest = Forest(len(sets))
    mine = comparable(side)
    for a in range(len(sets) - 1):
        apart = np.bitwise_count(bits[a] ^ bits[a + 1:]).sum(1, dtype=np.int64)
        near = mine[a, a + 1:] | mine[a + 1:, a]
        near &= apart * (100 + percent) <= (sizes[a] + sizes[a + 1:]) * (100 - percent)
        for b in (np.flatnonzero(near) + a + 1).tolist():
            if forest.top(a) != forest.top(b):
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                    forest.link(a, b)
    return forest.joins


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of (doc_id, text).

    Documents are linked when the sets of their word n-grams have a Jaccard
    similarity of at least `percent` in a hundred; component_id is the smallest
    doc_id reachable over links. Words are runs of non-space characters, A-Z count as
    a-z. A text with fewer than n words has one n-gram; null and blank texts have
    none and link with nothing. Other columns are ignored, repeated rows are linked
    with one another, and an empty table gives an empty table.
    """
    sizes = Sizes(percent)
    keyed = keep(_profiles(docs, n, sizes), "keys")
    kinds = keep(keyed.where("n_shingles > 0").groupBy("sum", "check", "n_shingles")
                 .agg(F.min("doc_id").alias("kind"), F.first("keys").alias("keys")), "sets")
    profiles = keep(keyed.drop("keys"), "profiles")
    discard(keyed)
    entries = kinds.select("kind", F.explode("keys").alias("key"))
    lists = entries.groupBy("key").agg(F.min("kind").alias("low"), F.max("kind").alias("high")).where("low < high")
    ties = entries.join(lists.select("key", "low"), "key").where("kind <> low").select("kind", "low").distinct()
    groups = connected_components(ties.toDF("a", "b"))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams, bounds = shingle_sets(part.column("text"), n)
                yield pa.RecordBatch.from_arrays([
                    part.column("node"), part.column("component"),
                    pa.array([grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                    names=["node", "component", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_tiles(batches):
            node, side = table.column("node").to_numpy(), table.column("side").to_numpy()
            sets = [np.frombuffer(g.as_buffer(), np.uint64) for g in table.column("grams")]
            joins = [(a + at, b + at) for at, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)
                     for a, b in linked_pairs(sets[at:end], side[at:end], percent)]
            pairs = np.array(joins, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(node[pairs[:, 0]]), pa.array(node[pairs[:, 1]])], names=["a", "b"])

    few = groups.count() <= BROADCAST_ROWS
    members = docs.select("doc_id", "text").join(F.broadcast(groups) if few else groups, F.col("doc_id") == F.col("node")) \
        .select("node", "component", "text").mapInArrow(read_sets, "node long, component long, grams binary")
    members = keep(members, "members")
    links = into_tiles(members, "component", "node").mapInArrow(compare, "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "kind")
    known = keep(kinds.select("sum", "check", "n_shingles", "kind").join(linked, "kind", "left")
                 .select("sum", "check", "n_shingles", F.coalesce("component", "kind").alias("component_id")), "known")
    discard(kinds, members)
    return profiles.join(known, ["sum", "check", "n_shingles"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of linked ones, that with the smallest doc_id, with all its columns.

    Rows that share a doc_id or have none are documents of their own: exactly one
    row of each group stays, one without a doc_id only if the whole group has none.
    Texts are read where they lie: groups are found and judged by a hash of each row.
    """
    keyed = docs.select(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), "text").alias("key"),
                        "doc_id", "text", F.struct(*docs.columns).alias("row"))
    linked = link_documents(keyed.select(F.col("key").alias("doc_id"), "text"), n, percent).where("n_shingles > 0") \
        .groupBy(F.col("doc_id").alias("key"), F.col("component_id").alias("group")).agg(F.count(F.lit(1)).alias("rows"))
    linked = keep(linked, "linked")
    shared = linked.groupBy("group").agg(F.sum("rows").alias("all_rows")).where("all_rows > 1").drop("all_rows")
    members = keep(linked.join(shared, "group"), "groups")
    names = keyed.select("key", "doc_id").join(members.select("key", "group"), "key")
    first = names.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))["key"].alias("first"))
    judged = members.join(first, "group").select("key", "rows", (F.col("key") == F.col("first")).alias("stays"))
    # Most rows are neither gone nor repeated, so this is small beside the texts that it meets.
    judged = keep(judged.where("rows > 1 or not stays"), "copies")
    kept = keyed.join(judged.select("key"), "key", "left_anti").select("row.*")
    repeated = judged.where("stays").select("key")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]).select("row.*"))
    discard(linked, members)
    return kept
