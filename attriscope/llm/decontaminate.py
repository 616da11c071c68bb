"""Benchmark items that leaked into training documents, found despite replaced words.

Spaced seeds: fixed masks over the words, some of whose positions are ignored, so
that a window still hashes alike after a word under an ignored position changed.
Hashes that a document shares with a benchmark item align the two; words are then
compared one by one along the alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import inside, text_slices, windows, word_hashes

# 1: the word counts; 0: it may differ. The first mask finds any five equal words in a row.
MASKS = ["11111", "1101011", "11001101", "1010110001"]
# Items of five to seven words may differ in one word, wherever it stands: one of these then still fits.
SHORT_MASKS = ["1111", "11011", "10111", "11101"]
SHORT_ITEM = range(5, 8)
BLOCK_BYTES = 64 << 20
# Words of aligned texts that are compared at once.
COMPARED_WORDS = 1 << 20


def distinct_rows(rows: np.ndarray) -> np.ndarray:
    """The distinct rows of whole numbers, in order. Sorts one number for each row, so ranges must multiply to under 2 ** 63."""
    if not len(rows):
        return rows
    least = rows.min(0)
    ranges = rows.max(0) - least + 1
    return np.stack(np.unravel_index(np.unique(np.ravel_multi_index((rows - least).T, ranges)), ranges), 1) + least


class Items:
    """Word hashes and seed hashes of a bounded set of benchmark items."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids = ids
        self.words, self.bounds = word_hashes(pa.array(texts, pa.string()))
        short = np.isin(np.diff(self.bounds), SHORT_ITEM)
        self.masks = MASKS + SHORT_MASKS if short.any() else MASKS
        seeds = []
        for n, mask in enumerate(self.masks):
            start, item = inside(self.bounds, len(mask))
            if n >= len(MASKS):
                start, item = start[short[item]], item[short[item]]
            seeds.append((self.seeds(self.words, n)[start], start, item))
        hashes, starts, items = (np.concatenate(x) for x in zip(*seeds, strict=True))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.starts, self.items = hashes[order], starts[order], items[order]
        self.sieve = np.zeros(1 << 22, bool)
        self.sieve[self.hashes & np.uint64(len(self.sieve) - 1)] = True

    def seeds(self, words: np.ndarray, n: int) -> np.ndarray:
        """Hashes of all windows of `words` under mask `n`."""
        picks = [i for i, bit in enumerate(self.masks[n]) if bit == "1"]
        return windows(words, picks) + np.uint64(n)

    def find(self, texts: pa.Array, least_words: int, similarity: float) -> list[tuple[int, int, int, float]]:
        """(text, item, words, similarity) of the best overlap of each text with each item."""
        words, bounds = word_hashes(texts)
        lines = []
        for n, mask in enumerate(self.masks):
            start, text = inside(bounds, len(mask))
            seeds = self.seeds(words, n)[start]
            near = np.flatnonzero(self.sieve[seeds & np.uint64(len(self.sieve) - 1)])
            low, high = (np.searchsorted(self.hashes, seeds[near], side) for side in ("left", "right"))
            hit = np.repeat(near, high - low)
            place = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) \
                + np.repeat(low, high - low)
            lines.append(np.stack([text[hit], self.items[place], start[hit] - self.starts[place]], 1))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        aligned = distinct_rows(np.concatenate(lines))
        for text, item, shift in aligned[self._near(aligned, words, bounds, least_words, similarity)].tolist():
            a, b = max(self.bounds[item], bounds[text] - shift), min(self.bounds[item + 1], bounds[text + 1] - shift)
            span = min(least_words, self.bounds[item + 1] - self.bounds[item])
            same = np.concatenate([[0], np.cumsum(self.words[a:b] == words[a + shift:b + shift])])
            good = np.flatnonzero(same[span:] - same[:-span] >= similarity * span)
            if len(good):
                covered = np.zeros(b - a + 1, int)
                np.add.at(covered, good, 1)
                np.add.at(covered, good + span, -1)
                length = int((np.cumsum(covered) > 0).sum())
                share = float((same[good + span] - same[good]).max() / span)
                best[text, item] = max(best.get((text, item), (0.0, 0)), (share, length))
        return [(text, item, length, share) for (text, item), (share, length) in best.items()]


    def _near(self, aligned: np.ndarray, words: np.ndarray, bounds: np.ndarray, least_words: int, similarity: float) -> np.ndarray:
        """Which (text, item, shift) have a long enough stretch that agrees, compared many at a time.

        Where many items open alike, a text meets each of them, but few agree any further.
        """
        text, item, shift = aligned.T
        low = np.maximum(self.bounds[item], bounds[text] - shift)
        size = np.minimum(self.bounds[item + 1], bounds[text + 1] - shift) - low
        span = np.minimum(least_words, self.bounds[item + 1] - self.bounds[item])
        near = np.zeros(len(aligned), bool)
        fits = np.flatnonzero(size >= span)
        for part in np.split(fits, np.flatnonzero(np.diff(np.cumsum(size[fits]) // COMPARED_WORDS)) + 1):
            if len(part) == 0:
                continue
            first = np.cumsum(size[part]) - size[part]
            row = np.repeat(np.arange(len(part)), size[part])
            place = np.arange(len(row)) - first[row]
            at = place + low[part][row]
            same = np.concatenate([[0], np.cumsum(self.words[at] == words[at + shift[part][row]])])
            opens = np.flatnonzero(place + span[part][row] <= size[part][row])
            width = span[part][row[opens]]
            near[part[row[opens[same[opens + width] - same[opens] >= similarity * width]]]] = True
        return near


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Items]:
    """The benchmark in blocks of about `block_bytes` of text, each small enough to send to every task."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        yield Items([r.item_id for r in rows], [r.text for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 12, similarity: float = 0.8,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, item_id, n_words, similarity) for each document that repeats a benchmark item.

    They overlap where `least_words` words in line (all words of a shorter item)
    agree in a share of at least `similarity`. n_words counts the document's words in
    such stretches; similarity is that of the best one. Items of fewer than five
    words, null and empty texts match nothing. Documents are read once for each
    block of the benchmark. Repeated documents are all reported; other columns are
    ignored. Empty tables give an empty table.
    """
    found = None
    for items in item_blocks(benchmark, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    rows = shared.value.find(part.column("text"), least_words, similarity)
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                        pa.array([shared.value.ids[r[1]] for r in rows], pa.int64()),
                        pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.float64())],
                        names=["doc_id", "item_id", "n_words", "similarity"])

        hits = docs.select("doc_id", "text").mapInArrow(
            run, "doc_id long, item_id long, n_words int, similarity double")
        found = hits if found is None else found.union(hits)
    return found if found is not None else docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, n_words int, similarity double")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, least_words: int = 12, similarity: float = 0.8,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that repeat no benchmark item, as find_leaks tells, with all their columns."""
    for items in item_blocks(benchmark, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    clean = np.ones(part.num_rows, bool)
                    clean[[r[0] for r in shared.value.find(part.column("text"), least_words, similarity)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
