"""Passages that occur more than once anywhere in a corpus, to the byte.

A text position is an anchor if the bytes that follow hash lowest in some window of
`length` bytes around it. Equal windows have their anchors in equal places, so a
window can only repeat where an anchor's bytes do. An anchor whose whole
surroundings repeat needs no more work. The few others, at the ends of repeated
passages, are brought together with all anchors of equal bytes, and their windows
are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.folders import discard, keep
from .tiles import into_tiles, whole_tiles
from .words import BYTE_VALUES, mix, text_bytes, text_slices

ANCHOR = 48
GROUP_BLOCK = 8192
# Bytes of text hashed at once: few enough for the arrays to stay in a processor's cache.
HASHED_BYTES = 64 << 10
_BETWEEN = np.uint64(0x5851F42D4C957F2D)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` neighbouring values along the last axis, by doubling."""
    out, done, part, size = None, 0, values, 1
    while True:
        if width & size:
            if out is None:
                out = part
            else:
                n = values.shape[-1] - done - size + 1
                out = out[..., :n] * _factor(3 * size) + part[..., done:done + n]
            done += size
        if 2 * size > width:
            return mix(out)
        n = part.shape[-1] - size
        part, size = part[..., :n] * _factor(size) + part[..., size:size + n], 2 * size


def _factor(step: int) -> np.uint64:
    """An odd multiplier of its own for each step of doubling."""
    return mix(np.array([step], np.uint64))[0] | np.uint64(1)


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The lowest or highest of every `width` neighbours."""
    size = 1
    while 2 * size <= width:
        x, size = pick(x[:-size], x[size:]), 2 * size
    return pick(x[:len(x) - (width - size)], x[width - size:]) if width > size else x


def _spread(texts: pa.Array, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte values of all texts with `gap` equal values before, between and after them; starts and sizes."""
    raw, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    starts = offsets[:-1] + gap * (np.arange(len(sizes)) + 1)
    values = np.full(len(raw) + gap * (len(sizes) + 1), _BETWEEN)
    values[np.arange(len(raw)) + np.repeat(starts - offsets[:-1], sizes)] = BYTE_VALUES[raw]
    return values, starts, sizes


def anchors(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, hash of the anchor's bytes, hash of its surroundings) of every anchor.

    The surroundings are the bytes of all windows that hold the anchor; where they
    pass an end of the text, that end is part of the hash.
    """
    around = length - ANCHOR
    values, starts, sizes = _spread(texts, length)
    hashes = rolling(values, ANCHOR) | np.uint64(1)
    lowest = _sliding(hashes, around + 1, np.minimum)
    counts = np.maximum(sizes - length + 1, 0)
    inner = np.zeros(len(lowest) + 1, np.int64)
    np.add.at(inner, starts, np.minimum(counts, 1))
    np.add.at(inner, starts + counts, -np.minimum(counts, 1))
    lowest[np.cumsum(inner)[:-1] == 0] = 0
    padded = np.concatenate([np.zeros(around, np.uint64), lowest, np.zeros(around, np.uint64)])
    place = np.flatnonzero(_sliding(padded, around + 1, np.maximum) == hashes[:len(lowest) + around])
    text = np.searchsorted(starts, place, "right") - 1
    return text, place - starts[text], hashes[place], rolling(values, around + length)[place - around]


def repeated_windows(contexts: np.ndarray, first: np.ndarray, last: np.ndarray, group: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, lowest start, highest start) of the repeated windows of each row of byte values.

    Windows start from `first` to `last` in their row. A window repeats if another
    row of its group has the same at the same place.
    """
    hashes = mix(rolling(contexts, length) ^ mix(group.astype(np.uint64))[:, None])
    start = np.arange(hashes.shape[1])
    hashes = hashes + mix(start.astype(np.uint64))[None, :]
    row, column = np.nonzero((start >= first[:, None]) & (start <= last[:, None]))
    seen = hashes[row, column]
    order = np.argsort(seen)
    equal = seen[order][1:] == seen[order][:-1]
    again = np.zeros(len(seen), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    row, column = row[again], column[again]
    new = np.flatnonzero(np.diff(row, prepend=-1))
    end = np.append(new[1:], len(row)) - 1
    return row[new], column[new], column[end[:len(new)]]


def cut_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[int, int, str]:
    """(bytes removed, removed runs, SHA-256 of the rest) after cutting all spans."""
    covered = np.zeros(len(text) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, stops, -1)
    gone = np.cumsum(covered)[:-1] > 0
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return int(gone.sum()), runs, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(doc, start, stop): byte spans that cover just the repeated windows of (doc, text) rows.

    Spans may overlap. Rows with equal `doc` must have equal texts.
    """
    around = length - ANCHOR

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", HASHED_BYTES):
                text, place, seed, context = anchors(part.column("text"), length)
                size = np.diff(text_bytes(part.column("text"))[1])[text]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc").take(pa.array(text)), pa.array(place), pa.array(seed.view(np.int64)),
                    pa.array(context.view(np.int64)), pa.array(np.maximum(place - around, 0)),
                    pa.array(np.minimum(place, size - length) + length)],
                    names=["doc", "place", "seed", "context", "start", "stop"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                text = (batch.column("text")[row].as_py() or "").encode()
                for a in batch.column("anchors")[row].as_py():
                    low = a["place"] - around
                    out.append((batch.column("doc")[row].as_py(), a["seed"], low, a["start"], a["stop"],
                                text[a["start"]:a["stop"]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True) if out else [[]] * 6,
                                                      [*[pa.int64()] * 5, pa.binary()], strict=True)],
                names=["doc", "seed", "low", "start", "stop", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_tiles(batches):
            doc, low, start, stop, tile = (table.column(c).to_numpy() for c in ("doc", "low", "start", "stop", "tile"))
            contexts = np.full((len(doc), around + length), _BETWEEN)
            for i, raw in enumerate(table.column("bytes").to_pylist()):
                contexts[i, start[i] - low[i]:stop[i] - low[i]] = BYTE_VALUES[np.frombuffer(raw, np.uint8)]
            row, first, last = repeated_windows(contexts, start - low, stop - low - length, tile, length)
            yield pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(low[row] + first),
                                              pa.array(low[row] + last + length)], names=["doc", "start", "stop"])

    found = keep(texts.mapInArrow(find, "doc long, place long, seed long, context long, start long, stop long"), "anchors")
    # Anchors with equal surroundings are counted first, so a very common seed has few rows left when seeds meet.
    contexts = keep(found.groupBy("seed", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "place", "start", "stop")).alias("one")), "contexts")
    whole = keep(found.join(contexts.where("n > 1").select("context"), "context").select("doc", "start", "stop"), "whole")
    discard(found)
    varied = contexts.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
    # One anchor stands for all with the same surroundings.
    ends = contexts.join(varied, "seed").select("one.doc", F.struct("seed", "one.place", "one.start", "one.stop").alias("anchor"))
    by_text = ends.groupBy("doc").agg(F.collect_list("anchor").alias("anchors"))
    cut = texts.join(by_text, "doc").mapInArrow(surroundings, "doc long, seed long, low long, start long, stop long, bytes binary")
    # Placed by text and position: one long text may hold many equal anchors.
    ends = keep(cut, "ends")
    discard(contexts)
    tiles = into_tiles(ends.withColumn("at", F.xxhash64("doc", "low")), "seed", "at", GROUP_BLOCK)
    return whole.union(tiles.mapInArrow(compare, "doc long, start long, stop long"))


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) after cutting all repeated passages.

    A byte of a UTF-8 text goes if it lies in `length` bytes that also start at any
    other place, in the same text or another. n_spans counts the runs removed and
    kept_sha256 is the digest of what remains. Null texts are empty; texts shorter
    than `length` stay whole. Repeated rows are copies of one another. Other columns
    are ignored; an empty table gives an empty table.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    spans = repeated_spans(texts.select("doc", "text"), length).groupBy("doc") \
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                text = (batch.column("text")[row].as_py() or "").encode()
                spans = batch.column("spans")[row].values
                edges = [spans.field(i).to_numpy() if spans is not None else np.empty(0, np.int64) for i in (0, 1)]
                out.append((len(text), *cut_spans(text, *edges)))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, kind) for x, kind in zip(
                    columns, [pa.int64(), pa.int64(), pa.int64(), pa.string()], strict=True)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return texts.join(spans, "doc", "left").select("doc_id", "text", "spans") \
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
