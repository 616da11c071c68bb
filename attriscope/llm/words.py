"""Hashes of words for whole Arrow batches of texts.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as a-z.
Word hashes are sums of random per-byte values times powers of an odd number, so a
batch is hashed with a few array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
SLICE_BYTES = 512 << 10

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = BYTE_VALUES.copy()
FOLDED[65:91] = BYTE_VALUES[97:123]
FOLDED[SPACES] = 0
CASED = BYTE_VALUES.copy()
CASED[SPACES] = 0
IS_SPACE = np.zeros(256, bool)
IS_SPACE[SPACES] = True
_STEP = 4096
_POWERS = np.cumprod(np.full(_STEP, 0x9E3779B97F4A7C15, np.uint64))
_HIGH = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full((1 << 15) - 1, 0xD6E8FEB86659FD93, np.uint64)]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about `limit` bytes; a longer text comes alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words begin in the bytes of some texts."""
    space = IS_SPACE[raw]
    after_gap = np.ones(len(raw), bool)
    after_gap[1:] = space[:-1]
    after_gap[offsets[:-1][offsets[:-1] < len(raw)]] = True
    return np.flatnonzero(after_gap & ~space)


def word_hashes(texts: pa.Array, values: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (and the total).

    With `values` = CASED, upper and lower case differ.
    """
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts = word_starts(raw, offsets)
    return hash_words(raw, starts, values), np.searchsorted(starts, offsets)


def hash_words(raw: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of each word that starts at `starts`; bytes with a value of 0 don't count."""
    if not len(starts):
        return np.empty(0, np.uint64)
    first = starts[0]
    position = np.arange(first, len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    weighted = values[raw[first:]] * _POWERS[position & (_STEP - 1)]
    if position.max() >= _STEP:
        weighted *= _HIGH[(position // _STEP) & (len(_HIGH) - 1)]
    return mix(np.add.reduceat(weighted, starts - first))


def byte_runs(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of some bytes as an Arrow array."""
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = raw[np.arange(places[-1]) + np.repeat(starts - places[:-1], ends - starts)]
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(taken)])


def windows(hashes: np.ndarray, picks: list[int]) -> np.ndarray:
    """One hash for each start i of the words i + picks; the last of `picks` bounds the window."""
    n = max(0, len(hashes) - picks[-1])
    total = np.zeros(n, np.uint64)
    for k, p in enumerate(picks):
        total = total * np.uint64(0x9E3779B97F4A7C15) + mix(hashes[p:p + n] + np.uint64(k))
    return mix(total)


def inside(bounds: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows of `span` words that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(bounds) - span + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(text)) - np.repeat(first, counts) + bounds[:-1][text], text
