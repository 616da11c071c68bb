"""A compressed index of word sequences that finds all occurrences of a phrase.

The index keeps the words that precede each suffix, in the order of the suffixes, in a
wavelet matrix: one bit vector for each binary digit of a word's number. Backward search
extends a phrase by a word on its left with two rank queries for each digit.
"""

from __future__ import annotations

import numpy as np


_BITS = 21
_LOW = np.int64((1 << _BITS) - 1)


def _joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Ranks of longer prefixes: those ranked by `left`, followed `shift` words on by those of `right`."""
    after = np.zeros_like(right)
    after[:max(len(right) - shift, 0)] = right[shift:]
    if len(left) > _LOW:
        return np.unique(left * (int(right.max()) + 1) + after, return_inverse=True)[1].astype(np.int64)
    # Both ranks and the place fit into one number, and plain numbers sort much faster than places by rank.
    ordered = np.sort((left << (2 * _BITS)) | (after << _BITS) | np.arange(len(left)))
    ranks = np.empty(len(left), np.int64)
    ranks[ordered & _LOW] = np.cumsum(np.diff(ordered >> _BITS, prepend=ordered[:1] >> _BITS) != 0)
    return ranks


def prefix_ranks(words: np.ndarray, depth: int) -> np.ndarray:
    """The rank of each suffix by its first `depth` words; suffixes that share them have equal ranks."""
    ranks, done = words, 1
    while done < depth:
        step = min(done, depth - done)
        ranks, done = _joined(ranks, ranks, step), done + step
    return ranks


class WaveletMatrix:
    """Counts of each number in any prefix of a sequence of small numbers."""

    def __init__(self, sequence: np.ndarray, largest: int):
        self.levels = []
        for digit in reversed(range(max(largest.bit_length(), 1))):
            ones = (sequence >> digit) & 1 == 1
            padded = np.zeros((len(ones) // 64 + 1) * 64, np.uint8)
            padded[:len(ones)] = ones
            bits = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            self.levels.append((digit, bits, before, len(ones) - int(ones.sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        numbers = np.arange(largest + 1)
        self.origin = self._descend(numbers, np.zeros_like(numbers))

    def _descend(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        for digit, bits, before, zeros in self.levels:
            cell = place >> 6
            mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[cell] + np.bitwise_count(bits[cell] & mask)
            place = np.where((number >> digit) & 1, zeros + ones, place - ones)
        return place

    def rank(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often `number` occurs before `place`."""
        return self._descend(number, place) - self.origin[number]


class PhraseIndex:
    """FM-index of passages for phrases of up to `depth` words.

    `words` holds the passages end to end, each followed by a 0, which no word equals.
    `owners` gives a number for each word; `least_owner` finds the smallest one among
    the occurrences of a phrase of `depth` words.
    """

    def __init__(self, words: np.ndarray, owners: np.ndarray, depth: int):
        self.depth = depth
        self.symbols, coded = np.unique(words, return_inverse=True)
        coded = coded.astype(np.int64)
        shorter = prefix_ranks(coded, depth - 1)
        full = _joined(shorter, coded, depth - 1)
        # Sorting by the first `depth` words is enough: phrases are no longer.
        order = np.argsort(full, kind="stable") if len(full) > _LOW else np.sort((full << _BITS) | np.arange(len(full))) & _LOW
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(coded, minlength=len(self.symbols)))])
        self.before = WaveletMatrix(coded[order - 1], len(self.symbols) - 1)
        self.shorter_from, self.shorter_to = self._groups(shorter[order])
        first = np.flatnonzero(np.diff(full[order], prepend=-1))
        self.least = np.repeat(np.minimum.reduceat(owners[order], first), np.diff(np.append(first, len(order))))

    @staticmethod
    def _groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix, where the suffixes of equal rank begin and end."""
        first = np.flatnonzero(np.diff(ranks, prepend=-1))
        end = np.append(first[1:], len(ranks))
        return np.repeat(first, end - first), np.repeat(end, end - first)

    def code(self, words: np.ndarray) -> np.ndarray:
        """The index's numbers of words, all of which it must hold."""
        return np.searchsorted(self.symbols, words)

    def extend(self, low: np.ndarray, high: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals of phrases with one more word on their left."""
        ranks = self.before.rank(np.concatenate([word, word]), np.concatenate([low, high]))
        start = self.starts[word]
        return start + ranks[:len(low)], start + ranks[len(low):]

    def least_owners(self, words: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The least owner of each window of `depth` words of some passages of this index.

        A passage's last window ends before `ends` and it has `counts` of them, all in
        `words`. Each row holds a passage's windows from the last to the first. From one
        window to the next, the phrase loses its last word and gains one on its left.
        """
        coded = self.code(words)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.least))
        out = np.zeros((len(ends), int(counts.max(initial=0))), np.int64)
        for step in range(1, self.depth):
            low, high = self.extend(low, high, coded[ends - step])
        active = np.arange(len(ends))
        for window in range(out.shape[1]):
            kept = counts[active] > window
            active, low, high = active[kept], low[kept], high[kept]
            if window:
                low, high = self.shorter_from[low], self.shorter_to[low]
            low, high = self.extend(low, high, coded[ends[active] - self.depth - window])
            out[active, window] = self.least[low]
        return out
