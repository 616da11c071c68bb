"""Phrases whose words occur together far more often than apart, counted in suffix trees.

Every word of a text starts a suffix, of which the first four words matter. Suffixes are
dealt by their first two words to groups that fit into a task's memory. Each group builds
its own part of the corpus's suffix tree, cut off at a depth of four words: sorted suffixes
are the leaves, and a phrase occurs as often as the leaves below its node add up to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.folders import discard, keep
from .words import BYTE_VALUES, IS_SPACE, byte_runs, hash_words, mix, text_bytes, text_slices, word_starts

DEPTH = 4
# Suffixes whose subtree one task builds, about 100 bytes each.
GROUP_SUFFIXES = 2_000_000
# Suffixes that a task sorts and counts before it passes them on.
BATCH_SUFFIXES = 1_000_000
# Groups that a task passes on at once.
BATCH_GROUPS = 16
# The most frequent words have numbers that all tasks know: 16 MB of hashes at most.
NUMBERED_WORDS = 1 << 21
# Suffixes of a group: five rows of numbers, for their four words (0: none) and their copies. `words` are those
# without a common number, which follow the common ones.
_SUFFIXES = "group long, size long, words binary, suffixes binary"

# What each byte counts as: capitals as small letters, and all that ends a piece as a line break.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[ord(c) for c in ".,;:!?\v\f\r"]] = 10
_VALUES = BYTE_VALUES.copy()
_VALUES[IS_SPACE] = 0


def marked_words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """(bytes, word starts, word hashes, pieces, texts) of a batch of (lang, salt, text) rows.

    The salt, which differs between languages, becomes part of the hashes, so that equal words of
    two languages are two words. `pieces` and `texts` tell where each word stands.
    """
    raw, offsets = text_bytes(batch.column("text"))
    raw = PLAIN[raw]
    starts = word_starts(raw, offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(raw == 10)[starts] + text
    salt = batch.column("salt").to_numpy().view(np.uint64)[text]
    return raw, starts, mix(hash_words(raw, starts, _VALUES) + salt), piece, text


def _numbered(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words in the order in which they first occur, and the number of each word."""
    coded = pa.array(words).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, lang, spelling, copies): each word of each language with its hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                raw, starts, words, _, text = marked_words(part)
                found, numbers = _numbered(words)
                first = np.flatnonzero(np.diff(np.maximum.accumulate(numbers), prepend=-1))
                copies = np.bincount(numbers, minlength=len(found))
                ends = np.append(np.flatnonzero(IS_SPACE[raw]), len(raw))
                # The next space, or the next text's first word where no space is between them.
                end = np.minimum(ends[np.searchsorted(ends, starts[first])], text_bytes(part.column("text"))[1][text[first] + 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.view(np.int64)), part.column("lang").take(pa.array(text[first])),
                    byte_runs(raw, starts[first], end).cast(pa.string()), pa.array(copies)],
                    names=["word", "lang", "spelling", "copies"])

    return texts.mapInArrow(count, "word long, lang string, spelling string, copies long") \
        .groupBy("word", "lang", "spelling").agg(F.sum("copies").alias("copies"))


def _distinct(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct suffixes, given with their copies as the last row, and the sums of these."""
    high, low = (suffixes[k].astype(np.int64) << 31 | suffixes[k + 1] for k in (0, 2))
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.flatnonzero((np.diff(high, prepend=-1) != 0) | (np.diff(low, prepend=-1) != 0))
    copies = np.add.reduceat(suffixes[-1][order], new, dtype=np.int64) if len(new) else np.empty(0, np.int64)
    return suffixes[:-1, order[new]], copies


def _by_group(group: np.ndarray, common: int, words: np.ndarray, suffixes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Suffixes as one row for each group. Numbers above `common` are places in `words`."""
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=group[order[:1]] - 1))
    ends, out = np.append(starts[1:], len(group)), []
    for start, end in zip(starts, ends, strict=True):
        own = suffixes[:, order[start:end]]
        other = own[:-1] > common
        used, numbers = np.unique(own[:-1][other], return_inverse=True)
        own[:-1][other] = common + 1 + numbers
        # One byte of all numbers after another: most high bytes are 0, which compresses well.
        planes = np.ascontiguousarray(own.astype("<i4")).view(np.uint8).reshape(-1, 4).T
        out.append((int(group[order[start]]), end - start, words[used - common - 1].tobytes(), planes.tobytes()))
        if len(out) == BATCH_GROUPS or end == len(group):
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                zip(*out, strict=True), [pa.int64(), pa.int64(), pa.binary(), pa.binary()], strict=True)],
                names=["group", "size", "words", "suffixes"])
            out = []


def _read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, suffixes) of each row."""
    for words, suffixes in zip(batch.column("words"), batch.column("suffixes"), strict=True):
        planes = np.frombuffer(suffixes.as_buffer(), np.uint8).reshape(4, -1)
        yield np.frombuffer(words.as_buffer(), np.uint64), \
            np.ascontiguousarray(planes.T).view("<i4").reshape(DEPTH + 1, -1)


def frequent_words(words: DataFrame, least: int, most: int) -> tuple[np.ndarray, bool]:
    """Hashes of the words with `least` copies or more, and whether these are all: at most `most` are returned."""
    found = words.where(F.col("copies") >= least).orderBy(F.col("copies").desc()).select("word").limit(most + 1).toPandas()
    hashes = found["word"].to_numpy(np.int64).view(np.uint64) | np.uint64(1)
    return np.unique(hashes[:most]), len(hashes) <= most


def grouped_suffixes(texts: DataFrame, known: np.ndarray, complete: bool, groups: int) -> DataFrame:
    """The distinct suffixes of two words or more, dealt to groups by their first two words.

    If `known` holds all frequent words, a suffix ends before any other, as no phrase goes beyond it.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, _, words, piece, _ = marked_words(part)
                # Pieces are kept apart by a word that is none.
                ends = np.flatnonzero(np.diff(piece, append=-1)) + 1
                waiting.append(np.insert(words | np.uint64(1), ends, np.uint64(0)))
                size += len(waiting[-1])
                if size >= BATCH_SUFFIXES:
                    yield from suffixes(np.concatenate(waiting))
                    waiting, size = [], 0
        if size:
            yield from suffixes(np.concatenate(waiting))

    def suffixes(stream: np.ndarray) -> Iterator[pa.RecordBatch]:
        words, numbers = _numbered(stream)
        place = np.searchsorted(known, words)
        common = np.append(known, np.uint64(0))[place] == words
        other = ~common & (words > 0) & (not complete)
        code = np.where(common & (words > 0), place + 1, 0)
        code[other] = len(known) + 1 + np.arange(other.sum())
        hashes = np.concatenate([np.zeros(1, np.uint64), known, words[other]])
        numbers = np.append(code[numbers], np.zeros(DEPTH, np.int64)).astype(np.int32)
        columns = np.stack([numbers[k:len(numbers) - DEPTH + k] for k in range(DEPTH)] + [np.ones(len(stream), np.int32)])
        for k in range(1, DEPTH):
            columns[k][columns[k - 1] == 0] = 0
        columns, copies = _distinct(columns[:, columns[1] > 0])
        prefix = mix(hashes[columns[0]] * np.uint64(3) + mix(hashes[columns[1]]))
        yield from _by_group((prefix % np.uint64(groups)).astype(np.int64), len(known), words[other],
                             np.vstack([columns, copies.astype(np.int32)]))

    return texts.mapInArrow(collect, _SUFFIXES)


def phrase_counts(suffixes: DataFrame, known: np.ndarray, least: int, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(phrase, copies) of all phrases of 2 to 4 words that occur at least `least` times."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, parts, (words, own) in zip(batch.column("group").to_pylist(), batch.column("parts").to_pylist(),
                                                  _read(batch), strict=True):
                hashes, hashed = np.concatenate([np.zeros(1, np.uint64), known, words]), np.zeros(own.shape[1], np.uint64)
                for column in own[:-1]:
                    hashed = mix(hashed * np.uint64(3) + hashes[column])
                # Negative numbers mark groups that hold only some of a phrase's suffixes.
                yield from _by_group(-2 - (group * (1 << 20) + (hashed % np.uint64(parts)).astype(np.int64)),
                                     len(known), words, own)

    def subtree(key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part for batch in rows for part in _read(batch)]
        others = np.unique(np.concatenate([words for words, _ in parts]))
        for words, own in parts:
            above = own[:-1] > len(known)
            own[:-1][above] = len(known) + 1 + np.searchsorted(others, words)[own[:-1][above] - len(known) - 1]
        leaves, copies = _distinct(np.concatenate([own for _, own in parts], 1))
        hashes = np.concatenate([np.zeros(1, np.uint64), known, others]).view(np.int64)
        new = np.diff(leaves[0], prepend=-1) != 0
        for depth in range(2, DEPTH + 1):
            new |= np.diff(leaves[depth - 1], prepend=-1) != 0
            node = np.flatnonzero(new)
            counts = np.add.reduceat(copies, node)
            kept = (leaves[depth - 1][node] > 0) & ((counts >= least) | (key[0].as_py() < 0))
            phrases = hashes[leaves[:depth, node[kept]].T]
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(np.arange(len(phrases) + 1, dtype=np.int32) * depth, phrases.ravel()),
                pa.array(counts[kept])], names=["phrase", "copies"])

    sizes = suffixes.groupBy("group").agg(F.ceil(F.sum("size") / group_suffixes).alias("parts")).where("parts > 1")
    if not sizes.isEmpty():
        large = suffixes.join(F.broadcast(sizes), "group").mapInArrow(deal, _SUFFIXES)
        suffixes = suffixes.join(F.broadcast(sizes), "group", "left_anti").unionByName(large)
    counted = suffixes.groupBy("group").applyInArrow(subtree, "phrase array<long>, copies long")
    return counted.groupBy("phrase").agg(F.sum("copies").alias("copies")).where(F.col("copies") >= least)


def _cut(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add l, r and score of each phrase's weakest cut."""
    parts = keep(phrases.where(F.size("phrase") < DEPTH).select(F.col("phrase").alias("part"), F.col("copies").alias("n"))
                 .unionByName(words.select(F.array("word").alias("part"), F.col("copies").alias("n"))), "parts")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1))).select(
        "phrase", "copies", "k", F.slice("phrase", F.lit(1), F.col("k")).alias("left"),
        F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("right"))
    scored = cuts.join(parts.select(F.col("part").alias("left"), F.col("n").alias("l")), "left") \
        .join(parts.select(F.col("part").alias("right"), F.col("n").alias("r")), "right") \
        .withColumn("score", F.expr("cast(copies as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
    return scored.groupBy("phrase", "copies").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("phrase", F.col("copies").alias("a"), "cut.l", "cut.r", "cut.score")


def _outside_longer(phrases: DataFrame) -> DataFrame:
    """The phrases that aren't mostly a part of a longer one: at most four fifths of them lie in any."""
    inner = F.expr("""flatten(transform(sequence(2, size(phrase) - 1), length ->
        transform(sequence(1, size(phrase) - length + 1), start -> slice(phrase, start, length))))""")
    longer = phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), "a") \
        .groupBy("phrase").agg(F.max("a").alias("longer"))
    return phrases.join(longer, "phrase", "left") \
        .where(F.expr("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")).drop("longer")


def mine_collocations(docs: DataFrame, least: int = 30, most: int = 2000, group_suffixes: int = GROUP_SUFFIXES,
                      numbered_words: int = NUMBERED_WORDS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `most` best phrases of each language.

    Phrases have 2 to 4 words, occur at least `least` times (a) and don't cross any of . , ; : ! ?
    or a line break. A phrase is as good as its weakest cut into two parts, which occur l
    and r times: score = 2000000 * a div (l + r). Phrases of which four fifths or more lie in one
    longer phrase are left out. n is the number of words of the language. A-Z count as a-z.

    Needs text and lang; other columns are ignored. A null language counts as `und`, a null
    text as empty. Repeated rows count as often as they occur. An empty table gives an empty table.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), "text")
    every = keep(count_words(texts), "words")
    totals = keep(every.groupBy("lang").agg(F.sum("copies").alias("n")), "totals")
    groups = max(1, -(-(totals.agg(F.sum("n")).first()[0] or 0) // group_suffixes))
    # Suffixes tell words apart by all bits of a hash but the last.
    words = every.where(F.col("copies") >= least).withColumn("word", F.col("word").bitwiseOR(F.lit(1)))
    known, complete = frequent_words(every, least, numbered_words)
    suffixes = keep(grouped_suffixes(texts, known, complete, groups), "suffixes")
    phrases = keep(phrase_counts(suffixes, known, least, group_suffixes), "phrases")
    discard(suffixes)

    scored = keep(_outside_longer(_cut(phrases, words)), "scored")
    of_word = words.select(F.col("word").alias("start"), "lang")
    best_first = [F.col("score").desc(), F.col("a").desc()]
    by_lang = Window.partitionBy("lang")
    # Ties at the last rank stay until the phrases are spelled out.
    likely = scored.join(of_word, F.col("phrase")[0] == F.col("start")).drop("start") \
        .withColumn("rank", F.rank().over(by_lang.orderBy(*best_first))).where(F.col("rank") <= most)
    spelled = likely.select("*", F.posexplode("phrase").alias("at", "word")).join(words.select("word", "spelling"), "word") \
        .groupBy("lang", "phrase", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "spelling"))).alias("s")) \
        .withColumn("phrase", F.array_join("s.spelling", " ")).drop("s")
    ranked = spelled.withColumn("rank", F.row_number().over(by_lang.orderBy(*best_first, "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= most).join(totals, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
