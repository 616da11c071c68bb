"""Word sequences that earlier documents already hold, found through FM-indexes.

Every window of some words has a seed, the three words in it that hash lowest, so equal
windows have equal seeds. Neighbouring windows with one seed make a passage. Passages whose
seed occurs once hold nothing that repeats. All others are reduced to distinct ones and
dealt by seed to shards. Each shard has an FM-index of its own, through which its passages
are streamed to find the first document with each of their windows.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.folders import discard, keep
from .fm_index import PhraseIndex
from .tiles import whole_tiles
from .words import CASED, byte_runs, inside, mix, text_bytes, text_slices, windows, word_hashes, word_starts

SEED_WORDS = 3
# Distinct passages of one seed that an index holds; those of a more frequent seed are dealt to several.
SEED_PASSAGES = 50_000
# A key with more than this share of all rows is broadcast, so there are at most as many of them.
FREQUENT_KEYS = 10_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def seeded_passages(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first word, windows, seed, hash of the words) of all passages of some texts' words."""
    start, text = inside(bounds, length)
    span = length - SEED_WORDS + 1
    if not len(start):
        return text, start, start, start.astype(np.uint64), start.astype(np.uint64)
    grams = windows(words, list(range(SEED_WORDS)))
    lowest = np.lib.stride_tricks.sliding_window_view(grams, span).min(1)[start]
    new = np.flatnonzero((np.diff(lowest, prepend=lowest[0]) != 0) | (np.diff(text, prepend=-1) != 0))
    # A seed that repeats within its own text would make endless passages.
    run = np.arange(len(start)) - np.repeat(new, np.diff(np.append(new, len(start))))
    new = np.flatnonzero(run % span == 0)
    count = np.diff(np.append(new, len(start)))
    first = start[new]
    up, down = _powers(int(_BASE), len(words)), _powers(pow(int(_BASE), -1, 1 << 64), len(words))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words) * up)])
    whole = (sums[first + count + length - 1] - sums[first]) * down[first]
    return text[new], first - bounds[:-1][text[new]], count, lowest[new], mix(whole + count.astype(np.uint64))


def join_frequent(rows: DataFrame, table: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of `rows` with a table that has one row for each key.

    `count` tells how many rows a key has. Keys of very many rows are few, so their part of the
    table is broadcast and those rows stay where they are; only the others are shuffled.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * FREQUENT_KEYS > total + FREQUENT_KEYS * 100
    few, many = table.where(frequent), table.where(~frequent)
    return rows.join(F.broadcast(few), keys).unionByName(
        rows.join(F.broadcast(few.select(*keys)), keys, "left_anti").join(many, keys))


def removed_windows(texts: DataFrame, length: int, seed_passages: int = SEED_PASSAGES) -> DataFrame:
    """(doc_id, version, starts) of windows that a document with a smaller doc_id holds, too.

    Takes (doc_id, version, text) rows, where doc_id and version tell texts apart. `starts` are
    the places of the windows' first words; a text may have several rows of them.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                text, first, count, seed, content = seeded_passages(*word_hashes(part.column("text"), CASED), length)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(text)), part.column("version").take(pa.array(text)),
                    pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(seed.view(np.int64)), pa.array(content.view(np.int64))],
                    names=["doc_id", "version", "first", "windows", "seed", "content"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                lists = part.column("passages")
                text, passage = np.repeat(np.arange(len(lists)), pc.list_value_length(lists)), lists.flatten()
                first, count = (passage.field(i).to_numpy() for i in (5, 6))
                raw, offsets = text_bytes(part.column("text"))
                starts = word_starts(raw, offsets)
                word = np.searchsorted(starts, offsets[text]) + first
                start = starts[word]
                end = np.minimum(np.append(starts, len(raw))[word + count + length - 1], offsets[text + 1])
                yield pa.RecordBatch.from_arrays(
                    [*passage.flatten()[:5], part.column("doc_id").take(pa.array(text)), byte_runs(raw, start, end)],
                    names=["tile", "seed", "content", "rows", "split", "owner", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_tiles(batches):
            words, bounds = word_hashes(table.column("words").combine_chunks().cast(pa.string()), CASED)
            sizes = np.diff(bounds)
            ends = np.cumsum(sizes + 1) - 1
            text = np.zeros(len(words) + len(sizes), np.uint64)
            text[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)] = words | np.uint64(1)
            index = PhraseIndex(text, np.repeat(table.column("owner").to_numpy(), sizes + 1), length)
            count = sizes - length + 1
            least = index.least_owners(text, ends, count)[:, ::-1]
            inner = np.arange(least.shape[1]) >= least.shape[1] - count[:, None]
            offsets = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
            marks = np.zeros(offsets[-1], np.int64)
            if pc.any(table.column("split")).as_py():
                marks = windows(words, list(range(length)))[inside(bounds, length)[0]].view(np.int64)
            yield pa.RecordBatch.from_arrays([
                *[table.column(c).combine_chunks() for c in ("seed", "content", "rows", "split")],
                pa.ListArray.from_arrays(offsets, least[inner]), pa.ListArray.from_arrays(offsets, marks)],
                names=["seed", "content", "rows", "split", "owners", "marks"])

    found = keep(texts.mapInArrow(
        find, "doc_id long, version long, first int, windows int, seed long, content long"), "passages")
    seeds = keep(found.groupBy("seed").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), "seeds")
    repeated = keep(join_frequent(found, seeds, ["seed"], "rows").drop("rows"), "repeated")
    discard(found, seeds)
    distinct = keep(repeated.groupBy("seed", "content").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct("doc_id", "version", "first", "windows")).alias("one")), "distinct")

    crowded = distinct.groupBy("seed").agg(F.ceil(F.count(F.lit(1)) / seed_passages).alias("shards")).where("shards > 1")
    dealt = distinct.join(crowded, "seed", "left").select(
        "one.*", F.struct(F.xxhash64("seed", F.pmod("content", F.coalesce("shards", F.lit(1)))).alias("tile"), "seed",
                          "content", "rows", F.col("shards").isNotNull().alias("split"), "one.first", "one.windows").alias("passage"))
    by_text = dealt.groupBy("doc_id", "version").agg(F.collect_list("passage").alias("passages"))
    # Written before it is dealt, so that the texts and the passages aren't in a shuffle at the same time.
    taken = keep(texts.join(by_text, ["doc_id", "version"]).mapInArrow(
        cut, "tile long, seed long, content long, rows long, split boolean, owner long, words binary"), "taken")
    discard(distinct)
    searched = keep(taken.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        search, "seed long, content long, rows long, split boolean, owners array<long>, marks array<long>"), "searched")
    discard(taken)

    # Shards that share a seed know only their own passages: the least owner of all counts.
    halves = searched.where("split").select("seed", "content", "rows", F.posexplode(F.arrays_zip("marks", "owners"))) \
        .select("seed", "content", F.col("rows").alias("copies"), "pos", "col.marks", "col.owners")
    least = halves.groupBy("marks").agg(F.min("owners").alias("owner"), F.count(F.lit(1)).alias("rows"))
    joined = join_frequent(halves, least, ["marks"], "rows").groupBy("seed", "content").agg(
        F.first("copies").alias("rows"),
        F.transform(F.sort_array(F.collect_set(F.struct("pos", "owner"))), lambda w: w["owner"]).alias("owners"))
    owners = searched.where("not split").select("seed", "content", "rows", "owners").unionByName(joined)
    starts = F.expr("filter(transform(owners, (owner, i) -> if(owner < doc_id, first + i, null)), s -> s is not null)")
    return join_frequent(repeated, owners, ["seed", "content"], "rows") \
        .select("doc_id", "version", starts.alias("starts")).where(F.size("starts") > 0)


def cut_known_words(docs: DataFrame, length: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) after cutting what earlier documents hold.

    A word goes if it lies in `length` consecutive words that also follow one another in a
    document with a smaller doc_id. Words are runs of other characters than spaces and
    \\t \\n \\v \\f \\r; case counts. kept_sha256 is the digest of the words that stay, joined by single
    spaces. Null texts are empty, and texts of fewer than `length` words stay whole. Rows
    with one doc_id don't affect one another, and a row without any counts as the last.
    Other columns are ignored; an empty table gives an empty table.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"),
                        F.coalesce(F.crc32("text"), F.lit(0)).alias("version"), "text")
    removed = removed_windows(texts.where("text is not null"), length).groupBy("doc_id", "version") \
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                words, starts = (batch.column("text")[row].as_py() or "").encode().split(), batch.column("starts")[row].values
                gone = np.zeros(len(words) + 1, np.int64)
                if starts is not None:
                    starts = np.unique(starts)
                    gone[starts] += 1
                    gone[starts + length] -= 1
                    gone = np.cumsum(gone)
                    words = list(itertools.compress(words, gone[:-1] == 0))
                out.append((len(gone) - 1, len(gone) - 1 - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
            columns = zip(*out, strict=True) if out else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, kind) for x, kind in zip(
                    columns, [pa.int64(), pa.int64(), pa.string()], strict=True)]],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return texts.join(removed, ["doc_id", "version"], "left").select("doc_id", "text", "starts") \
        .mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string") \
        .withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))
