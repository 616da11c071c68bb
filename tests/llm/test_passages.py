import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from attriscope.llm import passages
from attriscope.llm.fm_index import PhraseIndex
from attriscope.llm.words import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_index_finds_the_least_owner_of_every_phrase():
    draw = np.random.default_rng(0)
    texts = [draw.integers(1, 4, draw.integers(5, 12)).astype(np.uint64) for _ in range(300)]
    owners = draw.integers(0, 1000, len(texts))
    words = np.concatenate([np.append(t, np.uint64(0)) for t in texts])
    index = PhraseIndex(words, np.repeat(owners, [len(t) + 1 for t in texts]), 5)
    found = index.least_owners(words, np.cumsum([len(t) + 1 for t in texts]) - 1,
                               np.array([len(t) - 4 for t in texts]))
    least = {}
    for text, owner in zip(texts, owners, strict=True):
        for at in range(len(text) - 4):
            phrase = tuple(text[at:at + 5])
            least[phrase] = min(owner, least.get(phrase, owner))
    for row, text in enumerate(texts):
        for at in range(len(text) - 4):
            assert found[row, len(text) - 5 - at] == least[tuple(text[at:at + 5])]


def expected(rows, length):
    least = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for at in range(len(words) - length + 1):
            phrase = tuple(words[at:at + length])
            least[phrase] = min(doc_id, least.get(phrase, doc_id))
    out = []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = {at + k for at in range(len(words) - length + 1) if least[tuple(words[at:at + length])] < doc_id
                for k in range(length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("seed_passages", [50_000, 3])
def test_known_words_are_cut_as_all_windows_tell(spark, monkeypatch, seed_passages):
    draw = random.Random(3)
    shared = [" ".join(f"s{draw.randrange(500)}" for _ in range(n)) for n in (13, 14, 40, 200)]
    texts = [None, "", " \n", "one", "a " * 12, "a " * 13, "a " * 14, "a " * 300, "a b " * 90, "A b " * 90, "ä b " * 20]
    for _ in range(120):
        parts = [" ".join(f"w{draw.randrange(3000)}" for _ in range(draw.randrange(30))) for _ in range(3)]
        texts.append("\t ".join([parts[0], draw.choice(shared), parts[1], draw.choice(shared), parts[2]]))
    texts += texts[20:30]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    # Two texts with one doc_id, which don't affect one another.
    rows += [(5000, shared[2] + " x"), (5000, shared[2] + " y"), (5000, shared[2] + " y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    monkeypatch.setattr(passages.removed_windows, "__defaults__", (seed_passages,))
    assert sorted(map(tuple, passages.cut_known_words(frame).collect())) == expected(rows, 13)


def test_documents_without_an_id_come_last(spark):
    text = " ".join(map(str, range(20)))
    rows = spark.createDataFrame([(None, text), (7, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in passages.cut_known_words(rows).collect()} == {None: 20, 7: 0}
    assert passages.cut_known_words(rows.limit(0)).count() == 0


def test_a_very_long_word_leaves_other_words_alone():
    alone, _ = word_hashes(pa.array(["one two"]))
    beside, _ = word_hashes(pa.array(["one two", "x" * 9000]))
    assert alone.tolist() == beside[:2].tolist()
