"""Links between documents and between vectors, against all pairs compared one by one."""

import itertools
import random
import re

import numpy as np
import pytest

from attriscope.llm import jaccard, lattice
from attriscope.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def classes(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def edited_texts():
    draw = random.Random(7)
    texts = [None, "", " \n\t", "one", "One", "one two", "Ä ä", "ä ä", "\u00a0"]
    for length in (9, 10, 11, 12, 18, 20, 21, 30, 60, 150, 400, 2000):
        base = [f"w{draw.randrange(10**6)}" for _ in range(length)]
        for edits in (0, 0, 1, 1, 2, 4, length // 20, length // 10):
            copy = list(base)
            for _ in range(edits):
                at = draw.randrange(len(copy))
                copy[at:at + 1] = draw.choice([[], ["new"], [copy[at], "more"]])
            texts.append("  ".join(copy))
    return texts


@pytest.mark.parametrize("n, percent", [(3, 90), (1, 90), (5, 80), (1, 80)])
def test_documents_link_as_all_pairs_tell(documents, n, percent):
    texts = edited_texts()
    sets = [shingles(t, n) for t in texts]
    linked = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = classes(range(len(texts)), linked)
    rows = jaccard.link_documents(documents(texts), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} \
        == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_one_document_of_each_group_stays(documents):
    texts = ["a b c d e f g", "A b c d e f g", "something else", None, ""]
    docs = documents(texts).withColumnRenamed("lang", "component_id")
    kept = jaccard.drop_near_copies(docs)
    assert kept.columns.count("component_id") == 1
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert jaccard.drop_near_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (5, "A b c d e f"),
            (5, "m n o p q r"), (None, "s t u v w x"), (9, "s t u v w x"), (8, "s t u v w x"), (None, None), (None, None)]
    kept = jaccard.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, "a b c d e f"), (None, "g h i j k l"), (5, "m n o p q r"), (8, "s t u v w x"), (None, None), (None, None)], key=str)


def test_vectors_link_as_all_pairs_tell(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((40, 32))
    near = np.concatenate([base + s * draw.standard_normal(base.shape) for s in (0, 0.05, 0.1, 0.9)])
    rows = [[float(x) for x in v] for v in near]
    rows += [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    unit = near / np.linalg.norm(near, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    label = classes(range(len(rows)), np.argwhere(np.triu(close, 1)).tolist())
    found = {r.vec_id: r for r in lattice.link_vectors(table).collect()}
    assert len(found) == len(rows)
    assert [found[i].component_id for i in range(len(rows))] == [label[i] for i in range(len(rows))]
    assert [found[i].n_links for i in range(len(near))] == (close.sum(1) - 1).tolist()
    assert lattice.link_vectors(table.limit(0)).count() == 0


def test_vectors_just_above_the_threshold_link(spark):
    draw = np.random.default_rng(5)
    base, other = draw.standard_normal((2, 2000, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    other -= (other * base).sum(1)[:, None] * base
    other /= np.linalg.norm(other, axis=1)[:, None]
    cosine = draw.uniform(0.9001, 0.92, (2000, 1))
    rows = np.concatenate([base, cosine * base + np.sqrt(1 - cosine ** 2) * other])
    close = rows @ rows.T >= 0.9
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<float>")
    found = sum(r.n_links for r in lattice.link_vectors(table).collect())
    assert 0.998 * (close.sum() - len(rows)) <= found <= close.sum() - len(rows)


def test_each_pair_of_a_large_group_counts_once(spark):
    draw = np.random.default_rng(4)
    rows = (np.ones(16) + 0.01 * draw.standard_normal((1300, 16))).tolist()
    found = lattice.link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(1299, 0)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200), (7, 3), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} \
        == {(i, 0) for i in range(51)} | {(i, 100) for i in range(100, 140)}
