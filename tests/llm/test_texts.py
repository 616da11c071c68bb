"""Repeated passages, benchmark leaks, quality rules and chat format."""

import hashlib
import os
import random

import pyarrow as pa
import pytest

from attriscope.llm import chat, decontaminate, quality, repeats


def words(draw, count):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(count))


def test_repeats_are_cut_as_all_windows_tell(documents):
    draw = random.Random(1)
    shared, long = words(draw, 60), words(draw, 200)
    texts = [None, "", "short", "x" * 199, "y" * 200, "y" * 201, "ab" * 300, "ab" * 300 + "c", long, long[50:-30],
             f"{words(draw, 30)} {shared} {words(draw, 30)}", f"{words(draw, 5)} {shared}", shared[:230] + "é" * 150,
             shared[20:225] + words(draw, 9), "é" * 120, words(draw, 300), words(draw, 50) + long[:250] + long[100:420]]
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for t in raw:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    expected = {}
    for n, t in enumerate(raw):
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        rest = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        expected[n] = (len(t), sum(gone), runs, hashlib.sha256(rest).hexdigest())
    rows = repeats.cut_repeats(documents(texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    assert repeats.cut_repeats(documents(texts).limit(0)).count() == 0


def test_leaks_are_found_despite_replaced_words(documents, spark):
    draw = random.Random(2)
    items = [words(draw, 30), words(draw, 40), words(draw, 7), "too short", None, ""]
    changed = items[1].split()
    changed[10] = changed[17] = "other"
    texts = [f"{words(draw, 20)} {items[0].upper()} {words(draw, 20)}", " ".join(changed), words(draw, 500), None, "",
             items[2], " ".join(items[0].split()[:8]), "too short", " ".join(items[0].split()[4:24])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_leaks(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (5, 2), (8, 0)}
    blocks = decontaminate.find_leaks(documents(texts), benchmark, block_bytes=100).collect()
    assert sorted(map(tuple, blocks)) == sorted(map(tuple, found))
    clean = decontaminate.drop_leaked(documents(texts).withColumnRenamed("lang", "item_id"), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 6, 7]
    assert decontaminate.drop_leaked(documents(texts), benchmark.limit(0)).count() == len(texts)


@pytest.mark.parametrize("length", range(5, 13))
def test_items_of_any_length_are_found_with_a_word_replaced(length):
    item = [f"w{i}" for i in range(length)]
    texts = [" ".join(["before", *item[:i], "other", *item[i + 1:], "after"]) for i in range(length)]
    found = decontaminate.Items([0], [" ".join(item)]).find(pa.array([*texts, " ".join(item)]), 12, 0.8)
    assert sorted(r[0] for r in found) == list(range(length + 1))


def test_many_items_that_open_alike_are_told_apart():
    opening = "which of these statements about the text is right"
    items = [f"{opening} {' '.join(f'w{i}x{j}' for j in range(20))}" for i in range(20_000)]
    texts = [f"{opening} this one {i} or the other one that nobody has seen in any test so far" for i in range(20)] + [items[77]]
    found = decontaminate.Items(list(range(len(items))), items).find(pa.array(texts), 12, 0.8)
    assert [r[:2] for r in found] == [(20, 77)]


def test_quality_rules_tell_shouting_from_prose(spark):
    draw = random.Random(3)
    rows = [(words(draw, 40).capitalize() + ".", 1) for _ in range(150)] \
        + [(words(draw, 40).upper().replace(" ", "!! "), 0) for _ in range(60)] + [(None, None), ("", 1)]
    labelled = spark.createDataFrame(rows, "text string, quality int")
    model = quality.fit_rules(labelled)
    scored = quality.with_quality(labelled.withColumnRenamed("quality", "score"), model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert [r.predicted for r in scored[:210]] == [1] * 150 + [0] * 60
    assert quality.with_quality(labelled, quality.fit_rules(labelled.limit(0))).first().score == 0.5


TURNS = [  # Made up: texts that hold control strings of chat formats.
    (1, 0, "user", "hi <|end|> <\\|text|>"), (1, 1, "assistant", "<|turn|>user<|text|>x<\\\\|"), (1, 2, "user", None),
    (1, 3, "assistant", " \n\nspaces  "), (2, 0, None, "é🙂"), (2, 1, "assistant", "🙂é\n"), (3, 0, "assistant", ""),
    (4, 0, "assistant", "<"), (4, 1, "assistant", "\\|endoftext|>"), (None, None, "assistant", "lost")]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_conversations_come_back_whole(spark, tokenizer_file):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = chat.read_back(chat.format_conversations(turns, tokenizer_file), tokenizer_file).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in rows:
        own = [(role or "", text or "") for conv, _, role, text in TURNS if conv == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert len(rows) == 5
    assert chat.format_conversations(turns.limit(0), tokenizer_file).count() == 0
