"""Conversations as training text, with a loss mask that covers the assistant's words only.

A conversation is rendered as a whole and encoded once. Turn spans and token
offsets are both sorted, so binary search finds the tokens of each assistant text.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
FORMATTED = "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>"
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Break control strings: `<|` gets a backslash between, `<\\|` one more, and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation of (role, text) and the spans of the assistant's texts."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant" and body:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


@functools.cache
def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, with the turn marks as tokens of their own."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
    return tokenizer


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens whose (start, end) offsets meet one of the spans."""
    mask = np.zeros(len(offsets), bool)
    for start, end in spans:
        mask[np.searchsorted(offsets[:, 1], start, "right"):np.searchsorted(offsets[:, 0], end, "left")] = True
    return mask


def learned_texts(tokenizer: Tokenizer, token_ids: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the mask, decoded from the tokens, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [unescape(tokenizer.decode(token_ids[a:b].tolist(), skip_special_tokens=False))
            for a, b in edges.reshape(-1, 2)]


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """(conv_id, formatted, token_ids, loss_mask) for each conversation.

    Needs conv_id, turn, role and text; other columns are ignored. Turns are ordered
    by turn, ties by role and text, nulls first; repeated rows stay. A null role or
    text is empty. Rows with a null conv_id form one conversation. An empty table
    gives an empty table. `tokenizer_file` is a byte-level tokenizer's JSON file on
    the driver; its content is sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = turns.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                rendered = [render([(t["role"] or "", t["text"] or "") for t in r["turns"]]) for r in rows]
                encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                masks = [loss_mask(np.array(e.offsets).reshape(-1, 2), spans)
                         for e, (_, spans) in zip(encoded, rendered, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["conv_id"] for r in rows], pa.int64()), pa.array([text for text, _ in rendered]),
                    pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                    pa.array([m.tolist() for m in masks], pa.list_(pa.bool_()))],
                    names=["conv_id", "formatted", "token_ids", "loss_mask"])

    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """What formatted conversations hold, to check them against their source.

    Returns conv_id; n_turns and turns_sha256 (of role, newline, text, newline for
    each turn) from the formatted text; loss_chars and loss_sha256 of all text under
    the loss mask, decoded from the tokens; and formatted_chars.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = formatted.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                conv_id, text, ids, mask = (batch.column(c)[row] for c in batch.schema.names)
                turns = parse(text.as_py())
                learned = "".join(learned_texts(tokenizer, ids.values.to_numpy(),
                                                mask.values.to_numpy(zero_copy_only=False)))
                out.append({
                    "conv_id": conv_id.as_py(), "n_turns": len(turns),
                    "turns_sha256": _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                    "loss_chars": len(learned), "loss_sha256": _sha256(learned), "formatted_chars": len(text.as_py())})
            yield pa.RecordBatch.from_pylist(out, DIGESTS)

    return formatted.select("conv_id", "formatted", "token_ids", "loss_mask").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
             " formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
