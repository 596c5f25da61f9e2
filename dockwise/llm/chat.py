"""Conversations as training text with a loss mask.

A conversation is rendered whole and encoded once, with the offsets of each
token. The loss mask comes from intersecting the sorted text spans of the
trained turns with the token spans by binary search. Markers are special
tokens of their own, so no token reaches from a marker into a text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from dockwise.llm.common import not_null, small_batches

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that steer a model in common chat templates; "<|" opens every marker used here.
CONTROL = ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ESCAPED = re.compile("|".join(map(re.escape, ("\\", *CONTROL))))
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
SCHEMA = "formatted string, input_ids array<int>, starts array<int>, ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """Break control strings with a backslash after their first character; double backslashes."""
    return _ESCAPED.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\)|\\", lambda m: m[1] or "", text)


def render(turns: Sequence[tuple[str, str]], trained: Sequence[str]) -> tuple[str, np.ndarray]:
    """The text of a conversation and the [start, end) spans of its trained turns' texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role in trained:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def masked_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """All text under the loss mask, unescaped. Tokens that share a character give it once."""
    starts, ends = starts[mask], ends[mask]
    if not len(starts):
        return ""
    before = np.concatenate([[0], np.maximum.accumulate(ends)[:-1]])
    return unescape("".join(formatted[a:b] for a, b in zip(np.maximum(starts, before).tolist(), ends.tolist())))


def token_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token [start, end) overlaps one of the sorted, disjoint ``spans``."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    last = np.searchsorted(spans[:, 0], ends) - 1  # the last span that begins before the token's end
    return (last >= 0) & (spans[last, 1] > starts)


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(x, normalized=False) for x in (TURN, TEXT, END)])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None,
                         trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """Render and encode every conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, the ``formatted`` text, ``input_ids``, each token's
    ``starts`` and ``ends`` in the text and its ``loss_mask``. Rows go by turn;
    equal turns by role, then text; null turns come first. Null roles and texts
    are empty, and rows without a conv_id form one conversation. Repeated rows
    are turns of their own. Other columns are not read.
    """
    small_batches(turns.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    said = F.struct("turn", not_null(F.col("role")).alias("role"), not_null(F.col("text")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    ints = pa.list_(pa.int32())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            rows: list[tuple] = []
            for said in batch.column(1):
                text, spans = render([(t["role"], t["text"]) for t in said.as_py()], trained)
                found = tokenizer.encode(text, add_special_tokens=False)
                starts, ends = np.array(found.offsets, np.int32).reshape(-1, 2).T
                rows.append((text, np.array(found.ids, np.int32), starts, ends, token_mask(starts, ends, spans)))
            kinds = (pa.string(), ints, ints, ints, pa.list_(pa.bool_()))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *names])

    names = [part.split()[0] for part in SCHEMA.split(", ")]
    return whole.mapInArrow(encode, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {SCHEMA}")
