"""Chat formatting: each conversation as one marked-up text, with the spans that a model learns from.

A turn reads ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. Inside roles and texts, a backslash goes between ``<`` and ``|``, and
one more where backslashes are there already. So nothing in them can pass for a
mark, and all of them can be read back. A role's line breaks are written ``<n``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from riverbed.llm.samples import once

START, MIDDLE, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
LEARNED_ROLE = "assistant"
#: Bytes of text in one output buffer; a longer conversation gets a buffer of its own.
CHUNK_BYTES = 1 << 24
#: Bytes copied by one array of indices, which is 8 times as large.
COPY_BYTES = 1 << 19

_TURN = re.compile(rb"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def _escaped(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    roles = pc.replace_substring(pc.replace_substring_regex(roles, r"<(\\*)([|n])", r"<\\\1\2"), "\n", "<n")
    return roles, pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def _plain_text(raw: bytes) -> bytes:
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", raw)


def _plain_role(raw: bytes) -> bytes:
    return re.sub(rb"<(\\*)([|n])", lambda m: b"<" + m[1][1:] + m[2] if m[1] else b"\n", raw)


def _bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each string starts in the data, with the end of the last, and the data."""
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    return at, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def pieces(ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Cut items, given where each ends, into runs of about ``size`` or a single larger item."""
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(ends)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The marked-up bytes of all turns, where each turn starts, with the end, and where each text starts."""
    n = len(roles)
    (role_at, role_data), (text_at, text_data) = _bytes_of(roles), _bytes_of(texts)
    lengths = np.stack([np.full(n, len(START)), np.diff(role_at), np.full(n, len(MIDDLE)), np.diff(text_at),
                        np.full(n, len(END))], axis=1)
    starts = np.concatenate([[0], lengths.ravel().cumsum()])
    segment = starts[:-1].reshape(n, 5)
    out = np.empty(starts[-1], np.uint8)
    for k, mark in ((0, START), (2, MIDDLE), (4, END)):
        out[segment[:, k, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for k, at, data in ((1, role_at, role_data), (3, text_at, text_data)):
        shift = segment[:, k] - at[:-1]
        for a, b in pieces(at[1:] - at[0], COPY_BYTES):
            source = np.arange(at[a], at[b])
            out[source + np.repeat(shift[a:b], lengths[a:b, k])] = data[at[a]:at[b]]
    return out, np.append(segment[:, 0], starts[-1]), segment[:, 3]


def _format_chunk(conversations: pa.ListArray) -> pa.StructArray:
    turns = conversations.flatten()
    first = np.concatenate([[0], np.cumsum(conversations.value_lengths().to_numpy())])
    plain_roles = pc.fill_null(turns.field("role").cast(pa.string()), "")
    roles, texts = _escaped(plain_roles, pc.fill_null(turns.field("text").cast(pa.string()), ""))
    out, turn_at, text_at = assemble(roles, texts)
    at = turn_at[first]
    formatted = pa.StringArray.from_buffers(len(conversations), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(out))
    learned = pc.equal(plain_roles, LEARNED_ROLE).to_numpy(zero_copy_only=False)
    lists = np.concatenate([[0], learned.cumsum()])[first].astype(np.int32)
    start = (text_at - np.repeat(at[:-1], np.diff(first)))[learned]
    length = (turn_at[1:] - len(END) - text_at)[learned]
    return pa.StructArray.from_arrays(
        [formatted, pa.ListArray.from_arrays(lists, start), pa.ListArray.from_arrays(lists, length)],
        ["formatted", "learned_start", "learned_length"])


@F.arrow_udf(StructType().add("formatted", "string").add("learned_start", ArrayType(LongType()))
             .add("learned_length", ArrayType(LongType())))
def _format(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for conversations in batches:
        size = pc.fill_null(pc.binary_length(conversations.flatten().field("text")), 0).to_numpy()
        ends = np.concatenate([[0], size.cumsum()])[np.cumsum(conversations.value_lengths().to_numpy())]
        parts = [_format_chunk(conversations.slice(a, b - a)) for a, b in pieces(ends, CHUNK_BYTES)]
        yield pa.concat_arrays(parts) if parts else _format_chunk(conversations)


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: ``key``, ``formatted``, ``learned_start``, ``learned_length``.

    The two lists give, in bytes of ``formatted``, the texts of the turns by
    ``assistant``: what a loss is taken on. Turns go by number, NULL first;
    those with one number go by role, then text, and repeated rows all count.
    NULL roles and texts are empty. Rows without a key form a conversation.
    """
    rows = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(rows)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    made = turns.groupBy(F.col(key).alias("key")).agg(ordered.alias("turns")).withColumn("made", once(_format)("turns"))
    return made.select(F.col("key").alias(key), "made.*")


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Role and text of each turn of a formatted conversation."""
    return [(_plain_role(role), _plain_text(text)) for role, text in _TURN.findall(formatted)]


def read_learned(formatted: bytes, starts: list[int], lengths: list[int]) -> list[bytes]:
    """The texts under the loss mask."""
    return [_plain_text(formatted[a:a + n]) for a, n in zip(starts, lengths)]
