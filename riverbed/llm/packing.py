"""Packing of tokenized documents into training sequences of a fixed length.

A document longer than a sequence is cut into full sequences and a rest. The
pieces are dealt into random groups. Within each, the longest piece goes first
into the leftmost sequence with room; a tournament tree over the sequences'
free room finds it in logarithmic time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: Pieces packed together by one task; with their ids they take 4 KB each at most.
GROUP_PIECES = 8192
#: Bytes of token ids in a batch that a task returns.
BATCH_BYTES = 1 << 23
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level encoding from a file of base64 tokens and ranks; the end-of-text mark has the next id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


PIECES = "start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``sequence_tokens`` ids.

    Each document ends with the id 0, so that a NULL or empty text is one
    piece with that id alone. ``ids`` holds little-endian unsigned 32-bit
    numbers. Every row of ``docs`` is a document of its own, also where keys
    repeat or are NULL. ``vocabulary`` is a path that all tasks can open.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        rows: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                                              names=["key", "start", "length", "doc_tokens", "ids"])

        for found in batches:
            for name, content in zip(found["key"], found["text"]):
                ids = np.append(encoding.encode_to_numpy(content.as_py() or "", allowed_special="all"), END_OF_DOCUMENT)
                raw, n = ids.astype("<u4").tobytes(), len(ids)
                for start in range(0, n, sequence_tokens):
                    part = raw[4 * start:4 * (start + sequence_tokens)]
                    rows.append((name.as_py(), start, len(part) // 4, n, part))
                size += len(raw)
                if size > BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
        yield batch()

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(cut, f"key long, {PIECES}").withColumnRenamed("key", key))


def first_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, given in falling order and none above ``room``."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [room] * (2 * leaves)
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k, need in enumerate(lengths.tolist()):
        at = 1
        while at < leaves:
            at *= 2
            if free[at] < need:
                at += 1
        place[k], offset[k] = at - leaves, room - free[at]
        free[at] -= need
        while at > 1:
            at //= 2
            most = max(free[2 * at], free[2 * at + 1])
            if free[at] == most:
                break
            free[at] = most
    return place, offset


def pack(pieces: DataFrame, groups: int, key: str = "doc_id", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a key, ``start`` and ``length``.

    Pieces are dealt into ``groups`` by a hash of their key and start; rows
    equal in both stay together and get places of their own. Other columns come
    along; columns with the new names are replaced. Lengths lie between 1 and
    ``sequence_tokens``. Sequence ids are unique, but not consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def place(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns("_group").sort_by([("length", "descending"), (key, "ascending"), ("start", "ascending")])
        number, offset = first_fit(table["length"].to_numpy(), sequence_tokens)
        return (table.append_column("sequence_id", pa.array(number + (group[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    group = F.pmod(F.xxhash64(key, "start"), F.lit(groups)).alias("_group")
    return pieces.select(group, "*").groupBy("_group").applyInArrow(place, schema)


def group_count(docs: DataFrame, text: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
                group_pieces: int = GROUP_PIECES) -> int:
    """How many groups give each ``group_pieces`` pieces on average at most, however long the texts are.

    A token stands for one byte or more, so the bytes of a text bound its pieces before it is tokenized.
    """
    most = F.floor(F.coalesce(F.octet_length(text), F.lit(0)) / sequence_tokens) + 1
    return max(1, -(-(docs.agg(F.sum(most)).first()[0] or 0) // group_pieces))


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Tokenize, cut and pack ``docs``: a row for each piece with its ids and its place."""
    pieces = token_pieces(docs, vocabulary, key, text, sequence_tokens)
    return pack(pieces, group_count(docs, text, sequence_tokens, group_pieces), key, sequence_tokens)
