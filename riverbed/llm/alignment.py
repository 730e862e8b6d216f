"""Alignment of two tokenizers' tokens over the same texts.

Both sides cut the same bytes into tokens. A byte at which tokens of both end
closes a group: the smallest stretch of text that both sides cut out. All tokens
of a group are linked across the sides.

How many documents link a pair of token ids tells which tokens of the two
vocabularies stand for each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.packing import load_encoding
from riverbed.llm.samples import kept

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Characters that a task aligns at a time. A longer text is aligned by itself.
BATCH_CHARS = 1 << 20
#: No more pairs than this can each hold so large a share of all rows that they are looked up apart from the others.
FREQUENT_PAIRS = 1 << 16
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = pa.schema([("key", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups_sha256", pa.string()),
                     ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])))])
ALIGNED_COLUMNS = "key long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<a:int,b:int,n:long>>"


class ByteTokenizer:
    """Byte-level tokens of a space and the text; strings of special tokens are plain text."""

    def __init__(self, path: str):
        self.encoding = load_encoding(path)
        self.tokens = [self.encoding.decode_single_token_bytes(k) for k in range(self.encoding.n_vocab)]
        self.lengths = np.array(list(map(len, self.tokens)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]

    def gives_back(self, ids: np.ndarray, content: bytes) -> bool:
        """Whether the tokens make up ``content``. They are cut from it in order, so only their length can fall short."""
        return int(self.lengths[ids].sum()) == len(content)


class PieceTokenizer:
    """Pieces of the text, before which the tokenizer puts a space itself."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.processor.get_piece_size())
        self.tokens = [bytes([int(piece[3:5], 16)]) if self.processor.is_byte(k) else piece.replace("▁", " ").encode()
                       for k, piece in zip(ids, map(self.processor.id_to_piece, ids))]
        self.lengths = np.array(list(map(len, self.tokens)))
        self.contents = np.array(self.tokens, object)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.processor.encode(texts, num_threads=1)]

    def gives_back(self, ids: np.ndarray, content: bytes) -> bool:
        """Whether the pieces make up ``content``; characters may have been changed before the text was cut."""
        return b"".join(self.contents[ids].tolist()) == content


class Side:
    """One tokenizer's tokens of several texts, laid end to end."""

    def __init__(self, tokenizer: ByteTokenizer | PieceTokenizer, ids: list[np.ndarray]):
        self.n = np.array([len(x) for x in ids], np.int64)
        self.ids = np.concatenate(ids).astype(np.int64) if ids else np.zeros(0, np.int64)
        self.vocabulary = len(tokenizer.tokens)
        self.end = tokenizer.lengths[self.ids].cumsum()
        self.doc = np.arange(len(ids)).repeat(self.n)
        self.closes = np.zeros(len(self.ids), bool)

    def group(self) -> np.ndarray:
        return self.closes.cumsum() - self.closes

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, id and frequency of the different tokens in each group, group by group."""
        keys, n = np.unique(self.group() << 32 | self.ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, n


def close_groups(a: Side, b: Side) -> None:
    """Mark the tokens at which both sides end. Both hold the same texts, so equal ends are the same byte of the same text."""
    size = max((int(side.end[-1]) for side in (a, b) if len(side.end)), default=0) + 1
    for here, there in ((a, b), (b, a)):
        ends = np.zeros(size, bool)
        ends[there.end] = True
        here.closes = ends[here.end]


def linked_ids(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, both ids and number of links of each different pair of linked ids, text by text.

    Equal tokens of a group are counted before they are paired, so a long run
    of one character costs no more than its few different tokens.
    """
    group_a, id_a, n_a = a.distinct()
    group_b, id_b, n_b = b.distinct()
    first, partners = np.searchsorted(group_b, group_a), np.bincount(group_b, minlength=1)[group_a]
    i = np.arange(len(group_a)).repeat(partners)
    j = np.arange(len(i)) - (partners.cumsum() - partners - first).repeat(partners)
    pair = (a.doc[a.closes][group_a] * a.vocabulary + id_a)[i] * b.vocabulary + id_b[j]
    order = np.argsort(pair)
    pair, n = pair[order], (n_a[i] * n_b[j])[order]
    new = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
    rest, right = np.divmod(pair[new], b.vocabulary)
    return *np.divmod(rest, a.vocabulary), right, np.add.reduceat(n, new) if len(n) else n


class GroupPrinter:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``, from decimal ids with what follows them."""

    def __init__(self, size_a: int, size_b: int):
        self.a, self.b = (np.array([[f"{k}{mark}" for k in range(size)] for mark in marks], object)
                          for size, marks in ((size_a, ",|"), (size_b, ",;")))

    def digests(self, a: Side, b: Side) -> list[str]:
        group_a, group_b = a.group(), b.group()
        upto_a, upto_b = (np.bincount(g, minlength=1).cumsum() for g in (group_a, group_b))
        parts = np.empty(len(a.ids) + len(b.ids), object)
        parts[np.arange(len(a.ids)) + np.append(0, upto_b)[group_a]] = self.a[a.closes.astype(int), a.ids]
        parts[np.arange(len(b.ids)) + upto_a[group_b]] = self.b[b.closes.astype(int), b.ids]
        parts = parts.tolist()
        ends = (a.n + b.n).cumsum().tolist()
        return [sha256("".join(parts[s:e])[:-1].encode()).hexdigest() for s, e in zip([0, *ends], ends)]


class Aligner:
    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        self.a, self.b = ByteTokenizer(byte_vocabulary), PieceTokenizer(piece_vocabulary)
        self.printer = GroupPrinter(len(self.a.tokens), len(self.b.tokens))

    def align(self, keys: list[int | None], texts: list[str]) -> pa.RecordBatch:
        """A row of ``ALIGNED`` for each text that isn't empty and that both sides give back unchanged; all zeros for the others."""
        ids = list(zip(self.a.encode(texts), self.b.encode(texts)))
        exact = [k for k, (text, found) in enumerate(zip(texts, ids))
                 if text and all(side.gives_back(x, b" " + text.encode()) for side, x in zip((self.a, self.b), found))]
        a, b = Side(self.a, [ids[k][0] for k in exact]), Side(self.b, [ids[k][1] for k in exact])
        close_groups(a, b)
        doc, left, right, n = linked_ids(a, b)

        def per_text(values: np.ndarray) -> np.ndarray:
            every = np.zeros(len(texts), np.int64)
            every[exact] = values
            return every

        size = len(exact)
        groups, links = np.bincount(a.doc[a.closes], minlength=size), np.zeros(size, np.int64)
        np.add.at(links, doc, n)
        digests = dict(zip(exact, self.printer.digests(a, b)))
        starts = np.append(0, per_text(np.bincount(doc, minlength=size)).cumsum()).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(left, pa.int32()), pa.array(right, pa.int32()), pa.array(n, pa.int64())], ["a", "b", "n"])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), *[pa.array(per_text(x)) for x in (a.n, b.n, groups, links)],
             pa.array([digests.get(k, "") for k in range(len(texts))]), pa.ListArray.from_arrays(pa.array(starts), pairs)], schema=ALIGNED)


def aligned_texts(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """``ALIGNED`` for each ``key`` and ``text``: counts, a digest of the groups, and the linked ids. Tasks must be able to open both paths."""
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_vocabulary, piece_vocabulary)
        keys: list[int | None] = []
        texts: list[str] = []
        size = 0
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                content = text.as_py() or ""
                if texts and size + len(content) > BATCH_CHARS:
                    yield aligner.align(keys, texts)
                    keys, texts, size = [], [], 0
                keys.append(key.as_py())
                texts.append(content)
                size += len(content)
        yield aligner.align(keys, texts)

    return docs.select("key", "text").mapInArrow(align, ALIGNED_COLUMNS)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether no other partner of ``a`` is linked in more."""
    counts = kept(pairs.groupBy("a", "b").agg(F.count("*").alias("documents")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # a row for each id of one vocabulary
    return counts.join(F.broadcast(most), "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: tokens of both sides, groups, links, and how common its links are in all documents.

    ``n_best`` counts the links to a most common partner of their first id,
    ties included, and ``count_sum`` adds up in how many documents each link's
    pair of ids occurs. NULL and empty texts, and texts that a tokenizer
    doesn't give back unchanged, have no tokens. Every row is a document of its
    own, also where keys repeat or are NULL.

    Frequent pairs are in nearly every document. These are few and sent to all
    tasks; each of the others has so few rows that a shuffle spreads them well.
    """
    found = aligned_texts(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), byte_vocabulary, piece_vocabulary)
    aligned = kept(found.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    pairs = aligned.select("row", F.inline("pairs"))
    counts = kept(pair_counts(pairs), "judged-pairs")
    rows = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") > rows / FREQUENT_PAIRS
    common = F.broadcast(counts.where(frequent))

    def judged(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("n") * F.col("documents")).alias("count_sum"))

    rare = pairs.join(common, ["a", "b"], "left_anti").join(counts.where(~frequent), ["a", "b"])
    parts = judged(pairs.join(common, ["a", "b"])).unionAll(judged(rare))
    sums = parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (aligned.drop("pairs").join(sums, "row", "left")
            .select(F.col("key").alias(key), *COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
                    "groups_sha256"))


def vocabulary_paths(folder: str | None = None) -> tuple[str, str]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY)
