"""SimHash near-duplicates: 64-bit fingerprints, linked where few bits differ.

Distinct fingerprints are dealt into tiles by their number of set bits. Two
fingerprints differ in at least as many bits as these numbers do, so only
tiles whose numbers lie within the radius are compared. A pair of tiles is one
task: it takes the exclusive or of the pairs that share a part of their bits,
as all near ones do, and counts bits. Of the links it finds, a task returns a
spanning forest, so that large groups of near copies cost no more rows than
they have members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import components
from riverbed.llm.samples import kept

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TILE = 1 << 17
STRIP = 128
HELD_LINKS = 2_000_000
#: Row v holds the bits of the byte v, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote of the shingles' hashes, bit by bit; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, n)
    octets = hashes.astype("<u8").view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > n, bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "code",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each whole text's fingerprint as a signed 64-bit number; an existing column ``name`` is replaced."""
    @F.arrow_udf("long")
    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return docs.withColumn(name, codes(F.col(text)))


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of ``i`` and ``j``, pair by pair; ``root`` maps each row to its set's smallest row."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            above = root[root]
            if (above == root).all():
                break
            root[:] = above


def _strips(values: np.ndarray, sets: np.ndarray, several: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order by value, then set, and for each strip in it the least and greatest value and the set.

    ``several`` stands for the set where a strip has more than one.
    """
    order = np.lexsort((sets, values))
    values, sets = values[order], sets[order]
    starts = np.arange(0, len(values), STRIP)
    alike = np.minimum.reduceat(sets, starts) == np.maximum.reduceat(sets, starts)
    return order, values[starts], np.maximum.reduceat(values, starts), np.where(alike, sets[starts], several)


def close_groups(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Smallest row linked, directly or over others, to each row of ``left`` then ``right``.

    Links are pairs across the two, or within ``left`` if there is no
    ``right``, that differ in at most ``radius`` bits. Of ``radius`` + 1 parts
    of the 64 bits, such a pair has at least one in common. So the codes are
    sorted by each part in turn, and only strips that can share a value of it
    are compared. Strips that already belong to one set are left out.
    """
    other = left if right is None else right
    offset = 0 if right is None else len(left)
    root = np.arange(len(left) + (0 if right is None else len(right)))
    if not len(left) or not len(other):
        return root
    held: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0

    def settle() -> None:
        nonlocal waiting
        if held:
            _merge(root, np.concatenate([x for x, _ in held]), np.concatenate([y for _, y in held]))
            held.clear()
            waiting = 0

    ends = [64 * k // (radius + 1) for k in range(radius + 2)]
    for start, end in zip(ends, ends[1:]):
        part = np.uint64((1 << end) - (1 << start))
        order_a, low_a, high_a, set_a = _strips(left & part, root[:len(left)], -1)
        order_b, low_b, high_b, set_b = _strips(other & part, root[offset:], -2)
        a, b = left[order_a], other[order_b]
        meet = (low_a[:, None] <= high_b) & (low_b <= high_a[:, None]) & (set_a[:, None] != set_b)
        for s, t in np.argwhere(meet):
            if right is None and t < s:
                continue
            near = np.bitwise_count(a[s * STRIP:(s + 1) * STRIP, None] ^ b[None, t * STRIP:(t + 1) * STRIP]) <= radius
            i, j = np.nonzero(near)
            if len(i):
                i, j = order_a[i + s * STRIP], order_b[j + t * STRIP] + offset
                apart = root[i] != root[j]
                held.append((i[apart], j[apart]))
                waiting += int(apart.sum())
                if waiting > HELD_LINKS:
                    settle()
        settle()
    return root


def _tile_links(radius: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, codes = table["id"].to_numpy(), table["code"].to_numpy().view(np.uint64)
        first = table["first"].to_numpy(zero_copy_only=False)
        ids = np.concatenate([ids[first], ids[~first]])
        alone = table["alone"][0].as_py()
        root = close_groups(codes[first], None if alone else codes[~first], radius)
        # The smaller id stands for a set, whichever tile it is in.
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, root, ids)
        linked = least[root] != ids
        return pa.table({"id": ids[linked], "near": least[root][linked]})

    return compare


def near_links(codes: DataFrame, radius: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links (``id``, ``near``) that connect all codes within ``radius`` bits of each other.

    ``codes`` has distinct values ``code`` with an ``id`` each, and is read
    twice. The driver gets one count for each number of set bits, 65 at most.
    """
    bits = F.bit_count("code").cast("int")
    sizes = dict(codes.groupBy(bits.alias("bits")).count().collect())
    parts = [-(-sizes.get(k, 0) // tile) for k in range(65)]
    first = np.concatenate([[0], np.cumsum(parts)]).tolist()
    lists = {"part": parts, "from": first[:65], "low": [first[max(0, k - radius)] for k in range(65)],
             "high": [first[min(65, k + radius + 1)] - 1 for k in range(65)]}
    at = {k: F.element_at(F.array(*map(F.lit, v)), bits + 1) for k, v in lists.items()}
    own = at["from"] + F.pmod(F.xxhash64("id"), at["part"]).cast("int")
    dealt = (codes.withColumn("own", own).withColumn("other", F.explode(F.sequence(at["low"], at["high"])))
             .select("id", "code", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                     (F.col("own") <= F.col("other")).alias("first"), (F.col("own") == F.col("other")).alias("same")))
    return (dealt.select("a", "b", "id", "code", "first", F.col("same").alias("alone"))
            .groupBy("a", "b").applyInArrow(_tile_links(radius), "id long, near long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``key``, ``code`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; a component is named by its smallest key. NULL and
    wordless texts share the fingerprint 0. A NULL key gets a fingerprint, but
    counts as a document only where another row has the same fingerprint. Rows
    that repeat a key each come back.
    """
    coded = kept(with_fingerprint(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")),
                                  shingle_words=shingle_words).select("key", "code"), "fingerprints")
    codes = kept(coded.groupBy("code").agg(F.min("key").alias("id")), "distinct-fingerprints")
    links = near_links(codes.where("id IS NOT NULL"), max_distance)
    groups = codes.join(components(links, "id", "near"), F.col("id") == F.col("node"), "left")
    named = groups.select("code", F.coalesce("component", "id").alias("component_id"))
    return coded.join(named, "code").select(F.col("key").alias(key), "code", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of its component.

    Rows that repeat that key stay together; rows without a key all stay.
    """
    groups = near_duplicates(docs, key, text, shingle_words, max_distance)
    copies = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_copy"))
    return docs.join(copies, F.col(key) == F.col("_copy"), "left_anti")
