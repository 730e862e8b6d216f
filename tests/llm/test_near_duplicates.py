"""SimHash groups and connected components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from riverbed.llm import simhash
from riverbed.llm.components import components


def plain_fingerprint(text, k=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("text", [None, "", " \t", "One", "ONE two  Three", "Ä b\u00a0c d e f", "a b c d e f g " * 3])
def test_fingerprint_matches_plain_python(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("two_tiles", [False, True])
def test_close_groups_find_every_link(two_tiles):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = np.concatenate([seeds] + [seeds ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(30)])
    codes = np.unique(codes)
    rng.shuffle(codes)
    half = len(codes) // 2 if two_tiles else None
    got = simhash.close_groups(codes[:half], codes[half:] if two_tiles else None, 2)
    near = np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= 2, 1))
    if two_tiles:
        near = [(i, j) for i, j in near if i < half <= j]
    assert dict(enumerate(got.tolist())) == groups_of(range(len(codes)), [tuple(map(int, x)) for x in near])


@pytest.mark.parametrize("radius", [0, 1, 4, 70])
def test_close_groups_of_one_large_group_of_near_copies(radius):
    rng = np.random.default_rng(4)
    codes = np.full(600, 0x0123456789ABCDEF, np.uint64)
    for _ in range(5):
        codes ^= np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64)
    codes = rng.permutation(np.unique(np.concatenate([codes, rng.integers(0, 2**63, 300, dtype=np.uint64)])))
    near = np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= radius, 1)).tolist()
    assert dict(enumerate(simhash.close_groups(codes, None, radius).tolist())) == groups_of(range(len(codes)), near)


def test_close_groups_compare_few_pairs_of_unlike_codes(monkeypatch):
    compared = []
    count = np.bitwise_count
    monkeypatch.setattr(np, "bitwise_count", lambda bits: compared.append(bits.size) or count(bits))
    codes = np.random.default_rng(6).integers(0, 2**63, 20_000, dtype=np.uint64)
    simhash.close_groups(codes[:10_000], codes[10_000:], 4)
    assert sum(compared) < 10_000**2 / 5


def test_groups_of_documents(spark):
    # Made-up texts with exact copies, one-word changes, empty texts and a repeated row.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, t) for i, t in enumerate(base[:6])]
    rows += [(200 + i, t.replace(" w7 ", " changed ", 1)) for i, t in enumerate(base)]
    rows += [(300, None), (301, ""), (302, " \n"), (302, " \n"), (None, base[0])]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, code string, key int")
    codes = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    linked = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 4]
    want = groups_of(codes, linked)
    got = simhash.near_duplicates(frame).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == want
    left = [r["doc_id"] for r in simhash.drop_near_duplicates(frame).collect()]
    assert sorted(i for i in left if i is not None) == sorted(set(want.values())) and left.count(None) == 1
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    frame = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["component"] for r in components(frame, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{100 + i: 100 for i in range(1, 40)}, 201: 200}
    assert components(frame.limit(0), "a", "b").count() == 0
