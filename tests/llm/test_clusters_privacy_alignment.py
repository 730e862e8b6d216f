"""Clustering, personal data and token alignment against brute force."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from riverbed.llm import alignment, clustering, privacy, queries


@pytest.mark.parametrize("n,width,centroids,spread", [(300, 3, 40, 50), (200, 64, 16, 40), (50, 1, 5, 3), (20, 4, 1, 9), (0, 2, 3, 9)])
def test_walked_lists_find_the_nearest_centroid(n, width, centroids, spread):
    rng = np.random.default_rng(n)
    x, c = rng.integers(-spread, spread, (n, width)), rng.integers(-spread, spread, (centroids, width))
    c[-1] = c[0]
    far = ((x[:, None] - c[None])**2).sum(axis=2)
    got = clustering.SortedCentroids(c).nearest(x)
    assert got[0].tolist() == far.argmin(axis=1).tolist() and got[1].tolist() == far.min(axis=1).tolist()


def test_clusters_against_plain_rounds(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 8)) + 4 * rng.normal(size=(8, 8)).repeat(50, axis=0)
    x[30:40] = x[7]
    odd = [(900, None, 0), (901, [None] * 8, 0), (902, [float("inf")] * 8, 0), (903, [float("nan")] * 8, 0), (904, [1.0], 0),
           (905, [1e300] * 8, 0), (None, [1.0] * 8, 0)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(3, x[3].tolist(), 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(5)
    scaled = np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    first = sorted(range(len(rows)), key=lambda k: sha256(f"1:{rows[k][0]}".encode()).hexdigest())[:5]
    centroids = scaled[first]
    for _ in range(3):
        nearest = ((scaled[:, None] - centroids)**2).sum(axis=2).argmin(axis=1)
        centroids = np.array([scaled[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else centroids[k] for k in range(5)])
    far = ((scaled[:, None] - centroids)**2).sum(axis=2)
    got = clustering.cluster_vectors(frame, clusters=5, width=8).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == sorted(
        (r[0], int(f.argmin()), int(f.min())) for r, f in zip(rows, far))
    for r in got:
        own = far.argmin(axis=1) == r["cluster"]
        assert r["inertia"] == far.min(axis=1).sum() and r["cluster_inertia"] == far.min(axis=1)[own].sum()
        assert r["centroid_sha256"] == sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
    assert clustering.cluster_vectors(frame.where("vec_id < 3"), width=8).select("cluster").distinct().count() == 3
    assert clustering.cluster_vectors(frame.limit(0), width=8).count() == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(s[::-1])) % 10 == 0
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m.group())]


def test_patterned_spans_equal_a_plain_search():
    # Made-up texts of parts that touch and overlap.
    rng = random.Random(2)
    parts = ["@", ".", "a", "1", "25", "4", "0", " ", "-", "+", "(", ")", "b.c", "٣", "🙂", "1.2.3.4", "4242424242424242", "+1 555", "0" * 40]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert [tuple(s) for s in privacy.find_spans(text) if s.kind in privacy.PATTERNED] == plain_spans(text), text


@pytest.mark.parametrize("text,found", [  # Invented credentials and numbers.
    ('set token = "04dbebab91ab85687d33" now', ["04dbebab91ab85687d33"]),
    ("IBAN: DE89 3704 0044 0532 0130 00.", ["DE89 3704 0044 0532 0130 00"]),
    ("Iban DE88 3704 0044 0532 0130 00", []),
    ("Passport no. C01X00T478", ["C01X00T478"]),
    ("the token ring of 1984 and the secret garden", []),
    ("on account of 12 reasons, tokens 123456", []),
    ("see https://anna:pw@host.example/x, or http://site.example/users/anna.", 
     ["pw@host.example", "https://anna:pw@host.example/x", "http://site.example/users/anna"]),
    ("see https://site.example/news/1", []),
    ("account 4242424242424242", ["4242424242424242"]),
    (None, []), ("", []),
])
def test_announced_identifiers_and_personal_addresses(text, found):
    assert [text[s.start:s.end] for s in privacy.find_spans(text)] == found


def test_masking(spark):
    # Made-up personal data.
    rows = [(1, "Write to a.b@c.example or +1 (555) 010-9999!", "old"), (2, None, "old"), (3, "", "old"), (3, "x 9.9.9.9" * 2000, "old")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, personal_data string")
    assert [r["text"] for r in privacy.mask_personal_data(frame).collect()] == [
        "Write to <email> or <phone>!", None, "", "x <ip>" * 2000]
    assert [len(r["personal_data"]) for r in privacy.with_personal_data(frame).collect()] == [2, 0, 0, 2000]
    assert privacy.with_personal_data(frame.limit(0)).count() == 0


# Made-up texts, some with strings of special tokens or characters that a tokenizer changes.
TEXTS = ["Hello  world's 12 tests\n\n  ok ", "a<|endoftext|>b <s>", "é ü 中文 🙂 x\t", "wordless " * 300, "z" * 5001, " ", "changed▁here", "", None,
         "Hello  world's 12 tests\n\n  ok ", "internationalization, antidisestablishmentarianism"]


def plain_groups(text, a, b):
    """Groups of both sides' ids, cut where both end."""
    ends = lambda side: np.cumsum([len(t) for _, t in side]).tolist()
    both = sorted(set(ends(a)) & set(ends(b)))
    groups, start = [], 0
    for end in both:
        groups.append(tuple([k for (k, _), e in zip(side, ends(side)) if start < e <= end] for side in (a, b)))
        start = end
    return groups


def test_alignment_against_plain_python(spark):
    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    tokens_a = alignment.ByteTokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken")).tokens
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)] + [(0, "the ring", "old"), (None, "the ring", "old")]
    want, documents = [], Counter()
    for _, text, _ in rows:
        a = [(k, tokens_a[k]) for k in exact.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(k, bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode())
             for k in pieces.encode(text or "") for p in [pieces.id_to_piece(k)]]
        same = text and all(b"".join(t for _, t in side) == f" {text}".encode() for side in (a, b))
        groups = plain_groups(text, a, b) if same else []
        links = Counter()
        for left, right in groups:
            for x, n in Counter(left).items():
                for y, m in Counter(right).items():
                    links[x, y] += n * m
        documents.update(links.keys())
        digest = sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else ""
        want.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links, digest))
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    got = alignment.align_tokenizers(frame, *alignment.vocabulary_paths(folder)).collect()
    result = [(r[0], a, b, g, sum(links.values()), sum(n for p, n in links.items() if documents[p] == most[p[0]]),
               sum(n * documents[p] for p, n in links.items()), digest) for r, (a, b, g, links, digest) in zip(rows, want)]
    assert sorted(map(tuple, got), key=str) == sorted(result, key=str)
    assert sum(r["groups_sha256"] == "" for r in got) == 3
    assert alignment.align_tokenizers(frame.limit(0), *alignment.vocabulary_paths(folder)).count() == 0


def test_queries_cover_every_document(spark, tables_odd):
    documents = spark.read.parquet(f"{tables_odd}/documents.parquet").count()
    assert queries.personal_data(spark, tables_odd).count() == queries.aligned_tokens(spark, tables_odd).count() == documents
