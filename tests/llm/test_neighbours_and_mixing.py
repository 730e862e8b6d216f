"""Neighbour search against brute force, and mixing against its targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import mixing, neighbours


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 200)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(900, 24)) + 3 * rng.normal(size=(9, 24)).repeat(100, axis=0)
    x[40:90] = x[20]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist(), "old") for i, v in enumerate(x)]
    odd = [(1000, None, ""), (1020, [0.0] * 24, ""), (1040, [float("nan")] * 24, ""), (1060, [None] * 24, ""), (1080, [1.0], "")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found.keys() == set(range(0, 900, 20))
    hits = 0
    for q, near in found.items():
        scores = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        hits += len({i for i, _ in near} & set(order))
        assert len(near) == 10 and all(s == pytest.approx(scores[i], abs=1e-9) for i, s in near)
    assert hits >= 0.9 * 10 * len(found)
    tied = [i for i, _ in found[20] if 40 <= i < 90]
    assert len(tied) > 5 and tied == list(range(40, 40 + len(tied)))
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_few_vectors_are_all_returned(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 3.0), (0, 2, 1, 0.0)]


def test_repeated_rows_count_once(spark):
    x = np.random.default_rng(6).normal(size=(40, 6)).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    once, more = (neighbours.nearest(f, F.col("vec_id") % 20 == 0) for f in (frame, frame.unionAll(frame.where("vec_id < 30"))))
    assert sorted(map(tuple, more.collect())) == sorted(map(tuple, once.collect()))
    assert more.groupBy("query_id").agg(F.countDistinct("vec_id").alias("n")).where("n = 20").count() == 2


def test_opposite_vectors_are_returned_where_all_must_be(spark):
    x = np.random.default_rng(5).normal(size=(100, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([x, -x]))], "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, F.lit(True), k=200).groupBy("query_id").count().collect()
    assert [r["count"] for r in got] == [199] * 200


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(9)
    rows = [(i, " ".join(rng.choice(["alphabet", "building", "computer", "a", "b"], 20)), f"s{min(int(rng.exponential(2)), 5)}",
             ("en", "de")[int(rng.random() < 0.2)], "old") for i in range(3000)]
    rows += [(5000, None, None, None, "old"), (None, "", "s1", None, "old")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, probability string")
    got = mixing.mix(frame, kept_share=0.3, languages={"en": 0.6, "de": 0.4}).toPandas()
    assert len(got) == len(rows) and got.probability.between(0, 1).all()
    budget = 0.3 * got.tokens.sum()
    expected = (got.tokens * got.probability).groupby(got.lang).sum()
    sampled = (got.tokens * got.sampled).groupby(got.lang).sum()
    present = got.groupby("source").tokens.sum()**mixing.FLATTEN
    by_source = (got.tokens * got.probability).groupby(got.source).sum()
    for lang, share in (("en", 0.6), ("de", 0.4)):
        assert expected[lang] == pytest.approx(share * budget, rel=0.03)
        assert sampled[lang] == pytest.approx(share * budget, rel=0.15)
    assert np.allclose(by_source, budget * present / present.sum(), rtol=0.03)
    assert mixing.mix(frame.limit(0)).count() == 0


def test_fill_up_lets_in_what_the_target_needs():
    tokens, weight, row = np.array([10.0, 10, 10, 5]), np.array([1.0, 2, 8, 1]), np.array([0, 0, 0, 1])
    factor = mixing.fill_up(tokens, weight, row, np.array([16.0, 9]))
    kept = np.bincount(row, tokens * np.minimum(1, factor[row] * weight))
    assert kept == pytest.approx([16, 5])
