"""Nearest neighbours by inner product, over low-dimensional projections in a kd-tree.

Vectors get one more component, so that all have one length and the largest
inner product means the smallest distance. Gaussian projections to a few
dimensions keep distances on average: the ratio of squared distances after and
before follows a chi-square law. A query therefore takes vectors in order of
their projected distance, measures each in full, and stops once a vector nearer
than its worst result would very likely have come by now.

A kd-tree over the projections deals the vectors to tasks. A query first
searches one task of its own cell. The result bounds which other cells can
still hold something nearer.

Of equal vectors, only those with the smallest ids can be among the nearest, so
the index holds no more of them than a result has places, and one to spare for
the query itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.samples import bounded_sample, kept, once

NEIGHBOURS = 20
DIMENSIONS = 16
#: Chance that a true neighbour comes before the search stops.
CONFIDENCE = 0.95
CELL_ROWS = 8192
TREE_ROWS = 8192
#: Queries that one task compares with a group of vectors; more of them are split over several tasks.
QUERY_ROWS = 8192
#: A query measures this many vectors first, then ``GROWTH`` times as many each time.
FIRST_CHECKED = 256
GROWTH = 8
#: Slack for rounding, where all vectors have length 1.
ROUNDING = 1e-9
SINGLE_ROUNDING = 1e-5
SEED = 11
FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """For an even number of dimensions."""
    low, high = 0.0, 100.0 * dimensions
    for _ in range(100):
        middle = (low + high) / 2
        term = total = exp(-middle / 2)
        for k in range(1, dimensions // 2):
            term *= middle / 2 / k
            total += term
        low, high = (middle, high) if 1 - total < probability else (low, middle)
    return high


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


class Projection:
    """Vectors scaled to length 1 with one more component, then projected; ``longest`` is the largest length."""

    def __init__(self, width: int, longest: float):
        self.directions = np.random.default_rng(SEED).normal(size=(width + 1, DIMENSIONS))
        self.longest = longest

    def of_vectors(self, x: np.ndarray) -> np.ndarray:
        x = x / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (x**2).sum(axis=1)))
        return x @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def of_queries(self, q: np.ndarray) -> np.ndarray:
        return q / np.linalg.norm(q, axis=1, keepdims=True) @ self.directions[:-1]


class Tree:
    """Median splits of a sample along its widest dimension; leaves are cells, and a large cell has several groups."""

    def __init__(self, points: np.ndarray, cells: int):
        self.axis, self.value = np.zeros(cells, np.int64), np.zeros(cells)
        self.low = np.full((2 * cells, DIMENSIONS), -np.inf)
        self.high = np.full((2 * cells, DIMENSIONS), np.inf)
        inside = {1: points}
        for node in range(1, cells):
            here = inside.pop(node)
            axis = int(np.ptp(here, axis=0).argmax()) if len(here) else 0
            value = float(np.median(here[:, axis])) if len(here) else 0.0
            self.axis[node], self.value[node] = axis, value
            for child in (2 * node, 2 * node + 1):
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node, axis] = self.low[2 * node + 1, axis] = value
            above = here[:, axis] > value
            inside[2 * node], inside[2 * node + 1] = here[~above], here[above]
        self.low, self.high = self.low[cells:], self.high[cells:]
        self.groups = np.ones(cells, np.int64)

    def cell(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(int(log2(len(self.axis)))):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.value[node])
        return node - len(self.axis)

    def group(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """One group of the cell that each point is in."""
        cell = self.cell(points)
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return (self.groups.cumsum() - self.groups)[cell] + mixed.astype(np.int64) % self.groups[cell]

    def within(self, point: np.ndarray, squared: float) -> np.ndarray:
        """All groups of the cells that reach into a ball."""
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        return np.flatnonzero(np.repeat((gap**2).sum(axis=1) <= squared + ROUNDING, self.groups))


def search(ids: np.ndarray, x: np.ndarray, single: np.ndarray, far: np.ndarray, query: int, q: np.ndarray, within: float, longest: float,
           k: int, quantile: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``x`` to ``q`` and their inner products.

    ``far`` has the squared distances between projections, and ``within``
    bounds the squared distance of what is looked for. ``single`` holds ``x`` in
    single precision, which tells the candidates for the exact measure.
    """
    left = np.flatnonzero(far <= quantile * within + ROUNDING)
    scale = longest * np.linalg.norm(q)
    slack, short = SINGLE_ROUNDING * scale, q.astype(np.float32)
    best, scores, least, step = np.zeros(0, np.int64), np.zeros(0), -np.inf, FIRST_CHECKED
    while len(left):
        distance = far[left]
        ring = distance <= (np.partition(distance, step)[step] + ROUNDING if len(left) > step else np.inf)
        rows = left[ring]
        found = single[rows] @ short
        near = (found >= least - slack) & (ids[rows] != query)
        best, scores = np.append(best, rows[near]), np.append(scores, found[near])
        if len(best) >= k:
            least = np.partition(scores, -k)[-k]
            best, scores = best[scores >= least - slack], scores[scores >= least - slack]
            within = min(within, max(0.0, 2 - 2 * (least - slack) / scale))
        left = left[~ring & (distance <= quantile * within + ROUNDING)]
        step *= GROWTH
    exact = (x[best] * q).sum(axis=1)  # equal vectors get equal scores, which a matrix product does not promise
    first = np.lexsort((ids[best], -exact))[:k]
    return ids[best][first], exact[first]


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", embedding: str = "embedding",
            k: int = NEIGHBOURS, confidence: float = CONFIDENCE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors nearest to each query.

    Queries are the rows of ``vectors`` where ``is_query`` holds, and a query is
    no neighbour of its own. Ties go to the smaller id. Vectors that are NULL or
    zero, hold NULL or non-finite numbers, or differ in width from most others
    take no part, nor do rows without an id. Rows that repeat an id count once;
    where their vectors differ, the first in order counts. The tree's splits
    come from about ``TREE_ROWS`` vectors; every vector is in it.
    """
    size = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    rows = (vectors.where(F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("id"), F.col(embedding).alias("vector"), is_query.alias("asks"))
            .withColumn("size", size).where("size > 0 AND size < double('infinity')"))
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max("size").alias("size"))
    most = widths.orderBy(F.desc("n"), "width").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = (rows.where(F.size("vector") == most["width"])
            .groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")))
    equal = Window.partitionBy("hash", "vector").orderBy("id")
    distinct = kept(rows.select("id", "vector", F.xxhash64("vector").alias("hash"))
                    .withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
                    .select("id", "vector"), "distinct-vectors")
    projection, longest = Projection(most["width"], most["size"]**0.5), most["size"]**0.5
    quantile = chi_square_quantile(confidence, DIMENSIONS)

    cells = 1 << ceil(log2(max(1, distinct.count() / CELL_ROWS)))
    tree = Tree(projection.of_vectors(matrix(bounded_sample(distinct, F.col("id"), TREE_ROWS).select("vector").toArrow()["vector"])), cells)

    def groups(name: str) -> Column:
        @F.arrow_udf("int")
        def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for ids, found in batches:
                points = getattr(projection, name)(matrix(found))
                yield pa.array(tree.group(points, ids.to_numpy()), pa.int32())

        return place("id", "vector")

    for cell, n in distinct.select(groups("of_vectors").alias("cell")).groupBy("cell").count().collect():
        tree.groups[cell] = ceil(n / CELL_ROWS)
    indexed = distinct.select("id", "vector", groups("of_vectors").alias("group"))
    queries = rows.where("asks").select("id", "vector")

    def compare(data: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if data.num_rows and asked.num_rows:
            ids, x, q = data["id"].to_numpy(), matrix(data["vector"]), matrix(asked["vector"])
            projected, points = projection.of_vectors(x), projection.of_queries(q)
            single, size = x.astype(np.float32), (projected**2).sum(axis=1)
            for query, one, at, within in zip(asked["id"].to_numpy(), q, points, asked["within"].to_numpy()):
                far = size + at @ at - 2 * (projected @ at)
                best, scores = search(ids, x, single, far, query, one, within, longest, k, quantile)
                found.append((np.full(len(best), query), best, scores))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def search_all(asked: DataFrame, name: str) -> DataFrame:
        """Search all ``groups`` of each query. ``parts`` has a row for each group, so at most one for each cell's worth of vectors."""
        asked = kept(asked, name).select("id", "vector", F.explode("groups").alias("group"), "within")
        parts = F.broadcast(asked.groupBy("group").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts")))
        data = indexed.join(parts, "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        dealt = asked.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        return (data.drop("parts").groupBy("group", "part").cogroup(dealt.drop("parts").groupBy("group", "part"))
                .applyInArrow(compare, FOUND))

    everything = F.lit(float("inf"))  # no bound until a query has k results
    own_group = F.array(groups("of_queries"))
    first = kept(search_all(queries.select("id", "vector", own_group.alias("groups"), everything.alias("within")), "queries"),
                 "first-neighbours")
    worst = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("worst"))

    @F.arrow_udf("within double, groups array<int>")
    def reach(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for found, scores in batches:
            q = matrix(found)
            score = scores.to_numpy(zero_copy_only=False).astype(float)
            within = np.maximum(0, np.nan_to_num(2 - 2 * score / (longest * np.linalg.norm(q, axis=1)), nan=np.inf))
            near = [tree.within(p, quantile * w) for p, w in zip(projection.of_queries(q), within)]
            yield pa.StructArray.from_arrays([pa.array(within + ROUNDING), pa.array(near, pa.list_(pa.int32()))],
                                             ["within", "groups"])

    wider = (queries.join(worst, F.col("id") == F.col("query_id"), "left").withColumn("reach", once(reach)("vector", "worst"))
             .select("id", "vector", "reach.groups", "reach.within"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return search_all(wider, "wider-queries").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
