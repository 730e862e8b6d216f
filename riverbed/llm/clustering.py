"""Clusters of vectors around centroids, found with sorted lists of the centroids' components.

For each dimension the centroids are sorted by their component. From a
vector's own component, each list is walked outward to both sides, and every
centroid that comes up is measured in full. Those not seen yet lie beyond the
frontier in every dimension. The walk ends once the squared distances to the
frontier add up to more than the nearest centroid's distance.

All arithmetic is in whole numbers, so results don't depend on how rows are
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.samples import kept

CLUSTERS = 16
ROUNDS = 3
WIDTH = 64
SCALE = 64
#: Scaled components beyond this would let squared distances overflow a long.
LARGEST = 1 << 27
#: Stands beyond both ends of a sorted list.
EDGE = 1 << 40
#: Numbers that one step of a walk holds at a time.
STEP_NUMBERS = 1 << 22


class SortedCentroids:
    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        edge = np.full((1, centroids.shape[1]), EDGE)
        self.values = np.concatenate([-edge, np.take_along_axis(centroids, self.order, 0), edge])

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each row; ties go to the smaller number."""
        step = max(1, STEP_NUMBERS // self.centroids.size)
        found = [self._walk(x[k:k + step]) for k in range(0, len(x), step)]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2

    def _walk(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        every = np.arange(x.shape[1])
        distance = np.full((len(x), len(self.centroids)), np.iinfo(np.int64).max)
        seen = np.zeros(distance.shape, bool)
        above = 1 + np.stack([np.searchsorted(self.values[1:-1, d], x[:, d]) for d in every], axis=1)
        below = above - 1
        rows = np.arange(len(x))
        while len(rows):
            down = x - self.values[below, every] <= self.values[above, every] - x
            reached = np.zeros((len(rows), len(self.centroids)), bool)
            np.put_along_axis(reached, self.order[np.where(down, below, above) - 1, every], True, axis=1)
            i, j = np.nonzero(reached & ~seen)
            distance[rows[i], j] = ((x[i] - self.centroids[j])**2).sum(axis=1)
            seen |= reached
            below, above = below - down, above + ~down
            left = ~seen.all(axis=1)
            rows, x, seen, below, above = (part[left] for part in (rows, x, seen, below, above))
            frontier = np.minimum(x - self.values[below, every], self.values[above, every] - x)
            left = (frontier**2).sum(axis=1) <= distance[rows].min(axis=1)
            rows, x, seen, below, above = (part[left] for part in (rows, x, seen, below, above))
        return distance.argmin(axis=1), distance.min(axis=1)


def scaled_vectors(vectors: DataFrame, key: str, embedding: str, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector`` of whole numbers, the components times ``scale`` rounded down.

    Left out are vectors of another width, with NULL or non-finite components
    or with scaled ones beyond ``LARGEST``, and rows without an id.
    """
    usable = F.forall(embedding, lambda v: v.isNotNull() & (F.abs(v.cast("double") * scale) <= LARGEST))
    return (vectors.where(F.col(key).isNotNull() & (F.size(embedding) == width) & usable)
            .select(F.col(key).cast("long").alias("id"),
                    F.transform(embedding, lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def _assigned(centroids: np.ndarray, result: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]):
    """A task's work: ``result`` of each batch's ids, numbers, centroids and distances."""
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        for batch in batches:
            x = batch["vector"].flatten().to_numpy().reshape(-1, centroids.shape[1])
            yield result(batch["id"], x, *lists.nearest(x))

    return assign


def _moved(numbers: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the mean of their vectors, rounded down; those without vectors stay.

    A batch sends a sum for each centroid and dimension, whatever its rows, and
    the driver gets one.
    """
    clusters, width = centroids.shape

    def sums(ids: pa.Array, x: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
        total = np.zeros_like(centroids)
        np.add.at(total, cluster, x)
        n = np.bincount(cluster, minlength=clusters)
        return pa.RecordBatch.from_pydict({"cluster": np.arange(clusters).repeat(width), "dimension": np.tile(np.arange(width), clusters),
                                           "n": n.repeat(width), "total": total.ravel()})

    found = (numbers.mapInArrow(_assigned(centroids, sums), "cluster long, dimension long, n long, total long")
             .groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    centroids = centroids.copy()
    for row in found.where("n > 0").collect():
        centroids[row["cluster"], row["dimension"]] = int(row["total"]) // row["n"]
    return centroids


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """Cluster, squared distance and centroid of every usable vector (see ``scaled_vectors``).

    The first centroids are the vectors whose ids have the smallest digests;
    fewer vectors than ``clusters`` make fewer clusters. Each round moves the
    centroids to the mean of their vectors. ``cluster_inertia`` and ``inertia``
    are the distances summed over the cluster and over all. Repeated rows count
    each time. Without usable vectors there are no rows.
    """
    numbers = kept(scaled_vectors(vectors, key, embedding, width, scale), "scaled-vectors")
    digest = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = numbers.orderBy(digest, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = _moved(numbers, centroids)

    def named(ids: pa.Array, x: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"id": ids, "cluster": cluster.astype(np.int32), "distance": distance})

    found = kept(numbers.mapInArrow(_assigned(centroids, named), "id long, cluster int, distance long"), "clusters")
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(k, inertia, sum(sums.values()), sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
             for k, inertia in sums.items()]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia",
                                                            "centroid_sha256")
