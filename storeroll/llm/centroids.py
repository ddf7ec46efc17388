"""K-means that recomputes distances only where stored bounds can't settle a vector's cluster.

Each vector keeps its distances to the nearest and the second nearest centroid
as of the round in which they were last computed. The centroids of all rounds
are kept too. In a later round the first distance can have grown, and the
second shrunk, by no more than the straight line between a centroid's place
then and now, which is shorter than the sum of its steps in between. Where the
loosened bounds still tell the two apart, the vector stays without any
distance being computed; all others are compared with every centroid again.

Vectors and centroids hold integers, so all distances, sums and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.sources.fs import stored

STATE = "vec_id bigint, vector array<bigint>, cluster int, nearest double, second double, seen int"
#: Bounds must differ by this share at least, which covers the rounding of square roots.
SLACK = 1e-9


def whole_vectors(rows: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """(vec_id, vector): the vectors of ``size`` finite components, each turned into floor(scale * component).

    Null vectors and those of another length or with a null, NaN or infinite component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    values = rows.select("vec_id", F.col(column).cast("array<double>").alias("vector"))
    return values.where((F.size("vector") == size) & F.forall("vector", finite)).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    points = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
    most = isqrt(2**60 // max(points.shape[1], 1))
    if len(points) and (points.max() > most or points.min() < -most):
        raise ValueError(f"components beyond {most} give squared distances that no 64-bit number holds")
    return points


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point (row) to each centroid (column)."""
    return (points**2).sum(1)[:, None] - 2 * (points @ centroids.T) + (centroids**2).sum(1)


class Bounds:
    """How far stored distances must be loosened, by the round in which they were computed and the nearest centroid."""

    def __init__(self, history: list[np.ndarray]):
        moved = np.sqrt(((np.array(history) - history[-1]) ** 2).sum(2))
        self._own = moved
        self._others = np.stack([np.delete(moved, j, 1).max(1, initial=0) for j in range(moved.shape[1])], 1)

    def hold(self, cluster: np.ndarray, nearest: np.ndarray, second: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Whether the nearest centroid must still be the same one, with no other as near."""
        return (nearest + self._own[seen, cluster]) * (1 + SLACK) < (second - self._others[seen, cluster]) * (1 - SLACK)


def reassign(batch: pa.RecordBatch, history: list[np.ndarray], bounds: Bounds) -> pa.RecordBatch:
    """The rows of ``batch`` (STATE) with each vector in the cluster of the last centroids of ``history``; ties go to the smaller number."""
    points = _matrix(batch)
    cluster, nearest, second, seen = (batch.column(i).to_numpy().copy() for i in range(2, 6))
    open_ = np.flatnonzero(~bounds.hold(cluster, nearest, second, seen))
    distances = squared_distances(points[open_], history[-1])
    first, rows = distances.argmin(1), np.arange(len(open_))
    cluster[open_], seen[open_] = first, len(history) - 1
    nearest[open_] = np.sqrt(distances[rows, first])
    others = distances.astype(float)
    others[rows, first] = np.inf
    second[open_] = np.sqrt(others.min(1))
    columns = [batch.column(0), batch.column(1), *map(pa.array, (cluster, nearest, second, seen))]
    return pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _assigner(history: list[np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history)
        for batch in batches:
            yield reassign(batch, history, bounds)

    return assign


@dataclass(frozen=True)
class Clusters:
    """``members``: (vec_id, cluster, distance), the distance squared; ``centroids``: a row of integers for each cluster."""

    members: DataFrame
    centroids: np.ndarray


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down means of all clusters; an empty cluster keeps its centroid. One row per cluster reaches the driver."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, count, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [x // count for x in total]
    return moved


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> Clusters:
    """Group ``vectors`` (vec_id, vector of integers, all of one length) by ``rounds`` of k-means.

    The first centroids are the vectors with the smallest SHA-256 of
    '<seed>:<vec_id>', in that order. Each round assigns all vectors and then moves
    the centroids; a last assignment follows. Repeated rows count as often as
    they occur, and with fewer vectors than clusters there are fewer clusters.
    """
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(chosen, "vector").limit(clusters).select("vector").collect()
    if not first:
        members = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
        return Clusters(members, np.zeros((0, 0), np.int64))
    history = [np.array([row.vector for row in first], np.int64)]

    unknown = [F.lit(0), F.lit(float("inf")), F.lit(0.0), F.lit(0)]
    state = vectors.select("vec_id", "vector", *(x.alias(name) for x, name in zip(unknown, ("cluster", "nearest", "second", "seen"), strict=True)))
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assigner(history), STATE), "clusters")
        history = [*history, _means(state, history[-1])]

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assigner(history)(batches):
            own = history[-1][batch.column("cluster").to_numpy()]
            distance = ((_matrix(batch) - own) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return Clusters(stored(state.mapInArrow(measured, "vec_id bigint, cluster int, distance bigint"), "clusters"), history[-1])


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 finite components, with its squared distance, sums of these and a digest of the centroid."""
    found = cluster(whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "embedding", 64, 64))
    sums = dict(found.members.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in found.centroids.tolist()]
    table = spark.createDataFrame(
        [(i, total, sum(sums.values()), digests[i]) for i, total in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return found.members.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
