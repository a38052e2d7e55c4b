"""Cluster vectors around centroids; each search skips the centroids that can't be nearest."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldsmith.llm.staging import stage

CLUSTERS, ROUNDS, DIMENSIONS, SCALE = 40, 5, 64, 256
#: Rows that search side by side.
BLOCK = 4096


class Centroids:
    """Centroids with the others of each one listed by distance."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.int64)
        k = len(places)
        apart = np.stack([np.square(self.places - p).sum(1) for p in self.places]) if k else np.zeros((0, 0), np.int64)
        lists = np.argsort(apart, axis=1, kind="stable")
        others = lists[lists != np.arange(k)[:, None]].reshape(k, max(0, k - 1))
        # A last entry beyond every distance ends each list.
        self.others = np.c_[others, np.zeros(k, np.int64)]
        self.apart = np.c_[np.take_along_axis(apart, others, 1), np.full(k, np.iinfo(np.int64).max)]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance; of equally near ones the smaller number.

        Orchard's search: walk the list of the nearest centroid so far, and
        change to the list of a nearer one as soon as it is found. A centroid
        more than twice as far from the current one as the vector is can't be
        nearer than that, nor can those after it. Distances are squared, hence four times.
        """
        rows = np.arange(len(vectors))
        best, at = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        distance = np.square(vectors - self.places[0]).sum(1)
        visited = np.zeros((len(vectors), len(self.places)), bool)
        visited[:, 0] = True
        while len(rows := rows[self.apart[best[rows], at[rows]] <= 4 * distance[rows]]):
            other = self.others[best[rows], at[rows]]
            at[rows] += 1
            new = ~visited[rows, other]
            i, other = rows[new], other[new]
            visited[i, other] = True
            found = np.square(vectors[i] - self.places[other]).sum(1)
            nearer = (found < distance[i]) | (found == distance[i]) & (other < best[i])
            i = i[nearer]
            best[i], distance[i], at[i] = other[nearer], found[nearer], 0
        return best, distance


def _blocks(batches, dimensions: int):
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK):
            part = batch.slice(i, BLOCK)
            yield part, np.frombuffer(b"".join(part.column("vector").to_pylist()), np.int32).reshape(-1, dimensions).astype(np.int64)


def _to_integers(scale: float, dimensions: int):
    def run(batches):
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            whole = np.floor(scale * values.astype(np.float64)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([v.tobytes() for v in whole], pa.binary())], names=["vec_id", "vector"])
    return run


def integer_vectors(vectors: DataFrame, column: str = "embedding", dimensions: int = DIMENSIONS, scale: float = SCALE) -> DataFrame:
    """vec_id and vector: each component as floor(scale * component), in 32 bits.

    Leaves out null vectors, those of another length, and those with a component
    that is null, not finite or beyond 2**27 once scaled: up to there distances are exact in 64 bits.
    """
    v, most = F.col(column), float(1 << 27)
    kept = vectors.where((F.size(v) == dimensions) & F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < most, F.lit(False))))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector")).mapInArrow(
        _to_integers(scale, dimensions), "vec_id long, vector binary")


def _totals(centroids: Centroids, dimensions: int):
    """Each cluster's count and sum over a task's vectors; the count comes as one component more."""
    def run(batches):
        totals = np.zeros((len(centroids.places), dimensions + 1), np.int64)
        for _, vectors in _blocks(batches, dimensions):
            best, _ = centroids.nearest(vectors)
            order = np.argsort(best, kind="stable")
            there, first = np.unique(best[order], return_index=True)
            totals[there, :-1] += np.add.reduceat(vectors[order], first, axis=0)
            totals[:, -1] += np.bincount(best, minlength=len(totals))
        there = np.flatnonzero(totals[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(list(totals[there]), pa.list_(pa.int64()))], names=["cluster", "totals"])
    return run


def _moved(vectors: DataFrame, centroids: Centroids, dimensions: int) -> Centroids:
    """Centroids at the rounded-down mean of their vectors; only one row for each component reaches the driver."""
    sums = (vectors.mapInArrow(_totals(centroids, dimensions), "cluster long, totals array<long>")
            .select("cluster", F.posexplode("totals").alias("i", "part")).groupBy("cluster", "i").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    total = {(r.cluster, r.i): int(r.total) for r in sums.collect()}
    places = centroids.places.copy()
    for cluster, i in total:
        if i < dimensions:
            places[cluster, i] = total[cluster, i] // total[cluster, dimensions]
    return Centroids(places)


def _assigned(centroids: Centroids, dimensions: int):
    def run(batches):
        for batch, vectors in _blocks(batches, dimensions):
            best, distance = centroids.nearest(vectors)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, column: str = "embedding", dimensions: int = DIMENSIONS,
                    scale: float = SCALE, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector to one of ``clusters`` centroids: vec_id, cluster, distance; and the centroids.

    Vectors become integers (``integer_vectors`` says which are left out), so
    results are exact and don't hang on partitions. The first centroids are the
    vectors whose vec_id has the smallest hash. Each round assigns all vectors
    and moves every centroid to the mean of its vectors, rounded down; one
    without vectors stays. ``distance`` is squared.

    With fewer vectors than clusters each vector begins as a centroid; without
    vectors there are no rows. Repeated vectors count each; where centroids are
    equally near, also equal ones, the smaller number wins. A null vec_id is hashed as
    the text ``null``. Other columns are ignored.
    """
    whole = stage(integer_vectors(vectors, column, dimensions, scale), "integer-vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    first = whole.orderBy(rank, "vector").limit(clusters).select("vector").collect()
    centroids = Centroids(np.array([np.frombuffer(r.vector, np.int32) for r in first], np.int64).reshape(-1, dimensions))
    for _ in range(rounds if first else 0):
        centroids = _moved(whole, centroids, dimensions)
    return whole.mapInArrow(_assigned(centroids, dimensions), "vec_id long, cluster int, distance long"), centroids.places


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's cluster, with the inertia of the cluster and of all, and a digest of the centroid."""
    found, places = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    found = stage(found, "clusters")
    inertia = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [(c, inertia[c], sum(inertia.values()), sha256(",".join(map(str, places[c].tolist())).encode()).hexdigest()) for c in inertia]
    clusters = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
