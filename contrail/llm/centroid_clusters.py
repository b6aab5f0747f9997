"""Cluster vectors around centroids, with exact integer arithmetic.

Components become integers, so that distances, sums and centroids don't depend on how
rows are spread over tasks. Each vector is stored once with its coordinates along the
``LEADING`` directions of greatest variance and the length of what these leave out. For
a vector and a centroid, the distance of the leading coordinates and the difference of
the two remaining lengths together are a lower bound of their distance. In each round
only centroids whose bound doesn't exceed the best distance found are compared in full,
in integers. Rounding of the stored coordinates is allowed for, so no nearer centroid is
missed.

A vector takes part if it has the right number of components, none of them null, NaN or
``LIMIT`` or more in size (whose distances might not fit in a long). Others are left
out. Repeated rows count as often as they appear, and ties go to the centroid with the
smaller number. If fewer vectors than clusters take part, there are only as many
clusters. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import load, stage

SCALE, LIMIT, LEADING = 1024, 2.0**17, 8
#: Relative error allowed for in stored coordinates (32-bit floats) and in sums of them.
_ERROR = 1e-6


class Rotation(NamedTuple):
    """The mean of all vectors and the directions along which they vary most."""

    centre: np.ndarray
    axes: np.ndarray

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each vector, and the length of the rest of it."""
        moved = vectors - self.centre
        leading = moved @ self.axes
        return leading, np.linalg.norm(moved - leading @ self.axes.T, axis=1)


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(kind)


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of each vector."""
    axes, beyond = rotation.apply(centroids.astype(float))
    bound = np.sqrt(((leading[:, None] - axes) ** 2).sum(axis=2) + (rest[:, None] - beyond) ** 2)
    size = np.sqrt((leading**2).sum(axis=1) + rest**2)[:, None] + np.sqrt((axes**2).sum(axis=1) + beyond**2)
    bound -= _ERROR * (size + 1)
    cluster = bound.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        # Ties matter as well: an equally near centroid with a smaller number wins.
        open_rows = np.flatnonzero((cluster != number) & (bound[:, number] <= np.sqrt(distance) * (1 + _ERROR)))
        found = ((vectors[open_rows] - centroid) ** 2).sum(axis=1)
        better = (found < distance[open_rows]) | ((found == distance[open_rows]) & (number < cluster[open_rows]))
        cluster[open_rows[better]], distance[open_rows[better]] = number, found[better]
    return cluster, distance


def _add_up(table: DataFrame, totals: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of the array that ``totals`` makes of each, all of one size.

    Tasks add up their batches, Spark adds up the tasks; the caller gets one array.
    """
    number = {"double": pa.float64(), "bigint": pa.int64()}[kind]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = totals(batch) if total is None else total + totals(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total, number)], ["slot", "total"])

    found = table.mapInArrow(sums, f"slot bigint, total {kind}").groupBy("slot").agg(F.sum("total").alias("total"))
    return np.array([total for _, total in sorted(map(tuple, found.collect()))])


def _principal_axes(table: DataFrame, width: int) -> Rotation:
    def moments(batch: pa.RecordBatch) -> np.ndarray:
        vectors = _matrix(batch.column(0), width, float)
        return np.concatenate(([len(vectors)], vectors.sum(axis=0), (vectors.T @ vectors).ravel()))

    total = _add_up(table.select("vector"), moments, "double")
    if not len(total):
        return Rotation(np.zeros(width), np.eye(width)[:, :LEADING])
    mean = total[1:width + 1] / total[0]
    spread = total[width + 1:].reshape(width, width) / total[0] - np.outer(mean, mean)
    return Rotation(mean, np.linalg.eigh(spread)[1][:, ::-1][:, :LEADING])


def cluster_vectors(table: DataFrame, width: int, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """The nearest centroid of each vector after ``rounds`` rounds.

    ``table`` has the columns ``vec_id`` and ``embedding``, an array of numbers. A
    component x becomes the whole number ``floor(SCALE * x)``. The first centroids are
    the vectors whose ids, with ``seed``, have the smallest SHA-256 digests. Each round
    replaces a centroid by the mean of its vectors, rounded down; one without vectors
    stays. Returns ``vec_id``, ``cluster``, its ``centroid``, the squared ``distance``,
    and the sums of distances over the cluster and over all vectors.
    """
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LIMIT))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = table.where(usable).select("vec_id", whole.alias("vector"))
    rotation = _principal_axes(kept, width)
    count = rotation.axes.shape[1]

    def rotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotation.apply(_matrix(batch.column("vector"), width, float))
            ends = np.arange(0, leading.size + 1, count, dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(leading.ravel(), pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest, pa.float32())],
                                             [*batch.schema.names, "leading", "rest"])

    id_type = table.schema["vec_id"].dataType.simpleString()
    stored = stage(kept.mapInArrow(rotated, f"vec_id {id_type}, vector array<int>, leading array<float>, rest float"),
                   "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, width)

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(batch.column("vector"), width, np.int64)
        leading = _matrix(batch.column("leading"), count, float)
        rest = batch.column("rest").to_numpy(zero_copy_only=False).astype(float)
        return vectors, *nearest(vectors, leading, rest, centroids, rotation)

    def summary(centroids: np.ndarray) -> np.ndarray:
        """For each cluster the number of its vectors, their distances' sum and their sum."""
        def sums(batch: pa.RecordBatch) -> np.ndarray:
            vectors, cluster, distance = assign(batch, centroids)
            rows = np.concatenate((np.ones((len(vectors), 1), np.int64), distance[:, None], vectors), axis=1)
            total = np.zeros((len(centroids), width + 2), np.int64)
            for number in range(len(centroids)):
                total[number] = rows[cluster == number].sum(axis=0)
            return total.ravel()

        return _add_up(stored.select("vector", "leading", "rest"), sums, "bigint").reshape(-1, width + 2)

    inertia = np.zeros(0, np.int64)
    for number in range(rounds + 1 if len(centroids) else 0):
        found = summary(centroids)
        inertia = found[:, 1]
        moved = np.where(found[:, :1] > 0, found[:, 2:] // np.maximum(found[:, :1], 1), centroids)
        if number == rounds or (moved == centroids).all():
            break
        centroids = moved

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(centroids.tolist(), pa.list_(pa.int64()))
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assign(batch, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64()),
                     pa.array(inertia[cluster], pa.int64()), pa.array(np.full(len(cluster), inertia.sum()), pa.int64()),
                     texts.take(pa.array(cluster))],
                    ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"])

    return stored.mapInArrow(results, f"vec_id {id_type}, cluster int, distance bigint, cluster_inertia bigint, "
                                      "inertia bigint, centroid array<bigint>")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a digest in place of the centroid."""
    found = cluster_vectors(load(spark, folder, "embeddings"), width=64)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
