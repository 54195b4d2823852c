"""Clusters vectors around centroids by exact integer arithmetic.

Each round assigns every vector to its nearest centroid and moves the
centroids to the means of their vectors.  A vector keeps the distances to its
nearest and second nearest centroid from the round that last compared it with
all centroids.  All centroids of all rounds are retained, so that these bounds
are loosened by how far the centroids are from where they stood in that round,
not by the sum of their moves since: a centroid that came back costs nothing.
Only vectors whose loosened bounds meet are compared with all centroids again.

Components are integers of at most ``LARGEST`` in size, so that squared
distances fit a long.  Defined results: vectors of another length and vectors
with a null or non-finite component are left out; larger components count as
``LARGEST``; repeated rows are assigned alike; with fewer vectors than
centroids asked for, each vector starts one; an empty table gives an empty
result; null ids start centroids only if there are no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.tables import Workspace

LARGEST = 1 << 27

#: Relative error allowed for in bounds; those of double precision are far smaller.
_SLACK = 1e-9
_STATE = "vec_id long, vector array<int>, cluster int, nearest double, second double, compared int"


def whole_components(vectors: DataFrame, size: int, scale: int, id: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """Rows (vec_id, vector) with components floor(scale * x), of the vectors with ``size`` finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(
        F.lit(float(LARGEST)), x.cast("double") * scale))).cast("int"))
    return vectors.where((F.size(vector) == size) & finite).select(F.col(id).alias("vec_id"), whole.alias("vector"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector (row) to every centroid (column)."""
    size = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    if int(size) ** 2 * vectors.shape[1] < 1 << 50:  # all sums are whole numbers that a double holds
        vectors, centroids = vectors.astype(float), centroids.astype(float)
    found = (vectors ** 2).sum(1)[:, None] - 2 * (vectors @ centroids.T) + (centroids ** 2).sum(1)
    return found.astype(np.int64)


class Assignment:
    """Assigns vectors to the last centroids of ``history``, which holds those of every round."""

    def __init__(self, history: list[np.ndarray]):
        self.history = history
        # moved[t, j]: how far centroid j is from where it stood in round t.
        self.moved = np.sqrt(np.square(np.stack(history) - history[-1]).sum(2, dtype=float)) * (1 + _SLACK)

    def still_nearest(self, cluster: np.ndarray, nearest: np.ndarray, second: np.ndarray,
                      compared: np.ndarray) -> np.ndarray:
        """Whether the old bounds prove that the old cluster is nearest still; never true on ties."""
        if self.moved.shape[1] == 1:
            return compared >= 0
        order = np.argsort(self.moved, axis=1)
        furthest = np.where(order[compared, -1] == cluster, self.moved[compared, order[compared, -2]],
                            self.moved[compared, order[compared, -1]])
        upper = nearest + self.moved[compared, cluster]
        return (compared >= 0) & (upper * (1 + _SLACK) < (second - furthest) * (1 - _SLACK))

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            cluster, nearest, second, compared = (batch.column(name).to_numpy(zero_copy_only=False).copy()
                                                  for name in ("cluster", "nearest", "second", "compared"))
            again = np.flatnonzero(~self.still_nearest(cluster, nearest, second, compared))
            if len(again):
                found = squared_distances(_matrix(batch.take(pa.array(again))), self.history[-1])
                cluster[again] = found.argmin(1)  # the first of equal ones
                ends = np.partition(found, 1, axis=1)[:, :2] if found.shape[1] > 1 else np.repeat(found, 2, axis=1)
                nearest[again], second[again] = np.sqrt(ends.T)
                compared[again] = len(self.history) - 1
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(cluster),
                                              pa.array(nearest), pa.array(second), pa.array(compared)],
                                             ["vec_id", "vector", "cluster", "nearest", "second", "compared"])


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per cluster and component with what this task's vectors add to it."""
    sums: dict[int, np.ndarray] = {}
    counts: dict[int, int] = {}
    for batch in batches:
        vectors, cluster = _matrix(batch), batch.column("cluster").to_numpy()
        for j in np.unique(cluster).tolist():
            own = vectors[cluster == j]
            sums[j] = sums.get(j, 0) + own.sum(0)
            counts[j] = counts.get(j, 0) + len(own)
    for j, total in sums.items():
        n = len(total)
        yield pa.RecordBatch.from_arrays([pa.array([j] * n, pa.int32()), pa.array(range(n), pa.int32()),
                                          pa.array(total), pa.array([counts[j]] * n, pa.int64())],
                                         ["cluster", "component", "total", "n"])


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floors of the means of every cluster's vectors; empty clusters keep their centroid."""
    parts = assigned.select("vector", "cluster").mapInArrow(
        _partial_sums, "cluster int, component int, total long, n long")
    moved = centroids.copy()
    # One row per component of each centroid.
    for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row.cluster, row.component] = row.total // row.n
    return moved


def assign(spark: SparkSession, vectors: DataFrame, k: int, rounds: int, order: Column) -> DataFrame:
    """Cluster rows (vec_id, vector); the first ``k`` vectors by ``order`` are the first centroids.

    Per vector its ``cluster`` and squared ``distance``, and per cluster its ``centroid``.
    """
    work = Workspace(spark, "clustering")
    state = work.keep(vectors.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(0.0).alias("nearest"),
                                     F.lit(0.0).alias("second"), F.lit(-1).alias("compared")), "vectors")
    first = state.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    history = [np.array([row.vector for row in first], np.int64)]
    for r in range(rounds + 1 if first else 0):
        state = work.keep(state.mapInArrow(Assignment(history), _STATE), f"round_{r}")
        if r < rounds:
            history.append(_means(state, history[-1]))
    centroids = spark.createDataFrame([(j, c.tolist()) for j, c in enumerate(history[-1])],
                                      "cluster int, centroid array<long>")
    squares = F.zip_with("vector", "centroid", lambda x, c: (x - c) * (x - c))
    return state.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("distance"),
        "centroid")
