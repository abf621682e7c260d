"""Centroid clustering with bounds that follow the norm of each centroid's total move.

Vectors become whole numbers, so distances, ties and averages are exact.  For each
vector and centroid the distance last computed is kept with the round in which
it was.  All earlier centroids are kept too, so a stored distance is loosened by
how far its centroid now is from where it was then; summing the moves of single
rounds would give a looser bound whenever a centroid turns back.  A vector whose
bounds show that its own centroid is still strictly nearest costs no distance;
otherwise only the centroids that fail the bound are measured anew.

A round is one pass over a stored table.  Tasks add up their vectors by cluster,
so a cluster of any size costs one sum per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm.storage import discard, materialize, table

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
# Whole components beyond this could overflow a squared distance.
GREATEST = 1 << 27
# Rounding of square roots is far below this share of a distance.
_SLACK = 1e-9

_STATE = "vector array<int>, cluster int, squared array<long>, measured array<int>"


def _matrix(column: pa.Array, kind=np.int64) -> np.ndarray:
    """Lists of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))


def whole_vectors(df: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Rows whose vector is null, has another length, or holds a null or a number
    that is not finite are left out.  A component beyond ``GREATEST`` afterwards
    is an error.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0), batch.column(1)
            right = np.nan_to_num(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False).astype(float), nan=-1) == dimensions
            ids, lists = ids.filter(pa.array(right)), lists.filter(pa.array(right))
            values = _matrix(lists, float)  # null components become NaN
            good = np.isfinite(values).all(1) if dimensions else np.ones(len(values), bool)
            values = np.floor(values[good] * scale)
            if np.abs(values).max(initial=0) > GREATEST:
                raise ValueError(f"a component beyond {GREATEST / scale} has no exact squared distance")
            yield pa.RecordBatch.from_arrays([ids.filter(pa.array(good)), _lists(values.astype(np.int32), pa.int32())], names=["vec_id", "vector"])

    picked = df.select(F.col(id_col).alias("vec_id"), F.col(vector).alias("vector"))
    return picked.mapInArrow(convert, f"vec_id {df.schema[id_col].dataType.simpleString()}, vector array<int>")


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``1:<vec_id>``; equal ids go by their vectors."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to the centroid in the same row."""
    return ((vectors - centroids) ** 2).sum(1)


def nearest(
    vectors: np.ndarray, cluster: np.ndarray, squared: np.ndarray, measured: np.ndarray, history: np.ndarray
) -> tuple[np.ndarray, int]:
    """New cluster of every vector; brings ``squared`` and ``measured`` up to date where needed.

    ``history`` holds the centroids of every round so far.  Also returns how many
    distances were computed.
    """
    now, clusters = len(history) - 1, history.shape[1]
    # How far each centroid has come since each earlier round.
    moved = np.sqrt(((history - history[-1]) ** 2).sum(2).astype(float))
    rows = np.arange(len(vectors))
    low = np.sqrt(squared.astype(float)) * (1 - _SLACK) - moved[measured, np.arange(clusters)] * (1 + _SLACK)
    own = np.sqrt(squared[rows, cluster].astype(float)) * (1 + _SLACK) + moved[measured[rows, cluster], cluster] * (1 + _SLACK)
    low[rows, cluster] = np.inf
    unsure = np.flatnonzero(low.min(1) <= own)
    # Measure the own centroid first: often that settles it.
    mine = cluster[unsure]
    squared[unsure, mine], measured[unsure, mine] = _squared(vectors[unsure], history[-1][mine]), now
    exact = np.sqrt(squared[unsure, mine].astype(float)) * (1 + _SLACK)
    row, rival = np.nonzero(low[unsure] <= exact[:, None])
    row = unsure[row]
    for a in range(0, len(row), 1 << 16):
        r, c = row[a : a + (1 << 16)], rival[a : a + (1 << 16)]
        squared[r, c], measured[r, c] = _squared(vectors[r], history[-1][c]), now
    # Only centroids measured in this round can be the nearest or tie with it.
    fresh = np.where(measured[unsure] == now, squared[unsure], np.iinfo(np.int64).max)
    out = cluster.copy()
    out[unsure] = fresh.argmin(1)
    return out, len(unsure) + len(row)


def _assign(history: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(1))
            if batch.num_columns == 2:
                squared = np.stack([_squared(vectors, c) for c in history[-1]], 1)
                cluster, measured = squared.argmin(1), np.zeros(squared.shape, np.int32)
            else:
                squared, measured = _matrix(batch.column(3)).copy(), _matrix(batch.column(4), np.int32).copy()
                cluster, _ = nearest(vectors, batch.column(2).to_numpy().astype(np.int64), squared, measured, history)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), _lists(squared, pa.int64()), _lists(measured, pa.int32())],
                names=["vec_id", *(f.split()[0] for f in _STATE.split(", "))],
            )

    return assign


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's vectors added up by cluster: one row per cluster and component."""
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        cluster, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
        for c in np.unique(cluster):
            own = vectors[cluster == c]
            held[int(c)] = held.get(int(c), 0) + np.append(own.sum(0), len(own))
    for c, total in held.items():
        n = len(total) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, c), pa.int32()), pa.array(np.arange(n), pa.int32()), pa.array(total[:-1]), pa.array(np.full(n, total[-1]))],
            names=["cluster", "component", "total", "n"],
        )


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors averaged and rounded down; empty ones stay."""
    sums = state.select("cluster", "vector").mapInArrow(_sums, "cluster int, component int, total long, n long")
    out = centroids.copy()
    for r in sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        out[r["cluster"], r["component"]] = r["total"] // r["n"]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Assign every row of ``vectors`` (see ``whole_vectors``) and return the final centroids.

    The table has ``vec_id``, ``cluster`` and the squared ``distance``.  Ties go to
    the smaller number; repeated rows share their cluster.  With fewer vectors
    than ``clusters`` each starts one; no vectors give an empty table.  The driver
    holds ``clusters`` centroids for each round, whatever the number of vectors.
    """
    centroids = first_centroids(vectors, clusters)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    history, state = centroids[None], vectors
    for done in range(rounds + 1):
        last, state = state, materialize(state.mapInArrow(_assign(history), f"vec_id {kind}, {_STATE}"), "cluster_state")
        if done:
            discard(last)
        if done < rounds:
            history = np.concatenate((history, _moved(state, history[-1])[None]))

    final = history[-1]

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = final[batch.column(2).to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(_squared(_matrix(batch.column(1)), own) if batch.num_rows else [], pa.int64())],
                names=["vec_id", "cluster", "distance"],
            )

    return state.select("vec_id", "vector", "cluster").mapInArrow(distances, f"vec_id {kind}, cluster int, distance long"), final


def clustering_report(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """Every vector's cluster and distance, with the cluster's figures beside it."""
    found, centroids = cluster_vectors(whole_vectors(embeddings, dimensions), clusters, rounds)
    inertia = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    rows = [(k, v, sum(inertia.values()), ",".join(map(str, centroids[k]))) for k, v in inertia.items()]
    figures = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    # One row per cluster.
    return found.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of all document vectors."""
    return clustering_report(table(spark, base_dir, "embeddings"))
