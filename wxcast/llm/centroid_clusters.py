"""Centroid clustering that scans again only the vectors whose centroid may have changed.

Every vector keeps its distance to its own centroid and a lower bound on the distance to every
other one.  When centroids move, that bound must be loosened.  How far another centroid's move can
bring it nearer to a vector depends on where the vector lies: all vectors of a cluster lie in a
sphere round its old centroid, and in the plane through that centroid and the line of the move the
sphere is seen under a bounded angle.  A centroid that moves across or away from the sphere costs
little or nothing, where the plain bound would lose the whole length of the move.

Vectors hold integers and distances are exact; the bounds only decide which vectors are scanned.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxcast.llm.storage import stored

#: Components are whole steps of 1 / STEPS, and held within these limits so that a squared distance fits 64 bits.
STEPS, LIMIT = 64, 1 << 27

#: Relative error allowed for in bounds, far above that of double precision.
SLACK = 1e-9

_STATE = "vec_id long, vector array<int>, cluster int, distance long, others double"


def whole_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and the integer ``vector`` of each row of exactly ``width`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(
        "embedding",
        lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * STEPS))).cast("int"),
    )
    return vectors.where((F.size("embedding") == width) & finite).select("vec_id", steps.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the least digests, in that order; rows without an id are never taken."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = vectors.where("vec_id IS NOT NULL").orderBy(digest, "vector").limit(k).collect()
    return np.array([row["vector"] for row in drawn], np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer another centroid can have come to any vector of each cluster.

    ``old`` and ``new`` hold the centroids before and after the move; all vectors of cluster ``j``
    lie within ``radius[j]`` of ``old[j]``.  For a move of length ``s`` with middle ``m``, a point
    seen from ``m`` at an angle ``a`` to the direction of the move gains at most ``s cos a``.
    """
    move = (new - old).astype(float)
    length = np.linalg.norm(move, axis=1)
    aside = old[None, :, :] - (old + new)[:, None, :] / 2  # from the middle of move i to centre j
    apart = np.linalg.norm(aside, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(np.einsum("ijd,id->ij", aside, move) / (apart * length[:, None]), -1, 1))
        half = np.arcsin(np.clip(radius[None, :] / apart, 0, 1))
    # A sphere that contains the middle, or a centre upon it, is seen in every direction.
    nearest = np.where(apart > radius[None, :], np.nan_to_num(angle - half), 0)
    gain = length[:, None] * np.cos(np.clip(nearest, 0, np.pi / 2))
    np.fill_diagonal(gain, 0)
    return gain.max(axis=0, initial=0)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid."""
    return np.stack([np.square(vectors - c).sum(axis=1) for c in centroids], axis=1)


def _scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equally near ones), its squared distance, and the distance of the next."""
    far = _distances(vectors, centroids)
    nearest = far.argmin(axis=1)
    rows = np.arange(len(far))
    distance = far[rows, nearest]
    far[rows, nearest] = np.iinfo(np.int64).max
    return nearest, distance, np.sqrt(far.min(axis=1).astype(float))


def _assign(centroids: np.ndarray, loosened: np.ndarray | None) -> Callable:
    """Function for ``mapInArrow`` that gives vectors their centroid; without ``loosened`` all are scanned."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            vectors = column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)
            if not len(vectors):
                continue
            if loosened is None:
                cluster, distance, others = _scan(vectors, centroids)
            else:
                cluster = batch.column("cluster").to_numpy().astype(np.int64)
                distance = np.square(vectors - centroids[cluster]).sum(axis=1)
                others = batch.column("others").to_numpy() * (1 - SLACK) - loosened[cluster] * (1 + SLACK)
                unsure = np.flatnonzero(np.sqrt(distance.astype(float)) * (1 + SLACK) >= others)
                if len(unsure):
                    cluster[unsure], distance[unsure], others[unsure] = _scan(vectors[unsure], centroids)
            yield pa.record_batch(
                [batch.column("vec_id"), column, pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(others)],
                names=["vec_id", "vector", "cluster", "distance", "others"],
            )

    return assign


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector after ``rounds`` moves of ``k`` centroids, and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Rows whose embedding is
    NULL, has another width or holds a NULL or a component that is not finite take no part.  Returns ``vec_id``,
    ``cluster`` and ``distance`` (squared, in steps of 1 / STEPS).  Of equally near centroids the
    smaller number wins.  Centroids are rounded down to whole steps; an empty cluster keeps its own.
    Rows that repeat an id are vectors of their own.  With fewer than ``k`` vectors each starts a
    cluster; without any the result is empty.
    """
    whole = whole_vectors(vectors.select("vec_id", "embedding"), width)
    centroids = first_centroids(whole, k, seed)
    if not len(centroids):
        return whole.limit(0).selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids
    state = stored(whole.mapInArrow(_assign(centroids, None), _STATE), "clusters")
    for _ in range(rounds):
        # One row per cluster: k rows of width + 2 numbers.
        sums = [F.sum(F.get("vector", F.lit(i))).alias(f"sum_{i}") for i in range(width)]
        members = state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("far"), *sums).collect()
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for row in members:
            moved[row["cluster"]] = [row[f"sum_{i}"] // row["n"] for i in range(width)]
            radius[row["cluster"]] = np.sqrt(float(row["far"])) * (1 + SLACK)
        loosened = loosening(centroids, moved, radius)
        centroids = moved
        state = stored(state.mapInArrow(_assign(centroids, loosened), _STATE), "clusters")
    return state.select("vec_id", "cluster", "distance"), centroids
