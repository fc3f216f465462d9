"""Exact k-means over integer vectors, with most centroids ruled out by a few coordinates.

The vectors are rotated onto their principal axes. Each keeps its leading rotated coordinates
and the length of what they leave out, its residual. For a vector and a centroid, the squared
distance of the leading coordinates plus the squared difference of the residuals is never more
than their squared distance. A centroid whose bound exceeds the best distance found so far is
passed over; the others are measured in whole numbers, so the result doesn't depend on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.llm.saved import saved

#: Larger components could overflow 64 bits when squared differences are added up.
LARGEST = 1 << 27
#: Vectors that are stored and compared together.
BLOCK = 2048

_BLOCKS = "ids binary, no_id binary, vectors binary, leading binary, residual binary"


@dataclass(frozen=True)
class Clusters:
    """``vectors`` has id, cluster and distance (squared) of every vector; the lists go by cluster."""
    vectors: DataFrame
    centroids: list[list[int]]
    sizes: list[int]
    inertia: list[int]


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int, width: int) -> DataFrame:
    """``id`` and ``v``: each component times ``scale``, rounded down.

    Left out are vectors that are NULL, have another number of components than ``width`` or
    hold one that is NULL, not finite or, scaled, beyond 2^27.
    """
    wide = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return vectors.where((F.size(vector) == width) & usable).select(
        F.col(key).cast("long").alias("id"), F.transform(wide, lambda x: F.floor(x)).alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors whose ids have the smallest SHA-256 of ``seed:id``, in that order.

    Fewer vectors give fewer centroids. Rows with one id go by their components, and rows
    without an id come last.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [list(r["v"]) for r in vectors.orderBy(order.asc_nulls_last(), "v").select("v").limit(k).collect()]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.concatenate(vectors.to_numpy()).astype(np.int64).reshape(-1, width) if len(vectors) else \
        np.zeros((0, width), np.int64)


def principal_axes(vectors: DataFrame, width: int, leading: int) -> np.ndarray:
    """The ``leading`` directions in which the vectors differ most, as columns.

    Partitions add up their own products, so that one matrix for each reaches the next step.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.hstack([_matrix(batch["v"], width), np.ones((len(batch), 1))])
            total += rows.T @ rows
        at = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"i": at[0], "j": at[1], "x": total.ravel()})

    sums = np.zeros((width + 1, width + 1))
    cells = vectors.select("v").mapInPandas(products, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x"))
    for i, j, x in cells.collect():  # (width + 1)^2 numbers
        sums[i, j] = x
    mean = sums[-1, :-1] / max(1.0, sums[-1, -1])
    spread = sums[:-1, :-1] / max(1.0, sums[-1, -1]) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :leading]


def split_off(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's coordinates along ``axes``, and the length of the rest."""
    leading = vectors @ axes
    return leading, np.sqrt(np.maximum(0.0, (vectors.astype(float) ** 2).sum(1) - (leading ** 2).sum(1)))


def _packed(vectors: DataFrame, axes: np.ndarray, width: int) -> DataFrame:
    """The vectors in blocks, with leading coordinates and residuals, one row a block."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                rows = _matrix(part["v"], width)
                leading, residual = split_off(rows, axes)
                yield pd.DataFrame({
                    "ids": [part["id"].to_numpy(np.int64).tobytes()],
                    "no_id": [part["no_id"].to_numpy(bool).tobytes()],
                    "vectors": [rows.astype(np.int32).tobytes()], "leading": [leading.tobytes()],
                    "residual": [residual.tobytes()]})

    # pandas would turn ids with gaps into floats.
    whole = vectors.select(F.coalesce("id", F.lit(0)).alias("id"), F.col("id").isNull().alias("no_id"), "v")
    return saved(whole.mapInPandas(pack, _BLOCKS), "vector-blocks")


def nearest(vectors: np.ndarray, leading: np.ndarray, residual: np.ndarray, centroids: np.ndarray,
            axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, ties to the first; the squared distance; and pairs measured."""
    ahead, rest = split_off(centroids, axes)
    bounds = (residual[:, None] - rest) ** 2
    for c, at in enumerate(ahead):
        bounds[:, c] += ((leading - at) ** 2).sum(1)
    # Rounding may lift a bound a little above the true distance; this is far more than it can be.
    lengths = (leading ** 2).sum(1) + residual ** 2
    bounds -= 1e-9 * (lengths[:, None] + (ahead ** 2).sum(1) + rest ** 2) + 1e-6
    cluster = bounds.argmin(1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(1)
    measured = len(vectors)
    for c, centroid in enumerate(centroids):
        near = np.flatnonzero((bounds[:, c] <= distance) & (cluster != c))
        measured += len(near)
        found = ((vectors[near] - centroid) ** 2).sum(1)
        closer = (found < distance[near]) | ((found == distance[near]) & (c < cluster[near]))
        cluster[near[closer]], distance[near[closer]] = c, found[closer]
    return cluster, distance, measured


def _unpacked(row, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(row.vectors, np.int32).astype(np.int64).reshape(-1, width)
    return vectors, np.frombuffer(row.leading).reshape(len(vectors), -1), np.frombuffer(row.residual)


def _totals(blocks: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Per cluster: number of vectors, summed distance and summed components."""
    k, width = centroids.shape
    half = (1 << 32) - 1  # distances are added up in two halves, which can't overflow

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, width + 3), np.int64)
        for batch in batches:
            for row in batch.itertuples():
                vectors, leading, residual = _unpacked(row, width)
                cluster, distance, _ = nearest(vectors, leading, residual, centroids, axes)
                rows = np.column_stack([np.ones_like(distance), distance >> 32, distance & half, vectors])
                for c in np.unique(cluster):
                    total[c] += rows[cluster == c].sum(0)
        at = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"i": at[0], "j": at[1], "x": total.ravel()})

    total = np.zeros((k, width + 3), object)
    cells = blocks.select("vectors", "leading", "residual").mapInPandas(add, "i int, j int, x long").groupBy(
        "i", "j").agg(F.sum(F.col("x").cast("decimal(38,0)")))
    for i, j, x in cells.collect():  # k * (width + 3) numbers
        total[i, j] = int(x)
    return np.column_stack([total[:, 0], (total[:, 1] * (half + 1)) + total[:, 2], total[:, 3:]])


def cluster_vectors(vectors: DataFrame, width: int, k: int = 8, rounds: int = 10, seed: int = 3,
                    leading: int = 16) -> Clusters:
    """``rounds`` rounds of k-means over ``whole_vectors``, then a last assignment.

    A round moves each centroid to the mean of its vectors, rounded down; one without vectors
    stays. Ties go to the smaller cluster. Repeated rows each count. Without vectors there are
    no clusters.
    """
    centroids = np.array(first_centroids(vectors, k, seed), np.int64).reshape(-1, width)
    if not len(centroids):
        return Clusters(vectors.selectExpr("id", "0 as cluster", "0L as distance").where("false"), [], [], [])
    axes = principal_axes(vectors, width, min(leading, width))
    blocks = _packed(vectors, axes, width)
    for _ in range(rounds):
        total = _totals(blocks, centroids, axes)
        centroids = np.array([[s // row[0] for s in row[2:]] if row[0] else list(old)
                              for row, old in zip(total, centroids)], np.int64)
    total = _totals(blocks, centroids, axes)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                cluster, distance, _ = nearest(*_unpacked(row, width), centroids, axes)
                ids = pd.array(np.frombuffer(row.ids, np.int64), "Int64")
                ids[np.frombuffer(row.no_id, bool)] = pd.NA
                yield pd.DataFrame({"id": ids, "cluster": cluster, "distance": distance})

    return Clusters(blocks.mapInPandas(assign, "id long, cluster int, distance long"), centroids.tolist(),
                    [int(x) for x in total[:, 0]], [int(x) for x in total[:, 1]])
