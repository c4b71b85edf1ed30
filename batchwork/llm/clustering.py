"""Clusters of vectors around centroids, found by an equal-average equal-variance search.

Vectors are scaled to whole numbers, so that distances, ties and new centroids are exact and
reruns agree.  The search keeps the centroids in order of their mean component.  From a vector's own
mean it scans outward and rules centroids out by two bounds on the squared distance of x and y::

    d(x, y)  >=  n * (mean x - mean y)**2  +  (deviation x - deviation y)**2

where the deviation is the length of a vector less its mean.  Once the first term alone exceeds the
best distance so far, all centroids further out are ruled out too.  Only those that pass both
bounds have their distance computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from batchwork.llm.staging import staged

# Greater components are taken as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
# Rounding of the bounds, as a part of the squared lengths involved; ruling out must never be wrong.
SLACK = 1e-9


def whole_vectors(column: pa.Array, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a list column that hold ``dims`` finite numbers, and ``floor(scale * x)`` of these."""
    full = pc.equal(pc.list_value_length(column), dims).fill_null(False)
    values = column.filter(full).flatten().cast(pa.float64()).fill_null(math.nan)
    values = values.to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    whole = np.floor(np.clip(values[finite] * scale, -LARGEST, LARGEST)).astype(np.int64)
    return np.flatnonzero(full.to_numpy(zero_copy_only=False))[finite], whole


def _moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, deviation and squared length of every row."""
    mean = vectors.mean(axis=1)
    return mean, np.sqrt(((vectors - mean[:, None]) ** 2).sum(axis=1)), (vectors.astype(float) ** 2).sum(axis=1)


class CentroidSearch:
    """Finds the nearest of some centroids, given as rows of whole numbers."""

    def __init__(self, centroids: np.ndarray):
        means, deviations, squares = _moments(centroids)
        self.numbers = np.argsort(means, kind="stable")
        self.centroids = centroids[self.numbers]
        self.means, self.deviations, self.squares = (part[self.numbers] for part in (means, deviations, squares))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it; the smaller number wins a tie."""
        dims, last = vectors.shape[1], len(self.means)
        means, deviations, squares = _moments(vectors)
        above = np.searchsorted(self.means, means)  # the next centroid to look at with a greater mean
        below = above - 1  # and with a smaller one
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), last)
        rows = np.arange(len(vectors))
        while len(rows):
            up, down, mean = above[rows], below[rows], means[rows]
            gap_up = np.where(up < last, self.means[np.minimum(up, last - 1)] - mean, np.inf)
            gap_down = np.where(down >= 0, mean - self.means[np.maximum(down, 0)], np.inf)
            upward = gap_up <= gap_down
            at = np.where(upward, up, down)
            gap = dims * np.minimum(gap_up, gap_down) ** 2
            limit = best[rows] + SLACK * (squares[rows] + self.squares[np.clip(at, 0, last - 1)])
            left = gap <= limit  # false too where no centroid is left, as the gap is infinite
            rows, at, upward, gap, limit = rows[left], at[left], upward[left], gap[left], limit[left]
            above[rows] += upward
            below[rows] -= ~upward
            close = gap + (deviations[rows] - self.deviations[at]) ** 2 <= limit
            near, at = rows[close], at[close]
            distance = ((vectors[near] - self.centroids[at]) ** 2).sum(axis=1)
            better = (distance < best[near]) | ((distance == best[near]) & (self.numbers[at] < number[near]))
            best[near[better]] = distance[better]
            number[near[better]] = self.numbers[at[better]]
        return number, best


def _first_centroids(vectors: DataFrame, clusters: int, dims: int, scale: float, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; rows without an id come last."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = whole_vectors(batch.column("vector"), dims, scale)
            lists = pa.ListArray.from_arrays(np.arange(len(kept) + 1, dtype=np.int32) * dims, whole.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("hash").take(pa.array(kept)), lists], names=["hash", "vector"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    hashed = vectors.select(digest.alias("hash"), "vector").mapInArrow(keep, "hash string, vector array<long>")
    first = hashed.orderBy(F.asc_nulls_last("hash"), "vector").limit(clusters).collect()  # at most ``clusters`` rows
    return np.array([row.vector for row in first], np.int64).reshape(-1, dims)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """Each centroid's mean vector, rounded down; a centroid without vectors stays where it is."""
    dims = centroids.shape[1]

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        sums = np.zeros((len(centroids), dims + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            _, whole = whole_vectors(batch.column("vector"), dims, scale)
            number, _ = search.nearest(whole)
            order = np.argsort(number, kind="stable")
            present, starts = np.unique(number[order], return_index=True)
            if len(present):
                sums[present, :dims] += np.add.reduceat(whole[order], starts, axis=0)
                sums[present, dims] += np.diff(np.append(starts, len(order)))
        place = np.flatnonzero(np.repeat(sums[:, dims] > 0, dims + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "total"])

    partial = vectors.select("vector").mapInArrow(totals, "place long, total long")
    sums = np.zeros(len(centroids) * (dims + 1), np.int64)
    # One row for each component of each centroid, however many vectors there are.
    for place, total in partial.groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    sums = sums.reshape(-1, dims + 1)
    counts = sums[:, dims:]
    return np.where(counts > 0, sums[:, :dims] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int, dims: int, rounds: int = 3, scale: float = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to centroids that move to their vectors' mean ``rounds`` times.

    Returns ``(id, cluster, distance)`` for every vector of exactly ``dims`` finite numbers, and the
    final centroids as rows of whole numbers.  Vectors count as ``floor(scale * x)``, and
    ``distance`` is squared.  Other vectors, null ones too, have no row.  Repeated rows and ids
    all count, and rows without an id are assigned too.  Fewer vectors than ``clusters`` give as many
    centroids as vectors; none give no rows.  The table is read ``rounds + 2`` times.

    Tasks send sums for each centroid, never vectors; ``clusters * dims`` numbers have to fit in memory.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("cluster", IntegerType()),
                         StructField("distance", LongType())])
    centroids = _first_centroids(rows, clusters, dims, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids, scale)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            kept, whole = whole_vectors(batch.column("vector"), dims, scale)
            number, distance = search.nearest(whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(kept)), pa.array(number.astype(np.int32)), pa.array(distance)],
                names=schema.names)

    assigned = staged(rows.mapInArrow(assign, schema), "assigned-vectors")
    return assigned.withColumnRenamed("id", id_col), centroids
