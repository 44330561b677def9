"""Exact k-means over whole numbers, with zone maps along a space-filling curve.

Vectors are ordered along a Hilbert curve through the directions in which the
starting centroids differ most, and packed into blocks that store the smallest
and largest coordinate in every direction: a box around their vectors.  In each
round a block first rules out the centroids that are farther away than another
one everywhere in its box, then compares its vectors with the rest.  A block
with one candidate left adds its stored sums and compares nothing.

The boxes decide only how much is compared, never the result.  They help where
vectors form groups; without any structure, few centroids can be ruled out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_dir

BLOCK_ROWS = 256
CURVE_AXES = 8
CURVE_BITS = 7
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of whole numbers below ``2 ** bits``) on a Hilbert curve.

    From the highest bit down, the part of the grid that holds a cell is turned
    so that the curve enters it where it left the part before; the turned bits,
    read across the axes as a Gray code, then give the place.
    """
    axes = list(cells.T.astype(np.int64))
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swapped)
            axes[i] = axes[i] ^ swapped
    place, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> bit) & 1
            place = place << 1 | parity
    return place


@dataclass
class Directions:
    """An orthonormal basis, first the directions in which the starting centroids differ most."""

    basis: np.ndarray
    middle: np.ndarray
    spread: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Directions:
        basis = np.linalg.svd(centroids - centroids.mean(0))[2].T
        turned = centroids @ basis[:, :CURVE_AXES]
        return cls(basis, turned.mean(0), np.maximum(turned.std(0), 1e-9))

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """Place of each vector on the curve; three standard deviations each way are told apart."""
        turned = (numbers @ self.basis[:, :CURVE_AXES] - self.middle) / self.spread
        cells = np.floor((turned + 3) / 6 * (1 << CURVE_BITS))
        return hilbert_places(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some point of the box.

    For two centroids, the difference of the squared distances is linear in the
    point, so its smallest value over the box is exact up to rounding.
    """
    length = (centroids ** 2).sum(1)
    best = ((centroids - (low + high) / 2) ** 2).sum(1).argmin()
    apart = centroids - centroids[best]
    least = length - length[best] - 2 * np.maximum(low * apart, high * apart).sum(1)
    rounding = 1e-9 * (1 + length.max() + np.maximum(low ** 2, high ** 2).sum())
    return np.flatnonzero(least <= rounding)


def squared_distances(numbers: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances; doubles hold them where every term stays below 2**53."""
    largest = max(np.abs(numbers).max(), np.abs(centroids).max())
    kind = np.float64 if 4.0 * numbers.shape[1] * float(largest) ** 2 < 2 ** 53 else np.int64
    x, c = numbers.astype(kind), centroids.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, numbers): each component as floor(scale * component).

    Leaves out null vectors, those of another size, and those with a null or
    non-finite component, or one so large that a squared distance could leave
    the range of a long.
    """
    limit = int((2 ** 63 / size) ** 0.5 / 2) - 1
    x = F.col("embedding").cast("array<double>")
    fits = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) * scale < limit))
    return (vectors.filter((F.size(x) == size) & fits)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("numbers")))


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], np.int32), rows.ravel())


def pack_blocks(vectors: DataFrame, directions: Directions, size: int) -> DataFrame:
    """Blocks of neighbours on the curve: their ids and numbers, their box and their sums.

    Equal vectors may fill many blocks: ranges of the curve are divided by row
    where one place holds too many.
    """
    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(directions.places(np.stack(numbers)) if len(numbers) else [], dtype="int64")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column("numbers").flatten()
            numbers = flat.to_numpy().reshape(-1, size).astype(np.int64)
            turned = numbers @ directions.basis
            start = np.arange(0, len(numbers), BLOCK_ROWS)
            edges = np.append(start, len(numbers)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(edges, batch.column("vec_id")), pa.ListArray.from_arrays(edges * size, flat),
                 _lists(np.minimum.reduceat(turned, start)), _lists(np.maximum.reduceat(turned, start)),
                 _lists(np.add.reduceat(numbers, start))], ["ids", "numbers", "low", "high", "sums"])
    ordered = (vectors.withColumn("place", place("numbers")).withColumn("row", F.monotonically_increasing_id())
               .repartitionByRange("place", "row").sortWithinPartitions("place"))
    return ordered.select("vec_id", "numbers").mapInArrow(
        pack, "ids array<long>, numbers array<int>, low array<double>, high array<double>, sums array<long>")


def _compared(batch: pa.RecordBatch, centroids: np.ndarray, turned: np.ndarray) -> Iterator[tuple]:
    """Per block: its row, the candidates, and its numbers."""
    low, high = (np.stack(batch.column(name).to_numpy(zero_copy_only=False)) for name in ("low", "high"))
    for i in range(batch.num_rows):
        numbers = batch.column("numbers")[i].values.to_numpy().reshape(-1, centroids.shape[1])
        yield i, candidates(low[i], high[i], turned), numbers


def move_centroids(blocks: DataFrame, centroids: np.ndarray, directions: Directions) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; one without vectors stays."""
    size, turned = centroids.shape[1], centroids @ directions.basis

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for i, near, numbers in _compared(batch, centroids, turned):
                if len(near) == 1:
                    count[near[0]] += len(numbers)
                    sums[near[0]] += batch.column("sums")[i].values.to_numpy()
                else:
                    cluster = near[squared_distances(numbers, centroids[near]).argmin(1)]
                    count += np.bincount(cluster, minlength=len(count))
                    np.add.at(sums, cluster, numbers)
        held = np.flatnonzero(count)
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(count[held]), _lists(sums[held])],
                                             ["cluster", "count", "sums"])
    totals = (blocks.select("numbers", "low", "high", "sums")
              .mapInArrow(add_up, "cluster int, count long, sums array<long>").groupBy("cluster")
              .agg(F.sum("count").alias("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = [total // row["count"] for total in row["sums"]]
    return moved


def assign(blocks: DataFrame, centroids: np.ndarray, directions: Directions) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid of every vector, the smallest number on ties."""
    turned = centroids @ directions.basis

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, near, numbers in _compared(batch, centroids, turned):
                distance = squared_distances(numbers, centroids[near])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(near[distance.argmin(1)].astype(np.int32)),
                     pa.array(distance.min(1))], ["vec_id", "cluster", "distance"])
    return blocks.select("ids", "numbers", "low", "high").mapInArrow(nearest, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, size: int = 64, scale: int = 256, clusters: int = 40, rounds: int = 5,
                    seed: str = "2") -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) by k-means over whole numbers.

    Components become floor(scale * component).  The vectors whose ids come
    first in the order of sha256("seed:id") are the starting centroids 0, 1 and
    so on.  Each round assigns every vector to the nearest centroid and moves
    each centroid to the floor of its vectors' mean; a last pass assigns again.

    Returns one row per vector: vec_id, cluster, distance (squared), the sums
    of distances over the cluster (cluster_inertia) and over all (inertia), and
    centroid_sha256 over the centroid's numbers joined by commas.  Vectors that
    are null, of another size, or with null, non-finite or enormous components
    are left out.  Repeated rows count one by one; a null id can start a
    centroid only after all others.  Fewer vectors than ``clusters`` make fewer
    centroids, none an empty result.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "numbers").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([row["numbers"] for row in first], np.int64)
    directions = Directions.between(centroids)
    path = scratch_dir(spark, "vector-blocks")
    pack_blocks(kept, directions, size).write.parquet(path)
    blocks = spark.read.parquet(path)
    for _ in range(rounds):
        centroids = move_centroids(blocks, centroids, directions)
    assigned = assign(blocks, centroids, directions)
    inertia = {row["cluster"]: row["inertia"] for row in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row per centroid.
    summary = spark.createDataFrame([(i, total, sum(inertia.values()), names[i]) for i, total in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                                 "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
