"""Approximate search for the largest inner products, scanning a few dimensions first.

Vectors get one more component, so that a larger inner product with a query is
a smaller distance to it, and are turned by a random rotation, so that a few
components already estimate the whole distance.  An index of centroids deals
the vectors to lists.  Within each list that a query probes, distances are
summed over blocks of components; after each block a hypothesis test drops the
candidates whose distance is too large, at ``SURENESS``, to reach the nearest
found so far.  The survivors are compared by their exact inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SURENESS = 2.1
COLUMNS = 16
LIST_ROWS = 2_000
QUERY_ROWS = 200


@dataclass
class ListIndex:
    rotation: np.ndarray
    centroids: np.ndarray
    longest: float

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        """Candidates with the extra component, rotated."""
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """Queries scaled to the candidates' length, rotated; the order of results stays."""
        length = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        return np.column_stack([vectors / length * self.longest, np.zeros(len(vectors))]) @ self.rotation


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None, :] - 2 * a @ b.T


def usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """(vec_id, vector) without null, zero and non-finite vectors and those of another size."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector"))
            .filter(finite & F.exists("vector", lambda x: x != 0)))
    return good if size is None else good.filter(F.size("vector") == size)


def build_index(vectors: DataFrame, sample: int = 20_000, lists: int = 64) -> ListIndex:
    """Centroids of at most ``sample`` vectors, chosen by a hash of their id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toPandas()
    x = np.array(rows["vector"].tolist(), float)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, b: a + b * b))
    longest = vectors.agg(F.max(norm)).first()[0]
    random = np.random.default_rng(7)
    rotation = np.linalg.qr(random.normal(size=(x.shape[1] + 1, x.shape[1] + 1)))[0]
    index = ListIndex(rotation, np.zeros((0, 0)), float(longest))
    x = np.unique(index.turned(x), axis=0)
    centroids = x[random.choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(12):
        nearest = _squares(x, centroids).argmin(1)
        count = np.bincount(nearest, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, x)
        centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centroids)
    index.centroids = centroids
    return index


def scan(queries: np.ndarray, candidates: np.ndarray, exact, nearest: int) -> list[np.ndarray]:
    """Per query, candidates that may be among the ``nearest``, dropping others block by block."""
    size, out = candidates.shape[1], []
    for i, q in enumerate(queries):
        alive, limit = np.arange(len(candidates)), np.inf
        if len(candidates) > 2 * nearest:
            first = np.linspace(0, len(candidates) - 1, 2 * nearest).astype(int)
            limit = np.partition(((candidates[first] - q) ** 2).sum(1), nearest - 1)[nearest - 1]
        part = np.zeros(len(candidates))
        for at in range(0, size, COLUMNS):
            end = min(at + COLUMNS, size)
            part = part + ((candidates[alive, at:end] - q[at:end]) ** 2).sum(1)
            bound = limit * (1 + 1e-9) + 1e-12
            if end < size:
                bound *= end / size * (1 + SURENESS / np.sqrt(end)) ** 2
            keep = part <= bound
            alive, part = alive[keep], part[keep]
        out.append(exact(i, alive))
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 20, probed_share: float = 0.75) -> DataFrame:
    """The ``nearest`` vectors of each query by inner product: query_id, rank, vec_id, score.

    ``vectors`` and ``queries`` have vec_id and embedding.  A query probes the
    closest lists until they hold ``probed_share`` of all vectors and enough
    for a full answer.  Vectors that are null, zero, hold null or non-finite
    components, or differ in size from most, take no part.  A row never finds
    rows of its own vec_id; other repeated rows count one by one.  Equal scores
    are ordered by vec_id.
    """
    shape = "query_id long, vec_id long, score double"
    sizes = usable(vectors).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = usable(vectors, sizes["size"]), usable(queries, sizes["size"])
    shared = vectors.sparkSession.sparkContext.broadcast(build_index(vectors))

    @F.pandas_udf("int")
    def list_of(vector: pd.Series) -> pd.Series:
        x = shared.value.turned(np.array(vector.tolist(), float))
        return pd.Series(_squares(x, shared.value.centroids).argmin(1).astype("int32"))
    dealt = vectors.withColumn("list", list_of("vector"))
    held = {r["list"]: r["count"] for r in dealt.groupBy("list").count().collect()}
    filled = np.array([held.get(i, 0) for i in range(len(shared.value.centroids))])
    wanted = max(probed_share * filled.sum(), 2 * nearest + 1)

    @F.pandas_udf("array<int>")
    def probes(vector: pd.Series) -> pd.Series:
        q = shared.value.asked(np.array(vector.tolist(), float))
        order = _squares(q, shared.value.centroids).argsort(1)
        before = np.cumsum(filled[order], axis=1) - filled[order]
        return pd.Series([o[(b < wanted) & (filled[o] > 0)].tolist() for o, b in zip(order, before, strict=True)])
    slices = F.element_at(F.array(*[F.lit(max(1, -(-int(n) // LIST_ROWS))) for n in filled]), F.col("list") + 1)
    right = dealt.withColumn("slice", F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), slices)
                             .cast("int"))
    left = (queries.withColumn("list", F.explode(probes("vector")))
            .withColumn("slice", F.explode(F.sequence(F.lit(0), (slices - 1).cast("int")))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})
        if asked.empty or held.empty:
            return empty
        x = np.array(held["vector"].tolist(), float)
        ids = held["vec_id"].to_numpy(np.int64)
        q, names = np.array(asked["vector"].tolist(), float), asked["vec_id"].to_numpy(np.int64)

        def exact(i: int, alive: np.ndarray) -> pd.DataFrame:
            alive = alive[ids[alive] != names[i]]
            score = (x[alive] * q[i]).sum(1)
            best = np.lexsort((ids[alive], -score))[:nearest]
            return pd.DataFrame({"query_id": names[i], "vec_id": ids[alive][best], "score": score[best]})
        return pd.concat([empty, *scan(shared.value.asked(q), shared.value.turned(x), exact, nearest + 1)])
    found = left.groupBy("list", "slice").cogroup(right.groupBy("list", "slice")).applyInPandas(search, shape)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
