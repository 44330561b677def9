"""Documents whose word shingle sets are similar, found by a blocked sparse product.

Documents are rows and shingles are columns of a 0/1 matrix; the product of
the matrix with its transpose counts the shingles that two documents share.
Only the part of the product that can reach the similarity is computed:

1. Documents with equal sets form one row of the matrix.
2. Shingles get one global order, frequent ones last.  Two sets of the wanted
   similarity share a shingle among the first few of both (a number derived
   from the set's size), so only those columns propose pairs.
3. A column with few rows proposes its pairs directly.  Shared columns are
   accumulated per pair, and pairs are dropped whose sizes and positions show
   that the overlap cannot suffice.  The rest is counted on the full sets.
4. Rows of columns with many rows are cut into row blocks, and the product is
   computed block by block with numpy.  A task holds two blocks of about 128
   sets, however many copies a text has, and returns one link per row.

The result is exact for every pair.  The list of frequent shingles has a
fixed maximum size and influences the order, not the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import shingle_sets, window_hashes
from tidemark.llm.wordhash import U64, HashTable, words
from tidemark.session import checkpoint_root

FREQUENT_SHINGLES = 1 << 19
DIRECT_ROWS = 256
BLOCK_ROWS = 128
BLOCK_COLUMNS = 1 << 14
FILTER_VALUES = 1 << 20


def _frequent_counts(size: int):
    """Per task, shingles seen at least twice among a few million."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def summary() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= 2
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)),
                                               pa.array(counts[often].astype(np.int64))], ["shingle", "seen"])
        for batch in batches:
            for block in words(batch.column("text")):
                held.append(window_hashes(block, size))
                total += len(held[-1])
                if total > 1 << 21:
                    yield summary()
                    held, total = [], 0
        if total:
            yield summary()
    return count


def frequent_shingles(docs: DataFrame, size: int, most: int = FREQUENT_SHINGLES) -> np.ndarray:
    """The most frequent shingles of all documents, at most ``most`` of them."""
    rows = (docs.select("text").mapInArrow(_frequent_counts(size), "shingle long, seen long")
            .groupBy("shingle").agg(F.sum("seen").alias("seen")).filter("seen >= 10")
            .orderBy(F.desc("seen"), "shingle").limit(most).select("shingle").toPandas())
    return rows["shingle"].to_numpy(np.int64).view(U64)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profiles(size: int, percent: int, frequent):
    """Per document: set size and id, the ordered columns that propose pairs, and the spread.

    The spread counts the set's shingles in 256 equal ranges of hash values.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(frequent.value)
        for batch in batches:
            counts, ids, heads, spreads = [], [], [], []
            for _, shingles in shingle_sets(batch.column("text"), size):
                n = len(shingles)
                counts.append(n)
                ids.append(_set_id(shingles) if n else None)
                spreads.append(np.minimum(np.bincount((shingles >> U64(56)).astype(np.int64), minlength=256), 255)
                               .astype(np.uint8).tobytes())
                late = np.zeros(n, bool)
                late[table.find(shingles)[0]] = True
                head = n + (-percent * n // 100) + 1 if n else 0
                heads.append(np.concatenate([shingles[~late], shingles[late]])[:head].view(np.int64))
            offsets = np.cumsum([0, *map(len, heads)]).astype(np.int32)
            values = np.concatenate(heads) if heads else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(spreads, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "head", "spread"])
    return profile


def _vectors(size: int):
    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, data, held = [], [], 0
            for _, shingles in shingle_sets(batch.column("text"), size):
                ids.append(_set_id(shingles))
                data.append(shingles.tobytes())
                held += len(data[-1])
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(data, pa.binary())],
                                                     ["set_id", "shingles"])
                    ids, data, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(data, pa.binary())],
                                             ["set_id", "shingles"])
    return vector


def _most_shared(left: pd.Series, right: pd.Series) -> pd.Series:
    """An upper bound on the overlap of two sets each: what their spreads have in common."""
    if left.empty:
        return pd.Series([], dtype="float64")
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, 256) for x in (left, right))
    least = np.minimum(a, b)
    # A count of 255 stands for any larger one, too.
    return pd.Series(np.where((least == 255).any(axis=1), np.inf, least.sum(axis=1, dtype=np.int64)))


def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Shared shingles of two sets each, as the length of their intersection."""
    return pd.Series([len(np.intersect1d(np.frombuffer(a, U64), np.frombuffer(b, U64), assume_unique=True))
                      for a, b in zip(left, right, strict=True)], dtype="int64")


def overlap_matrix(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared shingle counts of two row blocks, accumulated over column blocks."""
    shared = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)), assume_unique=True)
    total = np.zeros((len(left), len(right)), np.int64)

    def part(rows: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), len(columns)), np.float32)
        for i, row in enumerate(rows):
            row = row[np.searchsorted(row, columns[0]):np.searchsorted(row, columns[-1], "right")]
            place = np.searchsorted(columns, row)
            out[i, place[columns[place] == row]] = 1
        return out
    for at in range(0, len(shared), BLOCK_COLUMNS):
        columns = shared[at:at + BLOCK_COLUMNS]
        total += (part(left, columns) @ part(right, columns).T).astype(np.int64)
    return total


def _block_links(percent: int):
    """Links between the sets of two row blocks: one row per linked set."""
    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("set_id")
        same = bool((group["block_a"] == group["block_b"]).iloc[0])
        left, right = group[group["side"] == 0], group[group["side"] == (0 if same else 1)]
        sets = [[np.frombuffer(x, U64) for x in side["shingles"]] for side in (left, right)]
        if not all(sets):
            return pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")
        sizes = [np.array([len(x) for x in side]) for side in sets]
        linked = (100 + percent) * overlap_matrix(*sets) >= percent * (sizes[0][:, None] + sizes[1][None, :])
        if same:
            np.fill_diagonal(linked, False)
        ids = np.concatenate([left["set_id"], right["set_id"]])
        copies = [side["copies"].to_numpy(np.int64) for side in (left, right)]
        count = np.concatenate([linked @ copies[1], np.zeros(len(right), np.int64) if same else copies[0] @ linked])
        parent = np.arange(len(ids))
        if same:
            parent[len(left):] = np.arange(len(left))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i
        for i, j in zip(*np.nonzero(linked), strict=True):
            x, y = root(i), root(len(left) + j)
            if x != y:
                parent[max(x, y)] = min(x, y)
        keep = np.flatnonzero(count > 0)
        return pd.DataFrame({"a": ids[keep], "b": ids[[root(i) for i in keep]] if len(keep) else ids[:0],
                             "links": count[keep]}).astype("int64")
    return links


def similar_documents(docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Component and number of links of every row of ``docs`` (doc_id, text).

    Two rows link when their distinct shingle sets have a Jaccard similarity of
    at least ``similarity_percent`` / 100.  Returns doc_id, n_shingles, set_id
    (equal for equal sets), n_links (other rows linked directly) and
    component_id, the smallest doc_id among the rows reachable by links.

    Texts that are null, empty or without words have no shingles, no links and
    themselves as component.  Rows may repeat a doc_id or lack it: each row
    takes part, and a missing id never names a component unless all its rows
    lack one.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, shingle_words))
    profiles = docs.mapInArrow(_profiles(shingle_words, similarity_percent, frequent),
                               "doc_id long, n_shingles long, set_id long, head array<long>, spread binary").checkpoint()
    filled = profiles.filter("n_shingles > 0")
    sets = (filled.groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"),
                                         F.first("n_shingles").alias("n"), F.first("spread").alias("spread")).checkpoint())
    shared = _shared_columns(filled.groupBy("set_id").agg(F.first("head").alias("head")), sets).checkpoint()
    rows = _row_blocks(shared)
    pairs_of_blocks = _block_pairs(shared, rows)
    pairs = _direct_pairs(shared, rows, pairs_of_blocks, similarity_percent)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("spread").alias(f"spread_{side}")), side)
    most = F.pandas_udf(_most_shared, "double")("spread_a", "spread_b")
    pairs = (pairs.filter(most * (100 + similarity_percent) >= (F.col("n_a") + F.col("n_b")) * similarity_percent)
             .drop("spread_a", "spread_b").checkpoint())
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("set_id")).unionByName(rows.select("set_id")).distinct()
              .join(sets.select("set_id", "first_doc"), "set_id").select("first_doc").distinct())
    vectors = (_only(docs, wanted).select("text")
               .mapInArrow(_vectors(shingle_words), "set_id long, shingles binary").dropDuplicates(["set_id"]))
    links = (_count_pairs(pairs, vectors, similarity_percent)
             .unionByName(_count_blocks(rows, pairs_of_blocks, vectors, similarity_percent)).checkpoint())
    return _describe(profiles, sets, links)


def _shared_columns(heads: DataFrame, sets: DataFrame) -> DataFrame:
    """Proposing columns with at least two rows: shingle, width, place, and the row's set."""
    columns = heads.select("set_id", F.posexplode("head").alias("place", "shingle")).repartition("shingle")
    # Both uses of the columns need the same fields, so Spark shuffles them once.
    widths = (columns.groupBy("shingle").agg(F.count("*").alias("width"), F.min("set_id").alias("low"),
                                             F.max("set_id").alias("high"), F.max("place").alias("last"))
              .filter("low < high and last >= 0").select("shingle", "width"))
    return columns.join(widths, "shingle").join(sets.select("set_id", "n", "copies"), "set_id")


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``wanted``.

    A table of at most ``FILTER_VALUES`` hash values is sent to all tasks
    first, so that few unwanted texts are shuffled.
    """
    def value(doc: str) -> Column:
        return F.pmod(F.xxhash64(doc), F.lit(FILTER_VALUES))
    likely = docs.join(F.broadcast(wanted.select(value("first_doc").alias("value")).distinct()),
                       value("doc_id") == F.col("value"), "left_semi")
    return likely.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_doc")), "left_semi")


def _row_blocks(shared: DataFrame) -> DataFrame:
    """Row block of each set that stands in a wide column: sets of one column stay close."""
    wide = shared.filter(F.col("width") > DIRECT_ROWS)
    home = wide.groupBy("set_id").agg(F.min(F.struct("shingle", "width")).alias("home"),
                                      F.first("copies").alias("copies"))
    slices = F.ceil(F.col("home.width") / BLOCK_ROWS)
    return home.select("set_id", "copies", F.xxhash64("home.shingle", F.pmod(F.xxhash64("set_id"), slices))
                       .alias("block")).checkpoint()


def _block_pairs(shared: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs of row blocks with a wide column in common."""
    held = (shared.filter(F.col("width") > DIRECT_ROWS).select("shingle", "set_id")
            .join(rows, "set_id").select("shingle", "block").distinct())
    return (held.withColumnRenamed("block", "block_a").join(held.withColumnRenamed("block", "block_b"), "shingle")
            .filter("block_a <= block_b").select("block_a", "block_b").distinct().checkpoint())


def _direct_pairs(shared: DataFrame, rows: DataFrame, pairs_of_blocks: DataFrame, percent: int) -> DataFrame:
    """Pairs proposed by narrow columns whose sizes and positions allow the similarity."""
    narrow = shared.filter(F.col("width") <= DIRECT_ROWS)
    side = {x: narrow.select("shingle", F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"),
                             F.col("copies").alias(f"copies_{x}"), F.col("place").alias(f"place_{x}"))
            for x in ("a", "b")}
    near = (F.col("a") < F.col("b")) & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    pairs = (side["a"].join(side["b"], "shingle").filter(near).groupBy("a", "b")
             .agg(F.count("*").alias("found"), *(F.first(c).alias(c) for c in ("n_a", "n_b", "copies_a", "copies_b")),
                  F.max("place_a").alias("last_a"), F.max("place_b").alias("last_b")))
    block = {x: rows.select(F.col("set_id").alias(x), F.col("block").alias(f"in_{x}")) for x in ("a", "b")}
    placed = (pairs.join(block["a"], "a", "left").join(block["b"], "b", "left")
              .withColumn("block_a", F.least("in_a", "in_b")).withColumn("block_b", F.greatest("in_a", "in_b")))
    both = F.col("in_a").isNotNull() & F.col("in_b").isNotNull()
    alone = placed.filter(~both).unionByName(placed.filter(both).join(pairs_of_blocks, ["block_a", "block_b"],
                                                                      "left_anti"))
    most = F.col("found") + F.least(F.col("n_a") - F.col("last_a"), F.col("n_b") - F.col("last_b")) - 1
    return (alone.filter(most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
            .select("a", "b", "n_a", "n_b", "copies_a", "copies_b"))


def _count_pairs(pairs: DataFrame, vectors: DataFrame, percent: int) -> DataFrame:
    overlap = F.pandas_udf(_overlap, "long")
    linked = (pairs.join(vectors.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
              .join(vectors.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
              .withColumn("overlap", overlap("left", "right"))
              .filter(F.col("overlap") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent))
    ends = F.array(F.struct("a", "b", F.col("copies_b").alias("links")),
                   F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("copies_a").alias("links")))
    return linked.select(F.inline(ends))


def _count_blocks(rows: DataFrame, pairs_of_blocks: DataFrame, vectors: DataFrame, percent: int) -> DataFrame:
    members = rows.join(vectors, "set_id")
    left = pairs_of_blocks.join(members, F.col("block_a") == F.col("block")).withColumn("side", F.lit(0))
    right = (pairs_of_blocks.filter("block_a <> block_b").join(members, F.col("block_b") == F.col("block"))
             .withColumn("side", F.lit(1)))
    return (left.unionByName(right).groupBy("block_a", "block_b")
            .applyInPandas(_block_links(percent), "a long, b long, links long"))


def _describe(profiles: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    labels = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    named = (sets.select("set_id", "first_doc", "copies").join(counts, "set_id", "left")
             .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    first = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    result = named.join(first, "component").select(
        "set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (profiles.select("doc_id", "n_shingles", "set_id").join(result, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "set_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets have a similarity of 0.85 or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_documents(docs, shingle_words=4, similarity_percent=85)
