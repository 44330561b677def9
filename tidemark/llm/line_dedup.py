"""Repeated runs of lines, of which only the first copy stays.

The corpus is a sequence of line ids.  Prefix doubling names the runs of 1, 2,
4, ... lines that start at each line; a run of any other length is named by the
two overlapping runs that cover it.  Equal runs share a name, which stands for
the interval of the suffix array whose common prefix has at least that length.
The order inside the array decides nothing here, so names are hashes and no
global sort is needed.

A line goes when it lies in a run of at least ``min_words`` words that also
stands earlier.  Every such run is the union of its shortest parts with that
many words, and each of them stands earlier too.  So doubling can stop at that
length: from every line, the shortest part that starts there and the shortest
part that ends there are named and looked up, and overlapping finds are joined
to the maximal run.  No earlier place has to be chosen for extending a match.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words: each letter counts as one.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF"
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"
# A name with at least this share of all runs is joined by broadcast; there are at most 1 / share of them.
HOT_SHARE = 0.001


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def named_lines(docs: DataFrame) -> DataFrame:
    """Lines of every text: doc_id, row, line (index without empty lines), words, name and proof (two hashes)."""
    full = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    text = F.trim("text")
    return (docs.select("doc_id", _row_key().alias("row"), F.posexplode(full).alias("line", "text"))
            .select("doc_id", "row", "line", F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1)).alias("words"),
                    F.xxhash64(text).alias("name"), F.xxhash64(text, F.lit("proof")).alias("proof"))
            .repartition("row").dropDuplicates(["row", "line"]))


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Runs that fall below ``min_words`` words without their last or without their first line.

    Returns doc_id, row, line (start), size, name and proof; equal runs have equal names and proofs.
    """
    by_row = W.partitionBy("row")
    order = by_row.orderBy("line")
    lines = (lines.withColumn("end", F.sum("words").over(order.rowsBetween(W.unboundedPreceding, 0)))
             .withColumn("begin", F.col("end") - F.col("words"))
             .withColumn("from_1", F.col("name")).withColumn("to_1", F.col("name")))
    steps = [1]
    while 2 * steps[-1] <= min_words:
        half, step = steps[-1], 2 * steps[-1]
        lines = lines.withColumn(f"from_{step}", F.xxhash64(f"from_{half}", F.lead(f"from_{half}", half).over(order)))
        lines = lines.withColumn(f"to_{step}", F.lag(f"from_{step}", step - 1).over(order))
        steps.append(step)
    ahead = by_row.orderBy("begin").rangeBetween(0, min_words - 1)
    behind = by_row.orderBy("end").rangeBetween(1 - min_words, 0)
    lines = lines.select(
        "*", F.count("*").over(ahead).alias("size_ahead"), F.max("end").over(ahead).alias("end_ahead"),
        F.bit_xor("proof").over(ahead).alias("proof_ahead"),
        *[F.last(f"to_{s}").over(ahead).alias(f"last_{s}") for s in steps],
        F.count("*").over(behind).alias("size_behind"), F.min("begin").over(behind).alias("begin_behind"),
        F.bit_xor("proof").over(behind).alias("proof_behind"),
        *[F.first(f"from_{s}").over(behind).alias(f"first_{s}") for s in steps])

    def run(start: Column, side: str, head: str, tail: str) -> Column:
        size = F.col(f"size_{side}")
        name = F.coalesce(*[F.when(size >= s, F.xxhash64(size, F.col(f"{head}_{s}"), F.col(f"{tail}_{s}")))
                            for s in reversed(steps)])
        return F.struct(start.cast("int").alias("line"), size.cast("int").alias("size"), name.alias("name"),
                        F.col(f"proof_{side}").alias("proof"))
    line = F.col("line")
    starting = F.when(F.col("end_ahead") - F.col("begin") >= min_words, run(line, "ahead", "from", "last"))
    # A run that is also the shortest from its first line is listed there already.
    ending = F.when(F.col("begin") - F.col("begin_behind") >= min_words,
                    run(line - F.col("size_behind") + 1, "behind", "first", "to"))
    return (lines.select("doc_id", "row", F.explode(F.array_compact(F.array(starting, ending))).alias("run"))
            .select("doc_id", "row", "run.*"))


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Maximal runs of lines that also stand earlier: row, line (start) and size; those of a row don't touch."""
    key = ["name", "proof"]
    runs = shortest_runs(named_lines(docs), min_words).checkpoint()
    firsts = (runs.groupBy(*key).agg(F.min(F.struct("doc_id", "row", "line")).alias("first"), F.count("*").alias("places"))
              .filter("places > 1").select(*key, "places", F.col("first.row").alias("first_row"),
                                           F.col("first.line").alias("first_line")).checkpoint())
    is_hot = F.col("places") >= max(runs.count() * HOT_SHARE, 2)
    hot = F.broadcast(firsts.filter(is_hot))
    found = runs.join(hot, key).unionByName(runs.join(hot, key, "left_anti").join(firsts.filter(~is_hot), key))
    end = F.col("line") + F.col("size")
    order = W.partitionBy("row").orderBy("line", "end")
    later = (found.filter((F.col("first_row") != F.col("row")) | (F.col("first_line") + F.col("size") <= F.col("line")))
             .select("row", "line", end.alias("end")))
    reached = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    return (later.withColumn("apart", F.coalesce(F.col("line") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(order.rowsBetween(W.unboundedPreceding, 0)))
            .groupBy("row", "run").agg(F.min("line").alias("line"), F.max("end").alias("end"))
            .select("row", "line", (F.col("end") - F.col("line")).alias("size")))


def drop_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Delete later copies of line runs with at least ``min_words`` words from ``text``.

    Documents are read in the order of doc_id, missing ids first; the first
    copy of a run stays, unless part of it repeats something still earlier.
    Copies that overlap their first copy are no copies.  Lines are compared
    without the spaces around them.  In scripts without spaces each letter
    counts as a word.  Empty lines do not count, and those inside a deleted
    run go with it.

    Adds ``lines_dropped``, in place of a column of that name.  Every row and
    all other columns stay; a null text stays null, an empty table stays empty,
    and rows that repeat both doc_id and text count as one place and get the
    same result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("lines_dropped")
    runs = (repeated_runs(docs.select("doc_id", "text"), min_words).groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("line", "size"))).alias("__runs")).withColumnRenamed("row", "__row"))

    def once(value: Column) -> Column:
        # A later filter on the result would otherwise repeat the value inside its own
        # loops over lines; nothing moves through a generated column.
        return F.explode(F.array(value))
    found = F.col("__runs").isNotNull()
    # Line numbers just before and just after what stays between two deleted runs.
    after = F.concat(F.array(F.lit(-1)), F.transform("__runs", lambda r: F.get("__full", r["line"] + r["size"] - 1)))
    until = F.concat(F.transform("__runs", lambda r: F.get("__full", r["line"])), F.array(F.size("__lines")))
    kept = F.flatten(F.zip_with(after, until, lambda a, b: F.slice("__lines", a + 2, b - a - 1)))
    return (docs.withColumn("__row", _row_key()).join(runs, "__row", "left")
            .withColumn("__lines", once(F.when(found, F.split("text", "\n"))))
            .withColumn("__full", once(F.filter(F.transform("__lines", lambda x, i: F.when(F.trim(x) != "", i)),
                                                lambda i: i.isNotNull())))
            .withColumn("__kept", once(F.when(found, kept)))
            .withColumn("lines_dropped", F.when(found, F.size("__lines") - F.size("__kept")).otherwise(0))
            .withColumn("text", F.when(found, F.array_join("__kept", "\n")).otherwise(F.col("text")))
            .select(*docs.columns, "lines_dropped"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without later copies of repeated line runs."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
