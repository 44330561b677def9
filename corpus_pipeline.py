"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, folder) and returns the documents that it
keeps, with the columns of ``docs``; the last one adds the token ids.  ``run``
writes every stage's result as Parquet in the session's shared scratch folder
and reads it again for the next, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_documents, read_vocabulary
from tidemark.llm.decontamination import drop_leaking
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.ngram_join import similar_documents
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.session import scratch_dir

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic under models fitted on the folder's labels."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).filter(F.col("toxicity") < TOXIC).select(*docs.columns)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents of which nothing else is left."""
    result = drop_repeated_lines(docs).filter((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        size = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        result = result.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return result.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.

    Rows are told apart by id and text, so ids may repeat or be missing (those
    come last).  Of rows that repeat both, one stays.  Rows without words have
    no near duplicates and all stay.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = similar_documents(keyed.select(F.col("__row").alias("doc_id"), "text"), shingle_words=5, similarity_percent=80)
    linked = (groups.filter("n_links > 0").select(F.col("doc_id").alias("__row"), "component_id").distinct()
              .checkpoint())
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__row")
    kept = (keyed.select("__row", "doc_id").join(linked, "__row").groupBy("component_id")
            .agg(F.min(order).alias("kept")).select("kept.__row"))
    alone = keyed.join(linked, "__row", "left_anti")
    return alone.unionByName(keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"])).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of the vocabulary ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    return encode_documents(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop copied lines", drop_copied_lines),
    ("keep one of similar documents", keep_one_of_similar),
    ("drop contaminated documents", drop_contaminated),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
