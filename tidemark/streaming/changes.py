"""Append-only state of a stream: every micro-batch adds the rows it changed.

A micro-batch writes nothing but its own changes, under its batch id, so its
cost does not grow with the state, and a replayed one replaces its own rows.
Readers reduce all changes to the present rows.  :meth:`ChangeTable.compact`,
a separate job, keeps that reading cheap; it may run beside the stream.

Layout under ``root``::

    changes/_batch=<id>/part-*.parquet
    compacted/        present rows up to a batch, as published versions
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidemark.operators.profile import union_all
from tidemark.sources import fs
from tidemark.sources.catalog import Catalog


class ChangeTable:
    """Rows of ``schema``; ``present`` reduces changes (with their ``_batch``) to the present rows."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 present: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/changes"
        self.compacted = Catalog(spark, f"{root.rstrip('/')}/compacted")
        self.columns = schema.fieldNames()
        self.schema = StructType([*schema.fields]).add("_batch", LongType())
        self.present = present

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self.append_batches(rows.withColumn("_batch", F.lit(batch_id)))

    def append_batches(self, rows: DataFrame) -> None:
        """Write the rows of several batches, each under its ``_batch``, in place of earlier tries."""
        (rows.select(*self.columns, F.col("_batch").cast("long").alias("_batch"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("_batch").parquet(self.path))

    def changes(self) -> DataFrame:
        """Compacted rows and all changes after them."""
        parts, after = [], -1
        if self.compacted.current():
            after = self.compacted.read("through").first()["batch"]
            parts.append(self.compacted.read("rows", self.schema))
        if fs.exists(self.spark, self.path):
            parts.append(self.spark.read.schema(self.schema).parquet(self.path).filter(F.col("_batch") > after))
        return union_all(parts) if parts else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self.present(self.changes()).select(*self.columns)

    def compact(self) -> None:
        """Publish the present rows of all batches before the newest, which may still be written."""
        changes = self.changes()
        newest = changes.agg(F.max("_batch")).first()[0]
        if newest is None:
            return
        through = self.spark.createDataFrame([(newest - 1,)], "batch long")
        self.compacted.publish({"rows": self.present(changes.filter(F.col("_batch") < newest)), "through": through})


def newest_batch(changes: DataFrame, key: str) -> DataFrame:
    """The rows that the newest batch holding each key wrote for it."""
    newest = changes.groupBy(key).agg(F.max("_batch").alias("_batch"))
    return changes.join(newest, [key, "_batch"], "left_semi")
