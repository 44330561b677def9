"""Status transitions and backdated-order flags kept up to date from history streams.

* transitions: every micro-batch appends its distinct order versions to a
  versions table (the per-order state, kept across micro-batches and
  restarts), then appends the transitions of the orders it touched, computed
  from all their versions; the newest batch's rows of an order count.  A late
  version that falls between two seen versions is therefore placed by its
  cursor, a replayed micro-batch rewrites the same rows, and no order's
  versions are ever gathered into one row or one task.
* backdated flags: each order's first version (smallest cursor) and whether
  it was part of the initial load are kept by a streaming aggregation in
  Spark's state store (constant size per order); each micro-batch appends
  the current flag of every touched order, and the newest event per order is
  its flag.

No event-time watermark is set, so late versions are never dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tidemark.functions.status import change_direction
from tidemark.functions.timefn import hours
from tidemark.operators.sequence import previous_row
from tidemark.streaming.changes import ChangeTable, newest_batch
from tidemark.streaming.replicate import with_trigger
from tidemark.specs import ORDER_COLUMNS

# Version fields in the order used to sort versions: cursor, first load, then the rest.
_TIE_COLUMNS = [c for c in ORDER_COLUMNS if c not in ("order_id", "updated_at")]


def _transitions_of(versions: DataFrame) -> DataFrame:
    """Transitions of the orders in ``versions`` (one row per order and captured version)."""
    distinct = versions.groupBy("order_id", "updated_at", *_TIE_COLUMNS).agg(
        F.min("_load_time").alias("_first_load_time"))
    paired = previous_row(distinct, ["order_id"], ["updated_at", "_first_load_time", *_TIE_COLUMNS],
                          ["order_status"])
    changes = paired.filter(F.col("prev_exists")
                            & ~F.col("prev_order_status").eqNullSafe(F.col("order_status")))
    return changes.select("order_id", F.col("prev_order_status").alias("from_status"),
                          F.col("order_status").alias("to_status"),
                          F.col("updated_at").alias("changed_at"),
                          change_direction(F.col("prev_order_status"), F.col("order_status"))
                          .alias("direction"))


FLAG_EVENTS_SCHEMA = ("order_id string, flagged boolean, updated_at timestamp_ntz, "
                      "_batch bigint")
OUTLIER_FLAGS_SCHEMA = "order_id string, order_item_id int, updated_at timestamp_ntz, _batch bigint"

TRANSITIONS_SCHEMA = StructType([
    StructField("order_id", StringType()), StructField("from_status", StringType()),
    StructField("to_status", StringType()), StructField("changed_at", TimestampNTZType()),
    StructField("direction", StringType())])


def transition_table(spark: SparkSession, target: str) -> ChangeTable:
    return ChangeTable(spark, f"{target}/transitions", TRANSITIONS_SCHEMA,
                       lambda changes: newest_batch(changes, "order_id"))


def start_transition_stream(history_stream: DataFrame, target: str, checkpoint: str,
                            processing_time: str | None = None):
    """Maintain the status transitions of every order from a stream of history rows.

    ``target`` holds the versions (``<target>/versions``) and the transitions
    (``<target>/transitions``).  An order that has transitions keeps some when
    versions are added, so the newest rows of an order always replace all
    earlier ones.
    """
    spark = history_stream.sparkSession
    output = transition_table(spark, target)
    fields = [*ORDER_COLUMNS, "_load_time"]
    versions = ChangeTable(spark, f"{target}/versions", StructType([history_stream.schema[c] for c in fields]),
                           lambda changes: changes.groupBy(*fields).agg(F.min("_batch").alias("_batch")))

    def append(batch: DataFrame, batch_id: int) -> None:
        versions.append(batch.select(*fields).distinct(), batch_id)
        seen = versions.changes()
        touched = seen.filter(F.col("_batch") == batch_id).select("order_id").distinct()
        output.append(_transitions_of(seen.join(touched, "order_id", "left_semi")), batch_id)

    writer = (history_stream.writeStream.foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time).queryName(
        f"transitions_{uuid.uuid4().hex[:6]}").start()


def read_transitions(spark: SparkSession, target: str) -> DataFrame:
    return transition_table(spark, target).read()


def start_backdated_stream(history_stream: DataFrame, events_path: str, checkpoint: str,
                           initial_load_id: str, max_lag_hours: int = 48,
                           processing_time: str | None = None):
    """Append the current backdated flag of every order touched by a micro-batch.

    An order is flagged when it is absent from the initial load and its first
    version (smallest cursor) arrived more than ``max_lag_hours`` after
    purchase.  A later-arriving earlier version can clear or move a flag, so
    events are appended and the newest event per order is the current flag.
    """
    state = history_stream.groupBy("order_id").agg(
        F.min(F.struct(F.col("updated_at").alias("u"),
                       F.col("order_purchase_timestamp").alias("p"))).alias("first"),
        F.max((F.col("_load_id") == F.lit(initial_load_id)).cast("int")).alias("in_initial"))

    def append(batch: DataFrame, batch_id: int) -> None:
        flagged = ((F.col("in_initial") == 0)
                   & (F.col("first.u") > F.col("first.p") + hours(max_lag_hours)))
        (batch.select("order_id", F.coalesce(flagged, F.lit(False)).alias("flagged"),
                      F.col("first.u").alias("updated_at"), F.lit(batch_id).alias("_batch"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("_batch").parquet(events_path))

    writer = (state.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time).queryName(
        f"backdated_{uuid.uuid4().hex[:6]}").start()


def start_outlier_stream(items_stream: DataFrame, flags_path: str, checkpoint: str,
                         threshold: str = "5000.00", processing_time: str | None = None):
    """Append item rows priced at or above ``threshold`` as they arrive (stateless)."""
    flagged = items_stream.filter(F.col("price") >= F.lit(threshold).cast("decimal(10,2)"))

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.select("order_id", "order_item_id", "updated_at").withColumn("_batch", F.lit(batch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("_batch").parquet(flags_path))

    writer = (flagged.writeStream.foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time).queryName(
        f"outliers_{uuid.uuid4().hex[:6]}").start()


def current_flags(spark: SparkSession, events_path: str | None, outliers_path: str | None
                  ) -> DataFrame:
    """Current flags: the newest event per order when it is set, plus every outlier row."""
    parts = []
    if events_path:
        events = spark.read.schema(FLAG_EVENTS_SCHEMA).parquet(events_path)
        newest = events.groupBy("order_id").agg(
            F.max(F.struct("_batch", "flagged", "updated_at")).alias("_e"))
        parts.append(newest.filter(F.col("_e.flagged")).select(
            F.lit("backdated").alias("flag"), "order_id",
            F.lit(None).cast("int").alias("order_item_id"), F.col("_e.updated_at").alias("updated_at")))
    if outliers_path:
        outliers = spark.read.schema(OUTLIER_FLAGS_SCHEMA).parquet(outliers_path)
        parts.append(outliers.select(F.lit("outlier_price").alias("flag"), "order_id",
                                     "order_item_id", "updated_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
