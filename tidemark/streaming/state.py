"""Keyed state maintained from a stream: current versions and running totals.

The state is a :class:`tidemark.streaming.changes.ChangeTable`: each
micro-batch appends only the keys it changed, and the newest row per key wins
on reading, so a late, repeated or replayed change gives the same state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.operators.history import latest_state
from tidemark.operators.orders import order_totals
from tidemark.streaming.changes import ChangeTable
from tidemark.streaming.replicate import with_trigger


def state_table(spark: SparkSession, state_root: str, keys, schema: StructType, order_by=()) -> ChangeTable:
    """The state under ``state_root``: per key the row greatest in ``order_by``, then the last written."""
    columns = [*schema.fieldNames(), "_batch"]
    return ChangeTable(spark, state_root, schema,
                       lambda changes: latest_state(changes, keys, [*order_by, "_batch"], columns))


def start_latest_state_upsert(stream: DataFrame, state_root: str, checkpoint: str, keys, order_by,
                              columns, name: str = "latest_state", processing_time: str | None = None):
    """Upsert each micro-batch into a state table holding the newest version per key.

    ``order_by`` decides which version is newer (e.g. cursor, load time, load
    id), so a late or replayed row never replaces a newer one.  The ordering
    columns are kept in the state so later versions can be compared with them.
    """
    keys, order_by = list(keys), list(order_by)
    kept = [*columns, *[c for c in order_by if c not in columns]]
    table = state_table(stream.sparkSession, state_root, keys,
                        StructType([stream.schema[c] for c in kept]), order_by)

    def append(batch: DataFrame, batch_id: int) -> None:
        table.append(latest_state(batch, keys, order_by, kept), batch_id)

    writer = (stream.writeStream.foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time).queryName(
        f"{name}_{uuid.uuid4().hex[:6]}").start()


def start_running_totals(stream: DataFrame, state_root: str, checkpoint: str,
                         key: str = "order_id", name: str = "order_totals",
                         processing_time: str | None = None):
    """Running per-order item totals from a stream of item rows.

    The aggregation state lives in Spark's checkpointed state store; in update
    mode each micro-batch emits only the orders whose totals changed, and
    those rows are appended as the orders' newest totals.
    """
    totals = order_totals(stream, key)
    table = state_table(stream.sparkSession, state_root, [key], totals.schema)
    writer = (totals.writeStream.outputMode("update").foreachBatch(table.append)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time).queryName(
        f"{name}_{uuid.uuid4().hex[:6]}").start()


def read_state(spark: SparkSession, state_root: str, keys, schema, order_by=()) -> DataFrame:
    """The current rows of a state table, under the order its stream was started with."""
    return state_table(spark, state_root, keys, schema, order_by).read()
