"""A copy of the orders table kept in step with the source's change log.

A cursor shows neither deletions nor the order of changes made in one
transaction; the log shows both.  Each day's changes are one batch, appended
to the copy's state under its day, so a batch applied twice, or stopped
midway and applied again, leaves the same copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.history import latest_state
from tidemark.session import scratch_dir
from tidemark.sources import fs
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import read_table
from tidemark.specs import ORDER_CHANGES, ORDER_COLUMNS
from tidemark.streaming.changes import ChangeTable
from tidemark.streaming.state import state_table

STATE_COLUMNS = ("change_seq", "change_type", *ORDER_COLUMNS)


def change_state(spark: SparkSession, root: str) -> ChangeTable:
    """The newest change of every order; deletions stay, so that no older change undoes them."""
    schema = StructType([ORDER_CHANGES.schema[c] for c in STATE_COLUMNS])
    return state_table(spark, root, ["order_id"], schema, ["change_seq"])


def apply_pending_batches(log: DataFrame, root: str) -> None:
    """Apply the days of the log that the state under ``root`` lacks, all in one job.

    The newest applied day is applied again, as it may have grown since.
    """
    state = change_state(log.sparkSession, root)
    applied = sorted(int(n.split("=", 1)[1]) for n in fs.list_names(log.sparkSession, state.path)
                     if n.startswith("_batch="))
    days = log.withColumn("_batch", F.unix_date(F.to_date("committed_at")))
    pending = days.filter(~F.col("_batch").isin(applied[:-1])) if applied[:-1] else days
    state.append_batches(latest_state(pending, ["order_id", "_batch"], ["change_seq"], [*STATE_COLUMNS, "_batch"]))


def replicate_orders_from_change_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the copy up to date and publish it, with the deleted orders that the history still holds."""
    root = root or scratch_dir(spark, "change_log")
    apply_pending_batches(read_table(spark, data_dir, "order_changes"), f"{root}/state")
    newest = change_state(spark, f"{root}/state").read()
    deleted = F.col("change_type") == "delete"
    held = read_table(spark, data_dir, "order_history").select("order_id")
    catalog = Catalog(spark, f"{root}/tables")
    catalog.publish({"orders": newest.filter(~deleted).select(*ORDER_COLUMNS),
                     "deleted_orders": newest.filter(deleted).select("order_id", "change_seq")
                                             .join(held, "order_id", "left_semi")})
    return catalog.read("orders")


REPLICATED_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, updated_at
FROM (SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1)
WHERE change_type <> 'delete'
"""
