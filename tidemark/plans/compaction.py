"""Compaction of the append-only order history: few large files, no copies of replayed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_dir
from tidemark.sources import fs
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import read_table, table_path
from tidemark.specs import ORDER_HISTORY

FILE_BYTES = 256 * 1024 * 1024


def compact(history: DataFrame, input_bytes: int, catalog: Catalog, file_bytes: int = FILE_BYTES) -> None:
    """Publish one of each set of equal rows, in files of about ``file_bytes``, ordered by load.

    Readers see the former version until the new one is complete.  Former
    versions stay readable; the storage's retention rule removes them.
    """
    files = max(1, -(-input_bytes // file_bytes))
    rows = history.distinct().repartitionByRange(files, "_load_time", "_load_id", "order_id")
    catalog.publish({"order_history": rows.sortWithinPartitions("_load_time", "_load_id", "order_id")})


def compact_order_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Compact the order history; per load, its rows before and after."""
    history = read_table(spark, data_dir, "order_history")
    catalog = Catalog(spark, target or scratch_dir(spark, "compacted"))
    compact(history, fs.total_bytes(spark, table_path(data_dir, "order_history")), catalog)
    count = lambda df, name: df.groupBy("_load_id").agg(F.count(F.lit(1)).alias(name))
    return (count(history, "rows_before")
            .join(count(catalog.read("order_history", ORDER_HISTORY.schema), "rows_after"), "_load_id"))


COMPACTED_LOADS_SQL = """
SELECT _load_id, CAST(sum(n) AS BIGINT) AS rows_before, count(*) AS rows_after
FROM (SELECT _load_id, count(*) AS n FROM order_history GROUP BY _load_id, order_id, customer_id, order_status,
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
        order_estimated_delivery_date, updated_at, _load_time, _row_id)
GROUP BY _load_id
"""
