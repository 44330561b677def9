"""Reports on the versions an order went through: when each was valid, and which no load saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import latest_state
from tidemark.operators.sequence import previous_row
from tidemark.session import scratch_dir
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import read_table
from tidemark.specs import ORDER_COLUMNS


def validity_intervals(history: DataFrame) -> DataFrame:
    """One row per order version with the time from which and until which it was the current one.

    A version ends where the order's next one begins; the newest has no end.
    Of several rows with the same order and time, the last loaded counts.
    """
    versions = latest_state(history, ["order_id", "updated_at"], ["_load_time", "_load_id", "_row_id"], ORDER_COLUMNS)
    # In descending order, the row before a version is its successor.
    paired = previous_row(versions, ["order_id"], [F.desc("updated_at")], ["updated_at"], prefix="next_")
    return paired.select(*[c for c in ORDER_COLUMNS if c != "updated_at"], F.col("updated_at").alias("valid_from"),
                         F.col("next_updated_at").alias("valid_to"), F.col("next_updated_at").isNull().alias("is_current"))


def order_validity_intervals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the validity table of all orders, so that reports can ask for any past moment."""
    catalog = Catalog(spark, target or scratch_dir(spark, "validity"))
    catalog.publish({"order_validity": validity_intervals(read_table(spark, data_dir, "order_history"))})
    return catalog.read("order_validity")


ORDER_VALIDITY_INTERVALS_SQL = """
WITH v AS (SELECT * FROM order_history QUALIFY row_number() OVER (
             PARTITION BY order_id, updated_at ORDER BY _load_time DESC, _load_id DESC, _row_id DESC) = 1),
n AS (SELECT *, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to FROM v)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM n
"""


def version_gaps(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Orders with versions that no load captured and none can capture any more.

    A version is lost when the source changed or deleted the order again
    before a load came; the newest version may still be loaded.
    """
    versions = (changes.filter(F.col("updated_at").isNotNull()).groupBy("order_id", "updated_at")
                .agg(F.max("change_seq").alias("_seq")))
    captured = history.select("order_id", "updated_at").distinct().withColumn("_captured", F.lit(True))
    newest = changes.groupBy("order_id").agg(F.max("change_seq").alias("_newest"))
    missed = F.col("_captured").isNull() & (F.col("_newest") > F.col("_seq"))
    return (versions.join(captured, ["order_id", "updated_at"], "left").join(newest, "order_id")
            .groupBy("order_id").agg(F.count("*").alias("source_versions"),
                                     F.count("_captured").alias("captured_versions"),
                                     F.count_if(missed).alias("missed_versions"),
                                     F.min(F.when(missed, F.col("updated_at"))).alias("first_missed_at"))
            .filter("missed_versions > 0"))


def history_version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the versions that came and went between two loads of the history."""
    return version_gaps(read_table(spark, data_dir, "order_changes"), read_table(spark, data_dir, "order_history"))


HISTORY_VERSION_GAPS_SQL = """
WITH v AS (SELECT order_id, updated_at, max(change_seq) AS seq FROM order_changes
           WHERE updated_at IS NOT NULL GROUP BY ALL),
m AS (SELECT v.order_id, v.updated_at,
             EXISTS (SELECT 1 FROM order_history h WHERE h.order_id = v.order_id AND h.updated_at = v.updated_at) AS captured,
             EXISTS (SELECT 1 FROM order_changes c WHERE c.order_id = v.order_id AND c.change_seq > v.seq) AS replaced
      FROM v)
SELECT order_id, count(*) AS source_versions, count(*) FILTER (WHERE captured) AS captured_versions,
       count(*) FILTER (WHERE NOT captured AND replaced) AS missed_versions,
       min(updated_at) FILTER (WHERE NOT captured AND replaced) AS first_missed_at
FROM m GROUP BY order_id HAVING missed_versions > 0
"""
