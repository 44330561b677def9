"""Audit jobs over the source tables and the replicated order history.

Each job takes the session and the folder holding the tables and returns a
DataFrame.  The SQL constants beside some jobs state the same result in plain
SQL over the tables (registered as views under their names); the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit
from tidemark.operators.history import latest_state, ntz_literal
from tidemark.operators.profile import union_all
from tidemark.sources.tables import read_table
from tidemark.specs import ORDER_COLUMNS

# Cursor value stamped on every row by the initial load of the source.
INITIAL_LOAD_CURSOR = dt.datetime(2024, 3, 1, 2, 14, 7)
# Expected anomaly rates among rows inserted after the initial load.
EXPECTED_ANOMALY_RATES = {"backdated": 0.05, "missing_score": 0.02, "outlier_price": 0.01,
                          "backward_status": 0.01}
MAX_ARRIVAL_LAG_HOURS = 48
OUTLIER_PRICE = "5000.00"


def backdated_frame(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Backdated orders judged on the first version across history and source."""
    cols = ["order_id", "updated_at", "order_purchase_timestamp"]
    versions = history.select(*cols).unionByName(orders.select(*cols))
    first = audit.first_load_id(history)
    initial = history.filter(F.col("_load_id") == F.lit(first)).select("order_id")
    return audit.flag_backdated(versions, initial, MAX_ARRIVAL_LAG_HOURS)


def backdated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that reached the source more than 48 hours after purchase."""
    return backdated_frame(read_table(spark, data_dir, "order_history"),
                           read_table(spark, data_dir, "shop_orders"))


BACKDATED_ORDERS_SQL = """
WITH first_load AS (
  SELECT _load_id FROM order_history ORDER BY _load_time, _load_id LIMIT 1),
initial AS (
  SELECT DISTINCT order_id FROM order_history WHERE _load_id IN (SELECT _load_id FROM first_load)),
versions AS (
  SELECT order_id, updated_at, order_purchase_timestamp FROM order_history
  UNION ALL
  SELECT order_id, updated_at, order_purchase_timestamp FROM shop_orders),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at, order_purchase_timestamp) AS rn
  FROM versions)
SELECT order_id, order_purchase_timestamp, updated_at AS first_updated_at,
       CAST(floor((epoch_us(updated_at) - epoch_us(order_purchase_timestamp)) / 3600000000) AS BIGINT) AS lag_hours
FROM ranked
WHERE rn = 1 AND order_id NOT IN (SELECT order_id FROM initial)
  AND updated_at > order_purchase_timestamp + INTERVAL 48 HOUR
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows priced at or above 5,000."""
    items = read_table(spark, data_dir, "order_items")
    return (audit.flag_price_outliers(items, "price", OUTLIER_PRICE)
            .select("order_id", "order_item_id", "seller_id", "product_id", "price"))


PRICE_OUTLIERS_SQL = """
SELECT order_id, order_item_id, seller_id, product_id, price
FROM order_items WHERE price >= 5000.00
"""


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order milestones out of their allowed lag or inconsistent with the status."""
    return audit.check_lifecycle(read_table(spark, data_dir, "shop_orders"),
                                 read_table(spark, data_dir, "order_items"),
                                 read_table(spark, data_dir, "order_reviews"))


LIFECYCLE_VIOLATIONS_SQL = """
WITH o AS (SELECT * FROM shop_orders),
r AS (
  SELECT order_id, 'approval_lag' AS rule FROM o
   WHERE NOT (order_approved_at BETWEEN order_purchase_timestamp + INTERVAL 5 MINUTE
                                    AND order_purchase_timestamp + INTERVAL 120 MINUTE)
  UNION ALL
  SELECT order_id, 'estimate_lag' FROM o
   WHERE NOT (order_estimated_delivery_date BETWEEN order_purchase_timestamp + INTERVAL 10 DAY
                                               AND order_purchase_timestamp + INTERVAL 30 DAY)
  UNION ALL
  SELECT order_id, 'carrier_lag' FROM o
   WHERE NOT (order_delivered_carrier_date BETWEEN order_approved_at + INTERVAL 1 DAY
                                              AND order_approved_at + INTERVAL 5 DAY)
  UNION ALL
  SELECT order_id, 'delivery_lag' FROM o
   WHERE NOT (order_delivered_customer_date BETWEEN order_delivered_carrier_date + INTERVAL 1 DAY
                                               AND order_delivered_carrier_date + INTERVAL 7 DAY)
  UNION ALL
  SELECT order_id, 'carrier_status' FROM o
   WHERE (order_delivered_carrier_date IS NOT NULL) <> (order_status IN ('shipped', 'delivered'))
  UNION ALL
  SELECT order_id, 'delivery_status' FROM o
   WHERE (order_delivered_customer_date IS NOT NULL) <> (order_status = 'delivered')
  UNION ALL
  SELECT i.order_id, 'shipping_limit_lag' FROM order_items i JOIN o USING (order_id)
   WHERE NOT (i.shipping_limit_date BETWEEN o.order_purchase_timestamp + INTERVAL 3 DAY
                                        AND o.order_purchase_timestamp + INTERVAL 10 DAY)
  UNION ALL
  SELECT v.order_id, 'review_lag' FROM order_reviews v JOIN o USING (order_id)
   WHERE NOT (v.review_creation_date BETWEEN o.order_delivered_customer_date + INTERVAL 1 DAY
                                         AND o.order_delivered_customer_date + INTERVAL 30 DAY)
      OR NOT (v.review_answer_timestamp BETWEEN v.review_creation_date
                                            AND v.review_creation_date + INTERVAL 7 DAY))
SELECT DISTINCT order_id, rule FROM r
"""


def freight_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose freight lies outside max(5, 12%..28% of the price), in cents."""
    items = read_table(spark, data_dir, "order_items")
    return (audit.check_freight(items)
            .select("order_id", "order_item_id", "price", "freight_value", "freight_low",
                    "freight_high"))


FREIGHT_VIOLATIONS_SQL = """
WITH b AS (
  SELECT order_id, order_item_id, price, freight_value,
         CAST(round(greatest(5.00, price * 0.12), 2) AS DECIMAL(10,2)) AS freight_low,
         CAST(round(greatest(5.00, price * 0.28), 2) AS DECIMAL(10,2)) AS freight_high
  FROM order_items)
SELECT * FROM b WHERE freight_value < freight_low OR freight_value > freight_high
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's payments against its price plus freight, labelled."""
    return audit.reconcile_payments(read_table(spark, data_dir, "order_items"),
                                    read_table(spark, data_dir, "order_payments"))


PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(20,2)) AS items_total
           FROM order_items GROUP BY order_id),
p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS paid
      FROM order_payments GROUP BY order_id)
SELECT coalesce(i.order_id, p.order_id) AS order_id, items_total, paid,
       CASE WHEN items_total IS NULL THEN 'itemless'
            WHEN paid IS NULL THEN 'unpaid'
            WHEN abs(paid - items_total) <= 0.01 THEN 'matched'
            WHEN paid > items_total THEN 'overpaid'
            ELSE 'underpaid' END AS status
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
"""


def review_coverage_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders with at least one review, per current status."""
    return audit.review_coverage(read_table(spark, data_dir, "shop_orders"),
                                 read_table(spark, data_dir, "order_reviews"))


REVIEW_COVERAGE_BY_STATUS_SQL = """
SELECT order_status, count(*) AS orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM order_reviews)) AS reviewed_orders,
       (count(*) FILTER (WHERE order_id IN (SELECT order_id FROM order_reviews)))::DOUBLE / count(*) AS coverage
FROM shop_orders GROUP BY order_status
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each captured status change of each order, forward, backward or unknown."""
    return audit.audit_transitions(read_table(spark, data_dir, "order_history"))


STATUS_RANK_SQL = """
CASE s WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
       WHEN 'processing' THEN 4 WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6 END
"""

STATUS_TRANSITIONS_SQL = """
WITH v AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date,
         order_estimated_delivery_date, updated_at, min(_load_time) AS first_load
  FROM order_history GROUP BY ALL),
p AS (
  SELECT order_id, updated_at, order_status,
         lag(order_status) OVER w AS from_status, lag(order_id) OVER w AS prev_id
  FROM v WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, first_load, customer_id,
         order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date)),
c AS (
  SELECT order_id, from_status, order_status AS to_status, updated_at AS changed_at,
    CASE from_status WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
       WHEN 'processing' THEN 4 WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6 END AS fr,
    CASE order_status WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
       WHEN 'processing' THEN 4 WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6 END AS tr
  FROM p WHERE prev_id IS NOT NULL AND from_status IS DISTINCT FROM order_status)
SELECT order_id, from_status, to_status, changed_at,
  CASE WHEN (fr IS NULL AND from_status NOT IN ('canceled', 'unavailable'))
         OR (tr IS NULL AND to_status NOT IN ('canceled', 'unavailable')) THEN 'unknown'
       WHEN from_status IN ('canceled', 'unavailable') OR tr < fr THEN 'backward'
       ELSE 'forward' END AS direction
FROM c
"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history load: rows, new and changed orders, backdated and backward counts."""
    return audit.summarize_loads(read_table(spark, data_dir, "order_history"), MAX_ARRIVAL_LAG_HOURS)


def history_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state from history against the source table, per order."""
    history = read_table(spark, data_dir, "order_history")
    source = read_table(spark, data_dir, "shop_orders").alias("s")
    state = latest_state(history, ["order_id"], ["updated_at", "_load_time", "_load_id"],
                         ORDER_COLUMNS).alias("h")
    joined = source.join(state, F.col("s.order_id") == F.col("h.order_id"), "full")
    same = F.lit(True)
    for c in ORDER_COLUMNS:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"h.{c}"))
    verdict = (F.when(F.col("h.order_id").isNull(), F.lit("source_only"))
                .when(F.col("s.order_id").isNull(), F.lit("history_only"))
                .when(same, F.lit("same"))
                .otherwise(F.lit("changed")))
    return joined.select(F.coalesce(F.col("s.order_id"), F.col("h.order_id")).alias("order_id"),
                         verdict.alias("verdict"),
                         F.col("s.updated_at").alias("source_updated_at"),
                         F.col("h.updated_at").alias("history_updated_at"))


def history_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads holding surplus copies of history rows, such as a replayed load."""
    return audit.duplicate_rows_per_load(read_table(spark, data_dir, "order_history"))


HISTORY_DUPLICATE_ROWS_SQL = """
SELECT _load_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS n FROM order_history GROUP BY ALL) GROUP BY _load_id
HAVING sum(n) > count(*)
"""


def late_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows below the watermark reached by earlier loads."""
    return audit.late_rows(read_table(spark, data_dir, "order_history"))


LATE_HISTORY_ROWS_SQL = """
WITH loads AS (
  SELECT _load_id, min(_load_time) AS t, max(updated_at) AS m FROM order_history GROUP BY _load_id),
marks AS (
  SELECT _load_id, max(m) OVER (ORDER BY t, _load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS prior_watermark FROM loads)
SELECT h._load_id, h.order_id, h.updated_at, k.prior_watermark
FROM order_history h JOIN marks k USING (_load_id)
WHERE h.updated_at < k.prior_watermark
"""


def anomaly_rates_vs_expected(spark: SparkSession, data_dir: str,
                              initial_cursor: dt.datetime = INITIAL_LOAD_CURSOR) -> DataFrame:
    """Observed anomaly rates among rows added after the initial load, against expected rates."""
    history = read_table(spark, data_dir, "order_history")
    orders = read_table(spark, data_dir, "shop_orders")
    items = read_table(spark, data_dir, "order_items")
    reviews = read_table(spark, data_dir, "order_reviews")
    t0 = ntz_literal(initial_cursor)
    first = audit.first_load_id(history)
    initial = history.filter(F.col("_load_id") == F.lit(first)).select("order_id")
    judged = (history.select("order_id").unionByName(orders.select("order_id")).distinct()
              .join(initial.distinct(), "order_id", "left_anti"))
    backdated = backdated_frame(history, orders)
    transitions = audit.audit_transitions(history)
    later_reviews = reviews.filter(~F.col("updated_at").eqNullSafe(t0))
    later_items = items.filter(~F.col("updated_at").eqNullSafe(t0))
    parts = [
        backdated.agg(F.count(F.lit(1)).alias("flagged")).select(
            F.lit("backdated").alias("anomaly"), "flagged",
            F.lit(None).cast("bigint").alias("base")),
        later_reviews.agg(F.count_if(F.col("review_score").isNull()).alias("flagged"),
                          F.count(F.lit(1)).alias("base")).select(
            F.lit("missing_score").alias("anomaly"), "flagged", "base"),
        later_items.agg(F.count_if(F.col("price") >= F.lit(OUTLIER_PRICE).cast("decimal(10,2)"))
                        .alias("flagged"), F.count(F.lit(1)).alias("base")).select(
            F.lit("outlier_price").alias("anomaly"), "flagged", "base"),
        transitions.agg(F.count_if(F.col("direction") == "backward").alias("flagged"),
                        F.count(F.lit(1)).alias("base")).select(
            F.lit("backward_status").alias("anomaly"), "flagged", "base"),
    ]
    base_backdated = judged.agg(F.count(F.lit(1)).alias("_b")).select(
        F.lit("backdated").alias("anomaly"), "_b")
    rates = (union_all(parts).join(base_backdated, "anomaly", "left")
             .withColumn("base", F.coalesce("base", "_b")).drop("_b"))
    expected = spark.createDataFrame(list(EXPECTED_ANOMALY_RATES.items()),
                                     "anomaly string, expected_rate double")
    return (rates.join(expected, "anomaly", "left")
                 .select("anomaly", "flagged", "base",
                         F.when(F.col("base") > 0, F.col("flagged") / F.col("base"))
                          .cast("double").alias("rate"), "expected_rate"))


def initial_cursor_value(orders: DataFrame) -> dt.datetime | None:
    """The most frequent cursor value (ties to the earliest): the initial load's stamp."""
    counts = orders.groupBy("updated_at").agg(F.count(F.lit(1)).alias("n"))
    row = counts.orderBy(F.desc("n"), F.asc("updated_at")).limit(1).first()
    return None if row is None else row["updated_at"]


def daily_quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of change activity after the initial load: changes and anomalies."""
    orders = read_table(spark, data_dir, "shop_orders")
    items = read_table(spark, data_dir, "order_items")
    reviews = read_table(spark, data_dir, "order_reviews")
    history = read_table(spark, data_dir, "order_history")
    initial = initial_cursor_value(orders)
    t0 = F.lit(None).cast("timestamp_ntz") if initial is None else ntz_literal(initial)
    after = lambda df, col="updated_at": df.filter(~F.col(col).eqNullSafe(t0)).withColumn(
        "day", F.to_date(F.col(col)))
    zero = F.lit(0).cast("bigint")
    parts = [
        after(orders).groupBy("day").agg(F.count(F.lit(1)).alias("orders")),
        after(backdated_frame(history, orders), "first_updated_at").groupBy("day").agg(
            F.count(F.lit(1)).alias("backdated")),
        after(items).groupBy("day").agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.col("price") >= F.lit(OUTLIER_PRICE).cast("decimal(10,2)")).alias("outlier_items")),
        after(reviews).groupBy("day").agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(F.col("review_score").isNull()).alias("missing_scores")),
    ]
    metrics = ["orders", "backdated", "items", "outlier_items", "reviews", "missing_scores"]
    aligned = [p.select("day", *[(F.col(m) if m in p.columns else zero).alias(m) for m in metrics])
               for p in parts]
    daily = union_all(aligned).groupBy("day").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in metrics])
    return daily.filter(sum((F.col(m) for m in metrics), F.lit(0)) > 0).select("day", *metrics)


__all__ = ["backdated_orders", "price_outliers", "lifecycle_violations", "freight_violations",
           "payment_reconciliation", "review_coverage_by_status", "status_transitions",
           "load_summary", "history_source_reconciliation", "history_duplicate_rows",
           "late_history_rows", "anomaly_rates_vs_expected", "daily_quality_dashboard"]


LOAD_SUMMARY_SQL = """
WITH loads AS (SELECT _load_id, min(_load_time) AS t, count(*) AS rows FROM order_history GROUP BY 1),
r AS (SELECT _load_id, rows, row_number() OVER (ORDER BY t, _load_id) AS rk FROM loads),
h AS (SELECT order_id, _load_id, rk, updated_at AS u, _row_id AS i, order_status AS s,
             order_purchase_timestamp AS p FROM order_history JOIN r USING (_load_id)),
per AS (SELECT order_id, rk, _load_id, max({'u': u, 'i': i, 's': s}) AS l, min({'u': u, 'i': i, 'p': p}) AS f
        FROM h GROUP BY ALL),
before AS (SELECT per.order_id, per.rk, max({'u': h.u, 'r': h.rk, 'i': h.i, 's': h.s}).s AS ps
           FROM per JOIN h ON h.order_id = per.order_id AND h.rk < per.rk AND h.u <= per.l.u GROUP BY ALL),
x AS (SELECT per._load_id, per.rk, per.rk = min(per.rk) OVER (PARTITION BY per.order_id) AS is_new,
             per.f.u AS fu, per.f.p AS fp, ps, per.l.s AS ls
      FROM per LEFT JOIN before USING (order_id, rk)),
y AS (
  SELECT _load_id,
    count(*) FILTER (WHERE is_new) AS new_orders,
    count(*) FILTER (WHERE NOT is_new) AS changed_orders,
    count(*) FILTER (WHERE is_new AND rk > 1 AND fu > fp + INTERVAL 48 HOUR) AS backdated,
    count(*) FILTER (WHERE NOT is_new AND ps <> ls AND (ps IN ('canceled', 'unavailable') OR
      (CASE ls WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3 WHEN 'processing' THEN 4
               WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6 END) <
      (CASE ps WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3 WHEN 'processing' THEN 4
               WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6 END))) AS backward
  FROM x GROUP BY 1)
SELECT r._load_id, CAST(r.rows AS BIGINT) AS rows, coalesce(new_orders, 0) AS new_orders,
       coalesce(changed_orders, 0) AS changed_orders, coalesce(backdated, 0) AS backdated,
       coalesce(backward, 0) AS backward
FROM r LEFT JOIN y USING (_load_id)
"""


HISTORY_SOURCE_RECONCILIATION_SQL = """
WITH h AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
           updated_at,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, _load_time DESC,
             _load_id DESC, customer_id DESC, order_status DESC, order_purchase_timestamp DESC,
             order_approved_at DESC, order_delivered_carrier_date DESC,
             order_delivered_customer_date DESC, order_estimated_delivery_date DESC) AS rn
    FROM order_history) WHERE rn = 1)
SELECT coalesce(s.order_id, h.order_id) AS order_id,
  CASE WHEN h.order_id IS NULL THEN 'source_only'
       WHEN s.order_id IS NULL THEN 'history_only'
       WHEN s.customer_id IS NOT DISTINCT FROM h.customer_id
        AND s.order_status IS NOT DISTINCT FROM h.order_status
        AND s.order_purchase_timestamp IS NOT DISTINCT FROM h.order_purchase_timestamp
        AND s.order_approved_at IS NOT DISTINCT FROM h.order_approved_at
        AND s.order_delivered_carrier_date IS NOT DISTINCT FROM h.order_delivered_carrier_date
        AND s.order_delivered_customer_date IS NOT DISTINCT FROM h.order_delivered_customer_date
        AND s.order_estimated_delivery_date IS NOT DISTINCT FROM h.order_estimated_delivery_date
        AND s.updated_at IS NOT DISTINCT FROM h.updated_at THEN 'same'
       ELSE 'changed' END AS verdict,
  s.updated_at AS source_updated_at, h.updated_at AS history_updated_at
FROM shop_orders s FULL OUTER JOIN h ON s.order_id = h.order_id
"""


DAILY_QUALITY_DASHBOARD_SQL = """
WITH t0 AS (SELECT updated_at AS t0 FROM shop_orders GROUP BY 1 ORDER BY count(*) DESC, updated_at LIMIT 1),
b AS (""" + BACKDATED_ORDERS_SQL + """),
parts AS (
  SELECT CAST(updated_at AS DATE) AS day, 1 AS orders, 0 AS backdated, 0 AS items, 0 AS outlier_items,
         0 AS reviews, 0 AS missing_scores
  FROM shop_orders WHERE updated_at <> (SELECT t0 FROM t0)
  UNION ALL
  SELECT CAST(first_updated_at AS DATE), 0, 1, 0, 0, 0, 0 FROM b WHERE first_updated_at <> (SELECT t0 FROM t0)
  UNION ALL
  SELECT CAST(updated_at AS DATE), 0, 0, 1, CASE WHEN price >= 5000 THEN 1 ELSE 0 END, 0, 0
  FROM order_items WHERE updated_at <> (SELECT t0 FROM t0)
  UNION ALL
  SELECT CAST(updated_at AS DATE), 0, 0, 0, 0, 1, CASE WHEN review_score IS NULL THEN 1 ELSE 0 END
  FROM order_reviews WHERE updated_at <> (SELECT t0 FROM t0))
SELECT day, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(backdated) AS BIGINT) AS backdated,
       CAST(sum(items) AS BIGINT) AS items, CAST(sum(outlier_items) AS BIGINT) AS outlier_items,
       CAST(sum(reviews) AS BIGINT) AS reviews, CAST(sum(missing_scores) AS BIGINT) AS missing_scores
FROM parts GROUP BY day
"""


ANOMALY_RATES_VS_EXPECTED_SQL = """
WITH first_load AS (SELECT _load_id FROM order_history ORDER BY _load_time, _load_id LIMIT 1),
initial AS (SELECT DISTINCT order_id FROM order_history WHERE _load_id IN (SELECT _load_id FROM first_load)),
judged AS (SELECT order_id FROM order_history UNION SELECT order_id FROM shop_orders
           EXCEPT SELECT order_id FROM initial),
b AS (""" + BACKDATED_ORDERS_SQL + """),
t AS (""" + STATUS_TRANSITIONS_SQL + """),
r AS (
  SELECT 'backdated' AS anomaly, (SELECT count(*) FROM b) AS flagged, (SELECT count(*) FROM judged) AS base,
         0.05 AS expected_rate
  UNION ALL
  SELECT 'missing_score', count(*) FILTER (WHERE review_score IS NULL), count(*), 0.02
  FROM order_reviews WHERE updated_at <> TIMESTAMP '2024-03-01 02:14:07'
  UNION ALL
  SELECT 'outlier_price', count(*) FILTER (WHERE price >= 5000), count(*), 0.01
  FROM order_items WHERE updated_at <> TIMESTAMP '2024-03-01 02:14:07'
  UNION ALL
  SELECT 'backward_status', count(*) FILTER (WHERE direction = 'backward'), count(*), 0.01 FROM t)
SELECT anomaly, CAST(flagged AS BIGINT) AS flagged, CAST(base AS BIGINT) AS base,
       CASE WHEN base > 0 THEN flagged::DOUBLE / base END AS rate, expected_rate::DOUBLE AS expected_rate
FROM r
"""
