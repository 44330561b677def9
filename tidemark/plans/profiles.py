"""Profiling jobs: NULLs, cursor ties, candidate keys, distributions, fan-out, prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import profile as prof
from tidemark.sources.tables import read_table
from tidemark.specs import SOURCE_TABLES

# Expected value weights of the marketplace, as percentages or relative weights.
STATUS_WEIGHTS = {"delivered": 97.0, "shipped": 1.1, "canceled": 0.6, "unavailable": 0.6,
                  "invoiced": 0.3, "processing": 0.3}
REVIEW_SCORE_WEIGHTS = {"1": 11.5, "2": 3.2, "3": 8.2, "4": 19.3, "5": 57.8}
PAYMENT_TYPE_WEIGHTS = {"credit_card": 73.9, "boleto": 19.0, "voucher": 5.6, "debit_card": 1.5}
INSTALLMENT_WEIGHTS = {"1": 40, "2": 15, "3": 10, "4": 8, "5": 6, "6": 5, "7": 4, "8": 3,
                       "9": 3, "10": 3, "11": 2, "12": 1}
PAYMENTS_PER_ORDER_WEIGHTS = {"1": 90, "2": 10}
ITEMS_PER_ORDER_WEIGHTS = {1: 90.1, 2: 7.6, 3: 1.3, 4: 0.5, 5: 0.5}

# Candidate keys worth testing: label -> (table, columns).
KEY_CANDIDATES = {
    "order_reviews:review_id": ("order_reviews", ["review_id"]),
    "order_reviews:review_id,order_id": ("order_reviews", ["review_id", "order_id"]),
    "geolocation:geolocation_zip_code_prefix": ("geolocation", ["geolocation_zip_code_prefix"]),
    "customers:customer_unique_id": ("customers", ["customer_unique_id"]),
    "order_items:order_id,order_item_id": ("order_items", ["order_id", "order_item_id"]),
}

CURSOR_TIE_TABLES = ("customers", "sellers", "products", "category_translation", "shop_orders",
                     "order_items", "order_payments", "order_reviews")
MIN_TIED_ROWS = 50


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and rate of every column of every source table (one scan per table)."""
    return prof.union_all([prof.profile_nulls(read_table(spark, data_dir, name), name)
                           for name in SOURCE_TABLES])


def cursor_ties(spark: SparkSession, data_dir: str, min_rows: int = MIN_TIED_ROWS) -> DataFrame:
    """Cursor values shared by at least ``min_rows`` rows of a table."""
    return prof.union_all([prof.profile_cursor_ties(read_table(spark, data_dir, n), n,
                                                    "updated_at", min_rows)
                           for n in CURSOR_TIE_TABLES])


CURSOR_TIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, updated_at, count(*) AS rows FROM {t} "
    f"GROUP BY updated_at HAVING count(*) >= {MIN_TIED_ROWS}" for t in CURSOR_TIE_TABLES)


def candidate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct values, repeats, surplus rows and most copies per candidate key."""
    return prof.union_all([prof.profile_key(read_table(spark, data_dir, t), cols, label)
                           for label, (t, cols) in KEY_CANDIDATES.items()])


CANDIDATE_KEY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS candidate, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_values, "
    f"count(*) FILTER (WHERE n > 1) AS repeated_values, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows, "
    f"max(n) AS max_copies FROM (SELECT {', '.join(cols)}, count(*) AS n FROM {t} GROUP BY ALL)"
    for label, (t, cols) in KEY_CANDIDATES.items())


def approx_candidate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate keys of very large tables with sketch-based distinct counts (within 2%)."""
    return prof.union_all([prof.approx_profile_key(read_table(spark, data_dir, t), cols, label)
                           for label, (t, cols) in KEY_CANDIDATES.items()])


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each current order status against the expected status weights."""
    orders = read_table(spark, data_dir, "shop_orders")
    return prof.profile_distribution(orders, "order_status", F.col("order_status"), STATUS_WEIGHTS)


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each review score, missing scores as 'NULL', against expected weights."""
    reviews = read_table(spark, data_dir, "order_reviews")
    value = F.coalesce(F.col("review_score").cast("string"), F.lit("NULL"))
    return prof.profile_distribution(reviews, "review_score", value, REVIEW_SCORE_WEIGHTS)


def payment_mix_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment type, card installment and payments-per-order shares against expected weights."""
    payments = read_table(spark, data_dir, "order_payments")
    per_order = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    counts = prof.union_all([
        prof.value_counts(payments, "payment_type", F.col("payment_type")),
        prof.value_counts(payments.filter(F.col("payment_type") == "credit_card"), "installments",
                          F.col("payment_installments")),
        prof.value_counts(per_order, "payments_per_order", F.col("n")),
    ])
    expected = prof.union_all([
        prof.weights_frame(spark, "payment_type", PAYMENT_TYPE_WEIGHTS),
        prof.weights_frame(spark, "installments", INSTALLMENT_WEIGHTS),
        prof.weights_frame(spark, "payments_per_order", PAYMENTS_PER_ORDER_WEIGHTS),
    ])
    return prof.compare_distribution(counts, expected)


def fanout_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by number of item rows and of payment rows, zero included."""
    orders = read_table(spark, data_dir, "shop_orders").select("order_id")
    items = read_table(spark, data_dir, "order_items").select("order_id")
    payments = read_table(spark, data_dir, "order_payments").select("order_id")
    total = float(sum(ITEMS_PER_ORDER_WEIGHTS.values()))
    weights = F.create_map(*[x for k, v in ITEMS_PER_ORDER_WEIGHTS.items()
                             for x in (F.lit(k), F.lit(v / total))])
    hist = prof.union_all([prof.profile_fanout(orders, items, "order_id", "order_items"),
                           prof.profile_fanout(orders, payments, "order_id", "order_payments")])
    expected = (F.when(F.col("child_table") == "order_items",
                       F.coalesce(weights[F.col("children")], F.lit(0.0)))
                 .otherwise(F.lit(None).cast("double")))
    return hist.withColumn("expected_share", expected)


FANOUT_HISTOGRAM_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
ic AS (SELECT o.order_id, count(i.order_id) AS c FROM o LEFT JOIN order_items i USING (order_id) GROUP BY o.order_id),
pc AS (SELECT o.order_id, count(p.order_id) AS c FROM o LEFT JOIN order_payments p USING (order_id) GROUP BY o.order_id)
SELECT 'order_items' AS child_table, CAST(c AS INTEGER) AS children, count(*) AS orders,
       CASE c WHEN 1 THEN 90.1 WHEN 2 THEN 7.6 WHEN 3 THEN 1.3 WHEN 4 THEN 0.5 WHEN 5 THEN 0.5 ELSE 0 END / 100.0 AS expected_share
FROM ic GROUP BY c
UNION ALL
SELECT 'order_payments', CAST(c AS INTEGER), count(*), NULL FROM pc GROUP BY c
"""


def items_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows with their product's category; unknown or uncategorized give NULL."""
    items = read_table(spark, data_dir, "order_items")
    products = (read_table(spark, data_dir, "products")
                .groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name")))
    return items.join(products, "product_id", "left")


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: items, min, median, max price and the log-normal fit of prices."""
    items = items_with_category(spark, data_dir)
    return prof.profile_prices(items, "price", ["product_category_name"])


PRICE_PROFILE_SQL = """
WITH i AS (
  SELECT p.product_category_name, i.price
  FROM order_items i LEFT JOIN (SELECT product_id, min(product_category_name) AS product_category_name
                                FROM products GROUP BY product_id) p USING (product_id))
SELECT product_category_name, count(*) AS items, min(price) AS min_price,
       quantile_cont(price::DOUBLE, 0.5) AS median_price, max(price) AS max_price,
       avg(CASE WHEN price > 0 THEN ln(price::DOUBLE) END) AS mu,
       stddev_pop(CASE WHEN price > 0 THEN ln(price::DOUBLE) END) AS sigma
FROM i GROUP BY product_category_name
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p50, p90 and p99 of price per category from mergeable summaries (rank error < 1%)."""
    items = items_with_category(spark, data_dir)
    return prof.approx_quantiles(items, "price", ["product_category_name"], [0.5, 0.9, 0.99],
                                 ["p50", "p90", "p99"], accuracy=10_000)


def approx_distinct_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct persons and customer ids per state (within 5%)."""
    customers = read_table(spark, data_dir, "customers").filter(F.col("customer_state").isNotNull())
    return customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("rows"),
        prof.approx_distinct(F.col("customer_unique_id")).alias("persons"),
        prof.approx_distinct(F.col("customer_id")).alias("customer_ids"))


STATUS_DISTRIBUTION_SQL = """
WITH c AS (SELECT order_status AS value, count(*) AS rows FROM shop_orders GROUP BY 1),
e AS (SELECT * FROM (VALUES ('delivered', 97.0), ('shipped', 1.1), ('canceled', 0.6),
                            ('unavailable', 0.6), ('invoiced', 0.3), ('processing', 0.3)) t(value, w)),
j AS (SELECT coalesce(c.value, e.value) AS value, coalesce(c.rows, 0) AS rows,
             coalesce(e.w / (SELECT sum(w) FROM e), 0) AS expected_share
      FROM c FULL OUTER JOIN e ON c.value = e.value)
SELECT 'order_status' AS quantity, value, rows, rows / (SELECT sum(rows) FROM c)::DOUBLE AS share,
       expected_share::DOUBLE AS expected_share,
       (rows / (SELECT sum(rows) FROM c)::DOUBLE - expected_share)::DOUBLE AS difference
FROM j
"""


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"(count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) AS null_rate FROM {t}"
    for t, spec in SOURCE_TABLES.items() for c in spec.columns)


def _distribution_sql(quantity: str, counts_sql: str, weights: dict) -> str:
    values = ", ".join(f"('{k}', {float(v)})" for k, v in weights.items())
    return f"""SELECT '{quantity}' AS quantity, coalesce(c.value, e.value) AS value,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       coalesce(c.rows, 0)::DOUBLE / (SELECT sum(rows) FROM ({counts_sql})) AS share,
       coalesce(e.w / (SELECT sum(w) FROM (VALUES {values}) t(value, w)), 0)::DOUBLE AS expected_share,
       (coalesce(c.rows, 0)::DOUBLE / (SELECT sum(rows) FROM ({counts_sql}))
        - coalesce(e.w / (SELECT sum(w) FROM (VALUES {values}) t(value, w)), 0))::DOUBLE AS difference
FROM ({counts_sql}) c FULL OUTER JOIN (VALUES {values}) e(value, w) ON c.value = e.value"""


REVIEW_SCORE_DISTRIBUTION_SQL = _distribution_sql(
    "review_score",
    "SELECT coalesce(CAST(review_score AS VARCHAR), 'NULL') AS value, count(*) AS rows "
    "FROM order_reviews GROUP BY 1", REVIEW_SCORE_WEIGHTS)

PAYMENT_MIX_DISTRIBUTION_SQL = "\nUNION ALL\n".join([
    _distribution_sql("payment_type", "SELECT payment_type AS value, count(*) AS rows "
                      "FROM order_payments GROUP BY 1", PAYMENT_TYPE_WEIGHTS),
    _distribution_sql("installments", "SELECT CAST(payment_installments AS VARCHAR) AS value, "
                      "count(*) AS rows FROM order_payments WHERE payment_type = 'credit_card' "
                      "GROUP BY 1", INSTALLMENT_WEIGHTS),
    _distribution_sql("payments_per_order", "SELECT CAST(n AS VARCHAR) AS value, count(*) AS rows "
                      "FROM (SELECT order_id, count(*) AS n FROM order_payments GROUP BY 1) GROUP BY 1",
                      PAYMENTS_PER_ORDER_WEIGHTS),
])
