"""Order arithmetic, silver lookups and the business-level (gold) reporting tables.

Joins between large tables always meet per-order aggregates (one row per
order), built with partial aggregation, so the skewed seller, category and
zip distributions never meet in a raw row-by-row join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timefn import seconds_between
from tidemark.operators import orders as ops
from tidemark.operators.audit import reconcile_payments
from tidemark.operators.mutations import stamp_updated_at
from tidemark.operators.sequence import add_surrogate_key, number_children
from tidemark.operators.silver import translate_categories, zip_centroids as centroids
from tidemark.session import scratch_dir
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import read_table

# Cursor value given to rows of a table without one, for one load batch.
GEOLOCATION_LOAD_TIME = dt.datetime(2024, 4, 1, 0, 0, 0)
TOP_SELLERS = 10


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count, price total, freight total and their sum per order."""
    return ops.order_totals(read_table(spark, data_dir, "order_items"))


ORDER_TOTALS_SQL = """
SELECT order_id, count(*) AS items, CAST(sum(price) AS DECIMAL(20,2)) AS price_total,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight_total,
       CAST(sum(price) + sum(freight_value) AS DECIMAL(20,2)) AS total
FROM order_items GROUP BY order_id
"""


def split_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's total split into equal parts, plain and exact."""
    items = read_table(spark, data_dir, "order_items")
    payments = read_table(spark, data_dir, "order_payments")
    totals = ops.item_value_per_order(items).select("order_id", F.col("items_total").alias("total"))
    parts = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_parts"))
    per_order = (totals.join(parts, "order_id", "left")
                       .withColumn("parts", F.coalesce("_parts", F.lit(1)).cast("int")))
    return (ops.split_payments(per_order, "total", "parts")
               .select("order_id", "part", "amount", "amount_exact"))


SPLIT_ORDER_PAYMENTS_SQL = """
WITH t AS (SELECT order_id, CAST(sum(price + freight_value) * 100 AS BIGINT) AS c
           FROM order_items GROUP BY order_id),
p AS (SELECT order_id, count(*) AS n FROM order_payments GROUP BY order_id),
j AS (SELECT t.order_id, t.c, coalesce(p.n, 1) AS n FROM t LEFT JOIN p USING (order_id)),
e AS (SELECT order_id, c, n, CAST(CASE WHEN c < 0 THEN -1 ELSE 1 END *
         (abs(c) // n + CASE WHEN 2 * (abs(c) % n) >= n THEN 1 ELSE 0 END) AS BIGINT) AS a FROM j)
SELECT order_id, CAST(part AS INTEGER) AS part, CAST(a / 100 AS DECIMAL(12,2)) AS amount,
       CAST(CASE WHEN part = n THEN (c - a * (n - 1)) / 100 ELSE a / 100 END AS DECIMAL(12,2)) AS amount_exact
FROM e, range(1, n + 1) r(part)
"""


def sample_shipped_orders(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0
                          ) -> DataFrame:
    """Up to five shipped orders picked uniformly and repeatably."""
    orders = read_table(spark, data_dir, "shop_orders")
    return ops.sample_rows(orders, ["order_id"], k, F.col("order_status") == "shipped", seed)


def renumber_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows numbered 1..n within each order, completing the composite key."""
    items = read_table(spark, data_dir, "order_items")
    order = ["order_item_id", "product_id", "seller_id", "price", "freight_value",
             "shipping_limit_date", "updated_at"]
    numbered = number_children(items, ["order_id"], order, "item_seq")
    return numbered.select("order_id", "item_seq", "order_item_id", "product_id", "seller_id",
                           "shipping_limit_date", "price", "freight_value", "updated_at")


RENUMBER_ORDER_ITEMS_SQL = """
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY order_item_id NULLS FIRST,
         product_id NULLS FIRST, seller_id NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST,
         shipping_limit_date NULLS FIRST, updated_at NULLS FIRST) AS INTEGER) AS item_seq,
       order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, updated_at
FROM order_items
"""


def geolocation_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 1..N over the keyless geolocation rows, duplicates kept."""
    geo = read_table(spark, data_dir, "geolocation")
    return add_surrogate_key(geo, "geolocation_id", list(geo.columns), start=1)


GEOLOCATION_SURROGATE_IDS_SQL = """
SELECT row_number() OVER (ORDER BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         geolocation_city, geolocation_state) AS geolocation_id, *
FROM geolocation
"""


def stamp_cursor_on_load(spark: SparkSession, data_dir: str,
                         at: dt.datetime = GEOLOCATION_LOAD_TIME) -> DataFrame:
    """geolocation with one cursor value for the whole load batch."""
    return stamp_updated_at(read_table(spark, data_dir, "geolocation"), at)


def orders_by_status_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, item rows and item value per current order status."""
    orders = read_table(spark, data_dir, "shop_orders")
    value = ops.item_value_per_order(read_table(spark, data_dir, "order_items"))
    return status_value(orders, value)


def status_value(orders: DataFrame, value: DataFrame) -> DataFrame:
    return (orders.select("order_id", "order_status").join(value, "order_id", "left")
                  .groupBy("order_status")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
                       F.coalesce(F.sum("items_total"), F.lit(0)).cast("decimal(20,2)").alias("value")))


ORDERS_BY_STATUS_VALUE_SQL = """
WITH v AS (SELECT order_id, count(*) AS items, sum(price + freight_value) AS value
           FROM order_items GROUP BY order_id)
SELECT order_status, count(*) AS orders, CAST(coalesce(sum(v.items), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(v.value), 0) AS DECIMAL(20,2)) AS value
FROM shop_orders o LEFT JOIN v USING (order_id) GROUP BY order_status
"""


def seller_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, items, revenue and freight per seller and purchase month.

    The join is on order_id (one row per order on the right), so the hot
    seller does not skew it; the distinct order count is planned by Spark as
    a two-step aggregate keyed by (seller, month, order), which spreads the
    hot seller's rows over many tasks.
    """
    items = read_table(spark, data_dir, "order_items").filter(F.col("seller_id").isNotNull())
    months = (read_table(spark, data_dir, "shop_orders")
              .select("order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")))
    return (items.join(months, "order_id")
                 .groupBy("seller_id", "month")
                 .agg(F.countDistinct("order_id").alias("orders"),
                      F.count(F.lit(1)).alias("items"),
                      F.sum("price").cast("decimal(20,2)").alias("revenue"),
                      F.sum("freight_value").cast("decimal(20,2)").alias("freight")))


SELLER_MONTHLY_SALES_SQL = """
SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       count(DISTINCT i.order_id) AS orders, count(*) AS items,
       CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue, CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS freight
FROM order_items i JOIN shop_orders o USING (order_id)
WHERE i.seller_id IS NOT NULL GROUP BY ALL
"""


def category_sales_translated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, orders and revenue per English category and purchase year."""
    items = read_table(spark, data_dir, "order_items")
    products = translate_categories(read_table(spark, data_dir, "products"),
                                    read_table(spark, data_dir, "category_translation"))
    names = products.groupBy("product_id").agg(F.min("category_english").alias("category_english"))
    years = (read_table(spark, data_dir, "shop_orders")
             .select("order_id", F.year("order_purchase_timestamp").alias("year")))
    return (items.join(years, "order_id").join(names, "product_id", "left")
                 .groupBy("category_english", "year")
                 .agg(F.count(F.lit(1)).alias("items"),
                      F.countDistinct("order_id").alias("orders"),
                      F.sum("price").cast("decimal(20,2)").alias("revenue")))


CATEGORY_SALES_TRANSLATED_SQL = """
WITH p AS (
  SELECT p.product_id,
         CASE WHEN t.product_category_name IS NOT NULL THEN t.product_category_name_english
              ELSE p.product_category_name END AS category_english
  FROM products p LEFT JOIN category_translation t USING (product_category_name))
SELECT p.category_english, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year, count(*) AS items,
       count(DISTINCT i.order_id) AS orders, CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue
FROM order_items i JOIN shop_orders o USING (order_id) LEFT JOIN p USING (product_id)
GROUP BY ALL
"""


def customer_states(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_state").distinct()


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and late orders and mean delivery days per customer state."""
    orders = (read_table(spark, data_dir, "shop_orders")
              .filter((F.col("order_status") == "delivered")
                      & F.col("order_delivered_customer_date").isNotNull()))
    states = customer_states(read_table(spark, data_dir, "customers"))
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    days = seconds_between(F.col("order_purchase_timestamp"),
                           F.col("order_delivered_customer_date")) / F.lit(86400.0)
    return (orders.join(states, "customer_id", "left")
                  .groupBy("customer_state")
                  .agg(F.count(F.lit(1)).alias("delivered_orders"),
                       F.count_if(F.coalesce(late, F.lit(False))).alias("late_orders"),
                       F.avg(days).alias("mean_days"))
                  .withColumn("late_share", (F.col("late_orders") / F.col("delivered_orders")).cast("double"))
                  .select("customer_state", "delivered_orders", "late_orders", "late_share", "mean_days"))


DELIVERY_PERFORMANCE_BY_STATE_SQL = """
WITH s AS (SELECT DISTINCT customer_id, customer_state FROM customers)
SELECT s.customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders,
       (count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date))::DOUBLE
         / count(*) AS late_share,
       avg((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0)
         AS mean_days
FROM shop_orders o LEFT JOIN s USING (customer_id)
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY s.customer_state
"""


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per zip prefix, so joins on the prefix stop multiplying rows."""
    return centroids(read_table(spark, data_dir, "geolocation"))


ZIP_CENTROIDS_SQL = """
WITH p AS (SELECT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng,
                  count(*) AS n FROM geolocation GROUP BY ALL),
c AS (SELECT z, CAST(sum(n) AS BIGINT) AS rows, count(*) AS points, avg(lat) AS lat, avg(lng) AS lng
      FROM p GROUP BY z),
n AS (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS state, count(*) AS k
      FROM geolocation GROUP BY 1, 2),
s AS (SELECT z, state FROM (
        SELECT z, state, row_number() OVER (PARTITION BY z ORDER BY k DESC, state) AS rn FROM n)
      WHERE rn = 1)
SELECT c.z AS geolocation_zip_code_prefix, rows, points, lat, lng, s.state
FROM c LEFT JOIN s USING (z)
"""


def locate_orders(orders: DataFrame, customers: DataFrame, geo: DataFrame) -> DataFrame:
    zips = customers.groupBy("customer_id").agg(F.min("customer_zip_code_prefix").alias("zip"))
    points = centroids(geo).select(F.col("geolocation_zip_code_prefix").alias("zip"), "lat", "lng")
    return (orders.select("order_id", "customer_id").join(zips, "customer_id", "left")
                  .join(points, "zip", "left").select("order_id", "zip", "lat", "lng"))


def order_customer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's zip prefix centroid, never multiplying orders."""
    return locate_orders(read_table(spark, data_dir, "shop_orders"),
                         read_table(spark, data_dir, "customers"),
                         read_table(spark, data_dir, "geolocation"))


ORDER_CUSTOMER_LOCATIONS_SQL = """
WITH z AS (SELECT customer_id, min(customer_zip_code_prefix) AS zip FROM customers GROUP BY 1),
p AS (SELECT geolocation_zip_code_prefix AS zip, avg(lat) AS lat, avg(lng) AS lng FROM (
        SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng
        FROM geolocation) GROUP BY 1)
SELECT o.order_id, z.zip, p.lat, p.lng
FROM shop_orders o LEFT JOIN z USING (customer_id) LEFT JOIN p USING (zip)
"""


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with two or more orders across their customer ids."""
    orders = read_table(spark, data_dir, "shop_orders")
    persons = read_table(spark, data_dir, "customers").select("customer_id", "customer_unique_id").distinct()
    value = ops.item_value_per_order(read_table(spark, data_dir, "order_items"))
    person_orders = (orders.join(persons, "customer_id")
                           .groupBy("customer_unique_id", "order_id")
                           .agg(F.min("order_purchase_timestamp").alias("_first"),
                                F.max("order_purchase_timestamp").alias("_last")))
    return (person_orders.join(value, "order_id", "left")
                         .groupBy("customer_unique_id")
                         .agg(F.count(F.lit(1)).alias("orders"),
                              F.min("_first").alias("first_purchase"),
                              F.max("_last").alias("last_purchase"),
                              F.coalesce(F.sum("items_total"), F.lit(0)).cast("decimal(20,2)").alias("spent"))
                         .filter(F.col("orders") >= 2))


REPEAT_BUYERS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
v AS (SELECT order_id, sum(price + freight_value) AS total FROM order_items GROUP BY 1),
po AS (SELECT p.customer_unique_id, o.order_id, min(o.order_purchase_timestamp) AS f,
              max(o.order_purchase_timestamp) AS l
       FROM shop_orders o JOIN p USING (customer_id) GROUP BY 1, 2)
SELECT customer_unique_id, count(*) AS orders, min(f) AS first_purchase, max(l) AS last_purchase,
       CAST(coalesce(sum(v.total), 0) AS DECIMAL(20,2)) AS spent
FROM po LEFT JOIN v USING (order_id) GROUP BY 1 HAVING count(*) >= 2
"""


def seller_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score and share of low scores per seller, over orders with its items."""
    pairs = (read_table(spark, data_dir, "order_items").filter(F.col("seller_id").isNotNull())
             .select("seller_id", "order_id").distinct())
    reviews = (read_table(spark, data_dir, "order_reviews")
               .filter(F.col("review_score").between(1, 5)).dropDuplicates())
    score = F.col("review_score").cast("double")
    return (pairs.join(reviews.select("order_id", "review_id", "review_score"), "order_id")
                 .groupBy("seller_id")
                 .agg(F.count(F.lit(1)).alias("reviews"), F.avg(score).alias("mean_score"),
                      F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share")))


SELLER_REVIEW_SCORES_SQL = """
WITH p AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL),
r AS (SELECT DISTINCT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5)
SELECT seller_id, count(*) AS reviews, avg(review_score::DOUBLE) AS mean_score,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS low_share
FROM p JOIN r USING (order_id) GROUP BY seller_id
"""


def top_sellers(items: DataFrame, k: int = TOP_SELLERS) -> DataFrame:
    """The k sellers with the largest item revenue, ranked 1..k (ties by seller id).

    The per-seller aggregate is partial before the shuffle; the top-k then
    keeps k rows per partition before a final merge, and the rank is taken
    over those k rows only.
    """
    revenue = (items.filter(F.col("seller_id").isNotNull())
                    .groupBy("seller_id")
                    .agg(F.count(F.lit(1)).alias("items"),
                         F.sum("price").cast("decimal(20,2)").alias("revenue")))
    top = revenue.orderBy(F.desc("revenue"), F.asc("seller_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("seller_id")))
    return top.select(rank.cast("int").alias("rank"), "seller_id", "items", "revenue")


def top_sellers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sellers with the highest item revenue."""
    return top_sellers(read_table(spark, data_dir, "order_items"))


TOP_SELLERS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank, seller_id, items, revenue
FROM (SELECT seller_id, count(*) AS items, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
      FROM order_items WHERE seller_id IS NOT NULL GROUP BY 1)
ORDER BY revenue DESC, seller_id LIMIT 10
"""


def build_order_facts(orders: DataFrame, customers: DataFrame, items: DataFrame,
                      payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One wide row per order: customer, items, payments, review and delivery facts."""
    person = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"),
                                                  F.min("customer_state").alias("customer_state"))
    value = ops.item_value_per_order(items)
    pay = reconcile_payments(items, payments).select("order_id", "paid", F.col("status").alias("_status"))
    score = (reviews.filter(F.col("review_score").between(1, 5))
                    .groupBy("order_id").agg(F.avg(F.col("review_score").cast("double")).alias("review_score")))
    late = F.when(F.col("order_delivered_customer_date").isNotNull(),
                  F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    return (orders.join(person, "customer_id", "left")
                  .join(value, "order_id", "left")
                  .join(pay, "order_id", "left")
                  .join(score, "order_id", "left")
                  .select("order_id", "order_status", "order_purchase_timestamp", "customer_unique_id",
                          "customer_state",
                          F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                          F.coalesce("items_total", F.lit(0)).cast("decimal(20,2)").alias("items_total"),
                          "paid",
                          F.coalesce("_status", F.lit("none")).alias("payment_status"),
                          "review_score", late.alias("late")))


def order_fact_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the order fact table and publish it as a new version."""
    facts = build_order_facts(*(read_table(spark, data_dir, t) for t in
                                ("shop_orders", "customers", "order_items", "order_payments",
                                 "order_reviews")))
    catalog = Catalog(spark, target or scratch_dir(spark, "gold"))
    catalog.publish({"order_facts": facts})
    return catalog.read("order_facts")


ORDER_FACT_TABLE_SQL = """
WITH c AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id,
                  min(customer_state) AS customer_state FROM customers GROUP BY 1),
i AS (SELECT order_id, count(*) AS items, sum(price + freight_value) AS total FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1),
r AS (SELECT order_id, avg(review_score::DOUBLE) AS s FROM order_reviews
      WHERE review_score BETWEEN 1 AND 5 GROUP BY 1)
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state,
       CAST(coalesce(i.items, 0) AS BIGINT) AS items, CAST(coalesce(i.total, 0) AS DECIMAL(20,2)) AS items_total,
       CAST(p.paid AS DECIMAL(20,2)) AS paid,
       CASE WHEN i.order_id IS NULL AND p.order_id IS NULL THEN 'none'
            WHEN i.order_id IS NULL THEN 'itemless'
            WHEN p.order_id IS NULL THEN 'unpaid'
            WHEN abs(p.paid - i.total) <= 0.01 THEN 'matched'
            WHEN p.paid > i.total THEN 'overpaid' ELSE 'underpaid' END AS payment_status,
       r.s AS review_score,
       CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
            ELSE o.order_delivered_customer_date > o.order_estimated_delivery_date END AS late
FROM shop_orders o LEFT JOIN c USING (customer_id) LEFT JOIN i USING (order_id)
  LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)
"""


def build_monthly_state_sales(facts: DataFrame) -> DataFrame:
    """Per purchase month and customer state: orders, items, revenue, payments, lateness, reviews."""
    return (facts.withColumn("month", F.trunc(F.to_date("order_purchase_timestamp"), "month"))
                 .groupBy("month", "customer_state")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum("items").cast("bigint").alias("items"),
                      F.sum("items_total").cast("decimal(20,2)").alias("items_value"),
                      F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(20,2)").alias("paid"),
                      F.count_if(F.col("payment_status").isin("overpaid", "underpaid", "unpaid"))
                       .alias("payment_mismatches"),
                      F.count_if(F.col("late")).alias("late_orders"),
                      F.avg("review_score").alias("mean_review_score")))


def gold_marts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Reporting tables on the current state: order facts and monthly sales per state.

    The current orders come from the replicated history (newest version per
    order), joined with the source's customers, items, payments and reviews.
    Both marts are published together; the monthly mart is returned.
    """
    from tidemark.plans.history import current_orders

    orders = current_orders(read_table(spark, data_dir, "order_history"))
    facts = build_order_facts(orders, *(read_table(spark, data_dir, t) for t in
                                        ("customers", "order_items", "order_payments", "order_reviews")))
    catalog = Catalog(spark, target or scratch_dir(spark, "gold"))
    facts_path = scratch_dir(spark, "facts")
    facts.write.parquet(facts_path)
    stored = spark.read.schema(facts.schema).parquet(facts_path)
    catalog.publish({"order_facts": stored, "monthly_state_sales": build_monthly_state_sales(stored)})
    return catalog.read("monthly_state_sales")


# The country's extreme points (degrees): south, north, west, east.
COUNTRY_BOX = (-33.75, 5.27, -73.99, -34.79)
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance between two points, in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip prefixes with points outside the country, and how far they pull the centroid.

    Per zip prefix with at least one outside point: rows, outside_rows, the
    centroid of its distinct points with and without the outside ones, and the
    distance between the two in km (NULL when every point is outside).
    """
    south, north, west, east = COUNTRY_BOX
    geo = read_table(spark, data_dir, "geolocation")
    zip_col, lat, lng = "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    inside = F.col(lat).between(south, north) & F.col(lng).between(west, east)
    points = geo.groupBy(zip_col, lat, lng).agg(F.count(F.lit(1)).alias("_n")).withColumn("_in", inside)
    per_zip = points.groupBy(zip_col).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.when(~F.col("_in"), F.col("_n")).otherwise(0)).cast("bigint").alias("outside_rows"),
        F.avg(lat).alias("lat_all"), F.avg(lng).alias("lng_all"),
        F.avg(F.when(F.col("_in"), F.col(lat))).alias("lat_inside"),
        F.avg(F.when(F.col("_in"), F.col(lng))).alias("lng_inside"))
    return (per_zip.filter(F.col("outside_rows") > 0)
                   .withColumn("shift_km", haversine_km(F.col("lat_all"), F.col("lng_all"),
                                                        F.col("lat_inside"), F.col("lng_inside"))))


GEOLOCATION_OUTLIERS_SQL = """
WITH p AS (
  SELECT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng, count(*) AS n,
         (geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79) AS ins
  FROM geolocation GROUP BY 1, 2, 3),
g AS (
  SELECT z, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(CASE WHEN NOT ins THEN n ELSE 0 END) AS BIGINT) AS outside_rows,
         avg(lat) AS lat_all, avg(lng) AS lng_all,
         avg(CASE WHEN ins THEN lat END) AS lat_inside, avg(CASE WHEN ins THEN lng END) AS lng_inside
  FROM p GROUP BY z)
SELECT z AS geolocation_zip_code_prefix, rows, outside_rows, lat_all, lng_all, lat_inside, lng_inside,
       2 * 6371.0 * asin(sqrt(pow(sin((radians(lat_inside) - radians(lat_all)) / 2), 2)
         + cos(radians(lat_all)) * cos(radians(lat_inside))
           * pow(sin((radians(lng_inside) - radians(lng_all)) / 2), 2))) AS shift_km
FROM g WHERE outside_rows > 0
"""


def month_index(ts):
    """Months since year 0 of a timestamp's calendar month (for month arithmetic)."""
    return F.year(ts) * 12 + F.month(ts) - 1


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons grouped by the month of their first purchase, and how many buy again later.

    One row per (cohort_month, months_since) with at least one active person:
    persons active in that month, the cohort's size and their ratio.  A
    person is a customer_unique_id; orders of unknown customers belong to
    none.  Every step aggregates before it joins: distinct (person, month)
    pairs, then one cohort row per person.
    """
    persons = read_table(spark, data_dir, "customers").select("customer_id", "customer_unique_id").distinct()
    orders = read_table(spark, data_dir, "shop_orders").select(
        "customer_id", month_index(F.col("order_purchase_timestamp")).alias("_m"))
    active = orders.join(persons, "customer_id").select("customer_unique_id", "_m").distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("_m").alias("_c"))
    sized = cohorts.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohorts, "customer_unique_id")
                    .groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since"))
                    .agg(F.count(F.lit(1)).alias("persons")))
    month = F.make_date((F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"), F.lit(1))
    return (counts.join(sized, "_c")
                  .select(month.alias("cohort_month"), F.col("months_since").cast("int"), "persons",
                          "cohort_size",
                          (F.col("persons") / F.col("cohort_size")).cast("double").alias("retention")))


MONTHLY_COHORT_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
a AS (SELECT DISTINCT p.customer_unique_id AS u,
             year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) - 1 AS m
      FROM shop_orders o JOIN p USING (customer_id)),
c AS (SELECT u, min(m) AS c FROM a GROUP BY u),
s AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY c),
k AS (SELECT c.c, a.m - c.c AS months_since, count(*) AS persons FROM a JOIN c USING (u) GROUP BY 1, 2)
SELECT make_date(CAST(k.c // 12 AS INTEGER), CAST(k.c % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since, persons, cohort_size,
       persons::DOUBLE / cohort_size AS retention
FROM k JOIN s USING (c)
"""


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: delivered orders containing its items, late ones, late share, mean days.

    Orders count once per seller however many of its items they hold
    (distinct (seller, order) pairs, reduced map-side); the join is on
    order_id, so the hot seller does not skew it.
    """
    pairs = (read_table(spark, data_dir, "order_items").filter(F.col("seller_id").isNotNull())
             .select("seller_id", "order_id").distinct())
    delivered = (read_table(spark, data_dir, "shop_orders")
                 .filter((F.col("order_status") == "delivered")
                         & F.col("order_delivered_customer_date").isNotNull())
                 .select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                         "order_estimated_delivery_date"))
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    days = seconds_between(F.col("order_purchase_timestamp"),
                           F.col("order_delivered_customer_date")) / F.lit(86400.0)
    return (pairs.join(delivered, "order_id")
                 .groupBy("seller_id")
                 .agg(F.count(F.lit(1)).alias("delivered_orders"),
                      F.count_if(F.coalesce(late, F.lit(False))).alias("late_orders"),
                      F.avg(days).alias("mean_days"))
                 .withColumn("late_share", (F.col("late_orders") / F.col("delivered_orders")).cast("double"))
                 .select("seller_id", "delivered_orders", "late_orders", "late_share", "mean_days"))


SELLER_DELIVERY_PERFORMANCE_SQL = """
WITH p AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL),
o AS (SELECT * FROM shop_orders
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT seller_id, count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       (count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date))::DOUBLE
         / count(*) AS late_share,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0)
         AS mean_days
FROM p JOIN o USING (order_id) GROUP BY seller_id
"""


STAMP_CURSOR_ON_LOAD_SQL = """
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
       TIMESTAMP '2024-04-01 00:00:00' AS updated_at
FROM geolocation
"""
