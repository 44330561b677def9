"""Shipping lanes: what it takes to bring items from one state to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefn import seconds_between
from tidemark.operators.silver import zip_centroids
from tidemark.plans.marts import haversine_km
from tidemark.sources.tables import read_table


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, freight, mean distance and mean delivery time per seller state and customer state.

    Items are first summed per order and seller, so the joins carry one row
    for each such pair, and all means are weighted by its items.
    """
    items, sellers, orders, customers, geolocation = (
        read_table(spark, data_dir, n) for n in ("order_items", "sellers", "shop_orders", "customers", "geolocation"))
    points = zip_centroids(geolocation).select(F.col("geolocation_zip_code_prefix").alias("zip"), "lat", "lng")

    def located(places: DataFrame, side: str) -> DataFrame:
        return places.join(points.select(F.col("zip").alias(f"{side}_zip"), F.col("lat").alias(f"{side}_lat"),
                                         F.col("lng").alias(f"{side}_lng")), f"{side}_zip", "left")
    origin = located(sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"),
                                                      F.min("seller_zip_code_prefix").alias("seller_zip")), "seller")
    target = located(customers.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state"), F.min("customer_zip_code_prefix").alias("customer_zip")),
        "customer")
    days = F.when(F.col("order_status") == "delivered",
                  seconds_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")) / 86400)
    parcels = items.groupBy("order_id", "seller_id").agg(F.count("*").alias("n"), F.sum("freight_value").alias("freight"))
    shipped = (parcels.join(orders.select("order_id", "customer_id", days.alias("days")), "order_id", "left")
               .join(target, "customer_id", "left").join(origin, "seller_id", "left")
               .withColumn("km", haversine_km(F.col("seller_lat"), F.col("seller_lng"),
                                              F.col("customer_lat"), F.col("customer_lng"))))

    def mean(value: str):
        return F.try_divide(F.sum(F.col(value) * F.col("n")), F.sum(F.when(F.col(value).isNotNull(), F.col("n"))))
    return shipped.groupBy("seller_state", "customer_state").agg(
        F.sum("n").alias("items"), F.sum("freight").cast("decimal(20,2)").alias("freight"),
        mean("km").alias("mean_km"), mean("days").alias("mean_days"))


SHIPPING_LANES_SQL = """
WITH p AS (SELECT geolocation_zip_code_prefix AS zip, avg(lat) AS lat, avg(lng) AS lng FROM (
             SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng
             FROM geolocation) GROUP BY 1),
c AS (SELECT customer_id, min(customer_state) AS customer_state, min(customer_zip_code_prefix) AS zip
      FROM customers GROUP BY 1),
x AS (SELECT s.seller_state, c.customer_state, i.freight_value,
             2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat))
               * pow(sin(radians(b.lng - a.lng) / 2), 2))) AS km,
             CASE WHEN o.order_status = 'delivered' THEN
               (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 END AS days
      FROM order_items i LEFT JOIN sellers s USING (seller_id) LEFT JOIN shop_orders o USING (order_id)
        LEFT JOIN c USING (customer_id) LEFT JOIN p a ON a.zip = s.seller_zip_code_prefix LEFT JOIN p b ON b.zip = c.zip)
SELECT seller_state, customer_state, count(*) AS items, CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight,
       avg(km) AS mean_km, avg(days) AS mean_days
FROM x GROUP BY 1, 2
"""
