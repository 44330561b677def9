"""Approximate profiles checked against exact answers computed by brute force."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.plans import profiles
from tidemark.sources.tables import read_table


def test_price_quantiles_are_prices_within_one_percent_rank(spark, sf001):
    prices = defaultdict(list)
    for r in profiles.items_with_category(spark, sf001).select("product_category_name", "price").collect():
        prices[r["product_category_name"]].append(r["price"])
    rows = profiles.approx_price_quantiles(spark, sf001).collect()
    assert {r["product_category_name"] for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r["product_category_name"]])
        n = len(values)
        assert r["items"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            assert v in values
            low, high = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            target = q * n
            # Some rank held by this value lies within 1% of the item count of the exact rank.
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1


def test_distinct_counts_are_within_their_error(spark, sf001):
    exact = {r["candidate"]: r["distinct_values"]
             for r in profiles.candidate_key_profile(spark, sf001).collect()}
    for r in profiles.approx_candidate_key_profile(spark, sf001).collect():
        assert abs(r["distinct_values"] - exact[r["candidate"]]) <= 0.02 * exact[r["candidate"]]
    customers = read_table(spark, sf001, "customers").filter(F.col("customer_state").isNotNull())
    truth = {r["customer_state"]: (r["p"], r["c"]) for r in customers.groupBy("customer_state").agg(
        F.countDistinct("customer_unique_id").alias("p"), F.countDistinct("customer_id").alias("c")).collect()}
    for r in profiles.approx_distinct_buyers_by_state(spark, sf001).collect():
        p, c = truth[r["customer_state"]]
        assert abs(r["persons"] - p) <= 0.05 * p and abs(r["customer_ids"] - c) <= 0.05 * c
