"""Data profiles: keys, NULLs, cursor ties, value distributions, fan-out, prices.

Every profile is a grouped aggregate (partial aggregation in each partition,
then a shuffle of the partial results), so its cost grows with the data and
not with the size of the largest group.  Small results such as one row per
table or per value may then be combined freely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import encode_row


def profile_key(df: DataFrame, columns, candidate: str) -> DataFrame:
    """Candidate key test: rows, distinct values, repeated values, surplus rows, most copies.

    NULL counts as a value (grouping treats NULLs as equal).
    """
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_if(F.col("_n") > 1).alias("repeated_values"),
        F.max("_n").cast("bigint").alias("max_copies"),
    ).select(F.lit(candidate).alias("candidate"), F.coalesce("rows", F.lit(0)).alias("rows"),
             "distinct_values", "repeated_values",
             (F.coalesce("rows", F.lit(0)) - F.col("distinct_values")).alias("surplus_rows"),
             F.coalesce("max_copies", F.lit(0)).alias("max_copies"))


# HLL sketch size: 2^16 registers give a relative standard error near 0.4%.
DEFAULT_LG_K = 16


def approx_distinct(column, lg_k: int = DEFAULT_LG_K):
    """Approximate number of distinct non-NULL values from a mergeable HLL sketch.

    Each partition builds a fixed-size sketch (a few tens of KB) and only the
    sketches are shuffled and merged, so the cost does not grow with the
    number of distinct values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_profile_key(df: DataFrame, columns, candidate: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Candidate key test for very large tables: exact rows, approximate distinct values.

    One pass, no shuffle of rows: HLL sketches are merged instead.  The value
    combination is encoded injectively (NULL distinct from any text), because
    hashing a struct would skip NULL fields.
    """
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  approx_distinct(encode_row(columns), lg_k).alias("distinct_values")
                  ).select(F.lit(candidate).alias("candidate"), "rows", "distinct_values",
                           (F.col("rows") - F.col("distinct_values")).alias("surplus_rows"))


def profile_nulls(df: DataFrame, table_name: str, columns=None) -> DataFrame:
    """NULL count and rate of each column: table_name, column_name, rows, nulls, null_rate."""
    columns = list(columns or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(f"_n{i}").alias("nulls"))
                                  for i, c in enumerate(columns)]))
    return (row.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"),
                       stacked.alias("_s"))
               .select("table_name", "_s.column_name", "rows", "_s.nulls",
                       F.try_divide("_s.nulls", "rows").cast("double").alias("null_rate")))


def profile_cursor_ties(df: DataFrame, table_name: str, cursor: str = "updated_at",
                        min_rows: int = 50) -> DataFrame:
    """Cursor values carried by at least ``min_rows`` rows (repeats counted)."""
    return (df.groupBy(cursor).agg(F.count(F.lit(1)).alias("rows"))
              .filter(F.col("rows") >= min_rows)
              .select(F.lit(table_name).alias("table_name"), F.col(cursor).alias("updated_at"),
                      "rows"))


def value_counts(df: DataFrame, quantity: str, value) -> DataFrame:
    """Rows per value of a quantity: quantity, value (text), rows."""
    return (df.groupBy(value.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(quantity).alias("quantity"), "value", "rows"))


def weights_frame(spark, quantity: str, weights: dict) -> DataFrame:
    """Expected shares of a quantity: the weights normalised to sum 1."""
    total = float(sum(weights.values()))
    rows = [(quantity, str(k), float(v) / total) for k, v in weights.items()]
    return spark.createDataFrame(rows, "quantity string, value string, expected_share double")


def compare_distribution(counts: DataFrame, expected: DataFrame) -> DataFrame:
    """Observed against expected shares per (quantity, value), absent values included.

    ``counts`` has quantity, value, rows; ``expected`` quantity, value,
    expected_share.  The totals are taken over the already aggregated counts
    (one row per value), never over raw rows.
    """
    totals = counts.groupBy("quantity").agg(F.sum("rows").alias("_total"))
    joined = (counts.join(expected, ["quantity", "value"], "full")
                    .join(totals, "quantity", "left"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    share = F.when(F.col("_total") > 0, rows / F.col("_total")).otherwise(F.lit(0.0))
    expected_share = F.coalesce(F.col("expected_share"), F.lit(0.0))
    return joined.select("quantity", "value", rows.alias("rows"), share.cast("double").alias("share"),
                         expected_share.cast("double").alias("expected_share"),
                         (share - expected_share).cast("double").alias("difference"))


def profile_distribution(df: DataFrame, quantity: str, value, weights: dict) -> DataFrame:
    counts = value_counts(df, quantity, value)
    return compare_distribution(counts, weights_frame(df.sparkSession, quantity, weights))


def child_counts(parent_keys: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Children per parent key, zero included; children of unknown parents ignored."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return (parent_keys.select(key).distinct().join(per_key, key, "left")
                       .select(key, F.coalesce("_c", F.lit(0)).cast("int").alias("children")))


def profile_fanout(parent_keys: DataFrame, child: DataFrame, key: str, child_table: str
                   ) -> DataFrame:
    """Histogram of children per parent: child_table, children, orders."""
    return (child_counts(parent_keys, child, key)
            .groupBy("children").agg(F.count(F.lit(1)).alias("orders"))
            .select(F.lit(child_table).alias("child_table"), "children", "orders"))


def profile_prices(df: DataFrame, price: str = "price", by=None) -> DataFrame:
    """Minimum, exact continuous median, maximum and log-normal fit of positive prices.

    ``mu`` and ``sigma`` are the mean and population standard deviation of
    ln(price) over prices above zero.  The median comes from running counts
    over the distinct prices of a group, which Spark sorts and spills, so no
    task holds them all in memory.
    """
    by = list(by or [])
    log_price = F.when(F.col(price) > 0, F.ln(F.col(price).cast("double")))
    profile = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(price).alias("_priced"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(log_price).alias("mu"),
        F.stddev_pop(log_price).alias("sigma"))
    groups = {c: f"_by{i}" for i, c in enumerate(by)}
    upto = Window.partitionBy(*groups.values()).orderBy(price).rowsBetween(Window.unboundedPreceding, 0)
    running = (df.filter(F.col(price).isNotNull()).groupBy(*[F.col(c).alias(g) for c, g in groups.items()], price)
               .agg(F.count(F.lit(1)).alias("_n")).withColumn("_upto", F.sum("_n").over(upto)))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(g)) for c, g in groups.items()], F.lit(True))
    # The one or two prices in the middle: the first ones that reach these ranks.
    low, high = F.floor((F.col("_priced") + 1) / 2), F.floor(F.col("_priced") / 2) + 1
    middle = [F.min(F.when(F.col("_upto") >= rank, F.col(price))).cast("double") for rank in (low, high)]
    kept = [*by, "items", "_priced", "min_price", "max_price", "mu", "sigma"]
    return (profile.join(running, same, "left").groupBy(*kept).agg(((middle[0] + middle[1]) / 2).alias("median_price"))
            .select(*by, "items", "min_price", "median_price", "max_price", "mu", "sigma"))


def approx_quantiles(df: DataFrame, price: str, by, probabilities, names,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with rank error about 1/accuracy of the group size.

    ``percentile_approx`` returns values that occur in the data and merges
    fixed-size summaries across partitions.
    """
    q = F.percentile_approx(F.col(price), list(probabilities), accuracy)
    grouped = df.groupBy(*by).agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
    return grouped.select(*by, "items", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def ranked_loads(history: DataFrame, load_id: str = "_load_id", load_time: str = "_load_time"
                 ) -> DataFrame:
    """One row per load with its 1-based position in (load_time, load_id) order.

    The window runs over the per-load aggregate (one row per load), never over
    history rows.
    """
    loads = history.groupBy(load_id).agg(F.min(load_time).alias(load_time),
                                         F.count(F.lit(1)).alias("rows"),
                                         F.max("updated_at").alias("_max_cursor"))
    order = Window.orderBy(load_time, load_id)
    return loads.withColumn("_load_rank", F.row_number().over(order))
