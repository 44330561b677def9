"""Order arithmetic: totals, payment splits and repeatable sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import split_amount_cents


def order_totals(items: DataFrame, key: str = "order_id") -> DataFrame:
    """Item rows, price total, freight total and their sum per order (exact decimals).

    A grouped aggregate: partial sums are formed in each partition before the
    shuffle, so an order or seller with many rows costs no more than any other.
    """
    return (items.groupBy(key)
                 .agg(F.count(F.lit(1)).alias("items"),
                      F.sum("price").cast("decimal(20,2)").alias("price_total"),
                      F.sum("freight_value").cast("decimal(20,2)").alias("freight_total"))
                 .withColumn("total", (F.col("price_total") + F.col("freight_total"))
                             .cast("decimal(20,2)")))


def item_value_per_order(items: DataFrame, key: str = "order_id") -> DataFrame:
    """Sum of price + freight per order, with the item row count."""
    return (items.groupBy(key)
                 .agg(F.count(F.lit(1)).alias("items"),
                      F.sum(F.col("price") + F.col("freight_value")).cast("decimal(20,2)")
                      .alias("items_total")))


def split_payments(df: DataFrame, amount: str, parts: str, part_name: str = "part") -> DataFrame:
    """Split an amount into ``parts`` rows numbered from 1.

    ``amount`` of each part is ``round(total / parts, 2)``, half away from zero
    on exact cents, so the parts can miss the total by cents (10.05 in two
    is 5.03 and 5.03).  ``amount_exact`` gives the last part the remainder
    instead, so those parts sum to the total exactly (5.03 and 5.02).
    """
    total_cents = (F.col(amount) * 100).cast("bigint")
    each = split_amount_cents(total_cents, F.col(parts))
    exploded = df.withColumn(part_name, F.explode(F.sequence(F.lit(1), F.col(parts).cast("int"))))
    plain = (each / F.lit(100)).cast("decimal(12,2)")
    last = ((total_cents - each * (F.col(parts) - 1)) / F.lit(100)).cast("decimal(12,2)")
    return (exploded.withColumn("amount_exact",
                                F.when(F.col(part_name) == F.col(parts), last).otherwise(plain))
                    .withColumn("amount", plain))


def sample_rows(df: DataFrame, keys, k: int = 5, where=None, seed: int = 0) -> DataFrame:
    """Up to ``k`` distinct matching rows, chosen uniformly and repeatably.

    Each row's rank is a hash of the seed and its key, so the choice does not
    depend on partitioning or file order.  ``orderBy(...).limit(k)`` runs as a
    per-partition top-k followed by a merge of k rows per partition.
    """
    matching = df.filter(where) if where is not None else df
    rank = F.sha2(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in keys]), 256)
    return (matching.dropDuplicates()
                    .withColumn("_rank", rank)
                    .orderBy("_rank", *keys)
                    .limit(k)
                    .drop("_rank"))
