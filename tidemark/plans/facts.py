"""Refresh of the order fact table after new rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import all_equal_null_safe
from tidemark.operators.profile import union_all
from tidemark.plans.marts import build_order_facts
from tidemark.sources.catalog import Catalog

BY_ORDER = ("shop_orders", "order_items", "order_payments", "order_reviews")


def touched_orders(tables: dict[str, DataFrame], arrived: dict[str, DataFrame]) -> DataFrame:
    """Ids of the orders whose facts the rows of ``arrived`` can change."""
    customers = tables["shop_orders"].join(arrived["customers"].select("customer_id"), "customer_id", "left_semi")
    return union_all([arrived[t].select("order_id") for t in BY_ORDER] + [customers.select("order_id")]).distinct()


def refresh_order_facts(tables: dict[str, DataFrame], arrived: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    """Recompute the facts of the orders that ``arrived`` touches; keep all others as they are.

    ``tables`` hold all rows, those of ``arrived`` included.  Returns the facts
    with ``change``: new, changed or kept.  When nothing arrived, the
    published version stays the current one.
    """
    before = catalog.read("order_facts")
    touched = touched_orders(tables, arrived).checkpoint()
    if touched.isEmpty():
        return before.withColumn("change", F.lit("kept"))
    part = {t: tables[t].join(touched, "order_id", "left_semi") for t in BY_ORDER}
    persons = tables["customers"].join(part["shop_orders"].select("customer_id"), "customer_id", "left_semi")
    facts = build_order_facts(part["shop_orders"], persons, *(part[t] for t in BY_ORDER[1:]))
    old = before.select(F.col("order_id").alias("_id"), F.struct(*before.columns).alias("_old"))
    same = all_equal_null_safe([(F.col(c), F.col(f"_old.{c}")) for c in facts.columns])
    change = F.when(F.col("_id").isNull(), "new").when(same, "kept").otherwise("changed")
    recomputed = facts.join(old, F.col("order_id") == F.col("_id"), "left").select(*facts.columns, change.alias("change"))
    others = before.join(touched, "order_id", "left_anti").withColumn("change", F.lit("kept"))
    result = others.select(*recomputed.columns).unionByName(recomputed)
    catalog.publish({"order_facts": result.drop("change"),
                     "changed_orders": recomputed.filter("change <> 'kept'").select("order_id", "change")})
    return (catalog.read("order_facts").join(catalog.read("changed_orders"), "order_id", "left")
            .withColumn("change", F.coalesce("change", F.lit("kept"))))
