"""The recurring end-to-end run: sync, rebuild current state, audit, publish.

Steps run in order and the run fails as a whole: the reports are published
together at the very end, so a failure in any step leaves the previously
published reports current.  The load itself is committed first; a rerun under
the same run id loads nothing twice and reports the counts of that load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit
from tidemark.operators import constraints as cons
from tidemark.operators.history import latest_state
from tidemark.operators.mutations import stamp_updated_at
from tidemark.operators.profile import union_all
from tidemark.plans.history import VERSION_ORDER
from tidemark.plans.marts import GEOLOCATION_LOAD_TIME, build_monthly_state_sales, build_order_facts
from tidemark.plans.sync import HistoryStore, sync_tables
from tidemark.session import scratch_dir
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import read_table
from tidemark.specs import ORDER_COLUMNS, SOURCE_TABLES
from tidemark.streaming.replicate import history_schema


def run_once(spark: SparkSession, sources: dict[str, DataFrame], root: str, run_id: str,
             run_time: dt.datetime) -> DataFrame:
    """One scheduled run over ``sources``; returns one row per published output."""
    store_root = f"{root}/history"
    sync_tables(spark, sources, store_root, run_id, run_time)
    store = HistoryStore(spark, store_root)
    current = {n: latest_state(store.read(n, history_schema(SOURCE_TABLES[n].schema)),
                               SOURCE_TABLES[n].key or SOURCE_TABLES[n].columns,
                               VERSION_ORDER, SOURCE_TABLES[n].columns)
               for n in ("shop_orders", "customers", "products", "sellers")}
    orders = current["shop_orders"].select(*ORDER_COLUMNS)
    items, payments, reviews = (sources[n] for n in ("order_items", "order_payments", "order_reviews"))
    orphans = union_all([
        cons.check_foreign_key(sources[name], current.get(fk.parent, sources[fk.parent]), fk)
        .select(F.lit(f"{name}.{fk.name}").alias("reference"),
                F.col(fk.columns[0]).alias("missing_value"), "child_rows")
        for name in ("shop_orders", "order_items", "order_payments", "order_reviews")
        for fk in SOURCE_TABLES[name].foreign_keys])
    facts = build_order_facts(orders, sources["customers"], items, payments, reviews)
    outputs = {
        "sync_report": store.report(run_id),
        "current_orders": orders,
        "orphan_references": orphans,
        "lifecycle_violations": audit.check_lifecycle(orders, items, reviews),
        "payment_reconciliation": audit.reconcile_payments(items, payments),
        "order_facts": facts,
        "monthly_state_sales": build_monthly_state_sales(facts),
    }
    catalog = Catalog(spark, f"{root}/reports")
    catalog.publish(outputs)
    return union_all([catalog.read(name).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(run_id).alias("run_id"), F.lit(name).alias("output"), "rows")
                      for name in outputs])


def scheduled_end_to_end_run(spark: SparkSession, data_dir: str, root: str | None = None,
                             run_id: str = "run-1",
                             run_time: dt.datetime = dt.datetime(2024, 4, 1, 12)) -> DataFrame:
    """Run the full cycle once over the source tables of ``data_dir``."""
    sources = {n: read_table(spark, data_dir, n) for n in SOURCE_TABLES}
    sources["geolocation"] = stamp_updated_at(sources["geolocation"], GEOLOCATION_LOAD_TIME)
    return run_once(spark, sources, root or scratch_dir(spark, "scheduled"), run_id, run_time)
