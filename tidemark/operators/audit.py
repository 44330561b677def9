"""Audits: backdated orders, outlier prices, lifecycle rules, freight, payments,
review coverage, status transitions and per-load summaries.

Audits report and never reject.  Row-level rules are projections; rules that
relate an order to its items or reviews first aggregate the children per
order (partial aggregation), then join one row per order, so no join of two
raw child tables is ever needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.status import change_direction, is_backward
from tidemark.functions.timefn import days, hours, lag_within, minutes, whole_hours_between
from tidemark.operators.profile import ranked_loads
from tidemark.operators.sequence import previous_row
from tidemark.specs import ORDER_COLUMNS


def first_load_id(history: DataFrame) -> str | None:
    """The load with the earliest load time (ties to the smallest id); one scalar."""
    row = history.agg(F.min(F.struct("_load_time", "_load_id")).alias("f")).first()["f"]
    return None if row is None else row["_load_id"]


def flag_backdated(versions: DataFrame, initial_orders: DataFrame, max_lag_hours: int = 48,
                   key: str = "order_id", event_ts: str = "order_purchase_timestamp",
                   arrival_ts: str = "updated_at") -> DataFrame:
    """Orders whose first version arrived more than ``max_lag_hours`` after the business time.

    ``versions`` holds every known version of each order; the first is the one
    with the smallest arrival time (a grouped minimum, reduced map-side).
    Orders in ``initial_orders`` (the initial load) are skipped.  Exactly the
    limit is not flagged.  Returns order_id, order_purchase_timestamp,
    first_updated_at and lag_hours.
    """
    first = versions.groupBy(key).agg(
        F.min(F.struct(F.col(arrival_ts).alias("a"), F.col(event_ts).alias("e"))).alias("_f"))
    first = first.select(key, F.col("_f.e").alias(event_ts), F.col("_f.a").alias("first_updated_at"))
    later = first.join(initial_orders.select(key).distinct(), key, "left_anti")
    return (later.filter(F.col("first_updated_at") > F.col(event_ts) + hours(max_lag_hours))
                 .withColumn("lag_hours", whole_hours_between(F.col(event_ts), F.col("first_updated_at"))))


def flag_price_outliers(items: DataFrame, column: str = "price", threshold: str = "5000.00"
                        ) -> DataFrame:
    """Rows priced at or above ``threshold`` (exact decimal comparison)."""
    return items.filter(F.col(column) >= F.lit(threshold).cast("decimal(10,2)"))


def check_freight(items: DataFrame, low: str = "0.12", high: str = "0.28", floor: str = "5.00"
                  ) -> DataFrame:
    """Items whose freight lies outside ``round(max(floor, price x rate), 2)`` for rate low..high.

    Exact decimals throughout; rounding is half away from zero.
    """
    floor_c = F.lit(floor).cast("decimal(10,2)")
    band = lambda rate: F.round(F.greatest(floor_c, F.col("price") * F.lit(rate).cast("decimal(4,2)")),
                                2).cast("decimal(10,2)")
    return (items.withColumn("freight_low", band(low)).withColumn("freight_high", band(high))
                 .filter((F.col("freight_value") < F.col("freight_low"))
                         | (F.col("freight_value") > F.col("freight_high"))))


def reconcile_payments(items: DataFrame, payments: DataFrame, tolerance: str = "0.01",
                       key: str = "order_id") -> DataFrame:
    """Per order, items_total (price + freight) against paid, with a label.

    Both sides are aggregated per order first, then fully joined (one row per
    order on each side).  Labels: itemless, unpaid, matched (within the
    tolerance), overpaid, underpaid.
    """
    items_total = items.groupBy(key).agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(20,2)").alias("items_total"))
    paid = payments.groupBy(key).agg(F.sum("payment_value").cast("decimal(20,2)").alias("paid"))
    joined = items_total.join(paid, key, "full")
    gap = F.col("paid") - F.col("items_total")
    tol = F.lit(tolerance).cast("decimal(10,2)")
    status = (F.when(F.col("items_total").isNull(), F.lit("itemless"))
               .when(F.col("paid").isNull(), F.lit("unpaid"))
               .when(F.abs(gap) <= tol, F.lit("matched"))
               .when(gap > 0, F.lit("overpaid"))
               .otherwise(F.lit("underpaid")))
    return joined.select(key, "items_total", "paid", status.alias("status"))


def review_coverage(orders: DataFrame, reviews: DataFrame, by: str = "order_status",
                    key: str = "order_id") -> DataFrame:
    """Per status: orders, orders with at least one review, and their share."""
    reviewed = reviews.select(key).distinct().withColumn("_reviewed", F.lit(True))
    joined = orders.join(reviewed, key, "left")
    return (joined.groupBy(by)
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.count_if(F.col("_reviewed").isNotNull()).alias("reviewed_orders"))
                  .withColumn("coverage", (F.col("reviewed_orders") / F.col("orders")).cast("double")))


# Default lifecycle rules: (name, from milestone, to milestone, unit, least lag, most lag).
ORDER_LAG_RULES = (
    ("approval_lag", "order_purchase_timestamp", "order_approved_at", "minutes", 5, 120),
    ("estimate_lag", "order_purchase_timestamp", "order_estimated_delivery_date", "days", 10, 30),
    ("carrier_lag", "order_approved_at", "order_delivered_carrier_date", "days", 1, 5),
    ("delivery_lag", "order_delivered_carrier_date", "order_delivered_customer_date", "days", 1, 7),
)
_UNITS = {"minutes": minutes, "days": days}
CARRIER_STATUSES = ("shipped", "delivered")
DELIVERY_STATUSES = ("delivered",)


def check_lifecycle(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per (order_id, rule) broken at least once, under the default rules.

    A rule needing a NULL time passes; status rules compare exactly.  Items
    and reviews are reduced to per-order extremes before joining the orders,
    which is equivalent to checking each row against inclusive bounds.
    Items and reviews of unknown orders are ignored.
    """
    item_span = items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("_ship_min"),
                                              F.max("shipping_limit_date").alias("_ship_max"))
    answer_ok = lag_within(F.col("review_creation_date"), F.col("review_answer_timestamp"),
                           days(0), days(7))
    review_span = reviews.groupBy("order_id").agg(
        F.min("review_creation_date").alias("_rev_min"),
        F.max("review_creation_date").alias("_rev_max"),
        F.max(F.when(~answer_ok, F.lit(1)).otherwise(F.lit(0))).alias("_answer_bad"))
    o = (orders.select("order_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                       "order_delivered_carrier_date", "order_delivered_customer_date",
                       "order_estimated_delivery_date")
               .join(item_span, "order_id", "left").join(review_span, "order_id", "left"))
    broken = []
    for name, start, end, unit, low, high in ORDER_LAG_RULES:
        ok = lag_within(F.col(start), F.col(end), _UNITS[unit](low), _UNITS[unit](high))
        broken.append(F.when(ok == F.lit(False), F.lit(name)))
    handover = F.col("order_delivered_carrier_date").isNotNull()
    delivered = F.col("order_delivered_customer_date").isNotNull()
    broken.append(F.when(handover != F.col("order_status").isin(*CARRIER_STATUSES),
                         F.lit("carrier_status")))
    broken.append(F.when(delivered != F.col("order_status").isin(*DELIVERY_STATUSES),
                         F.lit("delivery_status")))
    purchase = F.col("order_purchase_timestamp")
    ship_bad = ((F.col("_ship_min") < purchase + days(3)) | (F.col("_ship_max") > purchase + days(10)))
    broken.append(F.when(ship_bad, F.lit("shipping_limit_lag")))
    delivery = F.col("order_delivered_customer_date")
    review_bad = ((F.col("_rev_min") < delivery + days(1)) | (F.col("_rev_max") > delivery + days(30)))
    broken.append(F.when(F.coalesce(review_bad, F.lit(False)) | (F.col("_answer_bad") == 1),
                         F.lit("review_lag")))
    return (o.select("order_id", F.explode(F.array_compact(F.array(*broken))).alias("rule"))
             .dropDuplicates(["order_id", "rule"]))


def order_versions(history: DataFrame, columns=ORDER_COLUMNS) -> DataFrame:
    """Distinct order versions (history columns ignored) with their first load time."""
    return history.groupBy(*columns).agg(F.min("_load_time").alias("_first_load_time"))


def audit_transitions(history: DataFrame, key: str = "order_id", status: str = "order_status",
                      cursor: str = "updated_at", columns=ORDER_COLUMNS) -> DataFrame:
    """Each status change between consecutive versions of an order, with its direction.

    Versions are the distinct rows, ordered by the cursor then the earliest
    load time that captured them.  The previous version comes from a global
    sort (:func:`previous_row`), so an order with very
    many versions is spread over many tasks.  Returns order_id, from_status,
    to_status, changed_at and direction (forward, backward or unknown).
    """
    versions = order_versions(history, columns)
    tie_break = [c for c in columns if c not in (key, cursor)]
    paired = previous_row(versions, [key], [cursor, "_first_load_time", *tie_break], [status])
    changes = paired.filter(F.col("prev_exists")
                            & ~F.col(f"prev_{status}").eqNullSafe(F.col(status)))
    return changes.select(key, F.col(f"prev_{status}").alias("from_status"),
                          F.col(status).alias("to_status"),
                          F.col(cursor).alias("changed_at"),
                          change_direction(F.col(f"prev_{status}"), F.col(status)).alias("direction"))


def load_order_versions(history: DataFrame, key: str = "order_id") -> DataFrame:
    """Per (order, load): the load's rank, the order's last version in it and its first one."""
    loads = ranked_loads(history).select("_load_id", "_load_rank")
    tie = ["_row_id"] if "_row_id" in history.columns else []
    per = history.groupBy(key, "_load_id").agg(
        F.max(F.struct("updated_at", *tie, "order_status")).alias("_last"),
        F.min(F.struct("updated_at", *tie, "order_purchase_timestamp")).alias("_first"))
    return per.join(loads, "_load_id")


def _status_before(history: DataFrame, per: DataFrame, key: str) -> DataFrame:
    """Add ``_prev_status``: that of the latest version before ``_last`` from an earlier load.

    Versions are ordered by the cursor, then by load.  Nearly always the
    greatest last version of all earlier loads is the one; only where it is
    newer than ``_last``, which takes a late row, single versions are compared.
    """
    version = F.struct(F.col("_last.updated_at").alias("u"), F.col("_load_rank").alias("r"),
                       F.col("_last").alias("v"))
    earlier = Window.partitionBy(key).orderBy("_load_rank").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_best", F.max(version).over(earlier))
    late = per.filter(F.col("_best.u") > F.col("_last.updated_at")).select(
        key, F.col("_load_rank").alias("_late_rank"), F.col("_last.updated_at").alias("_late_at"))
    tie = ["_row_id"] if "_row_id" in history.columns else []
    versions = (history.select(key, "_load_id", "updated_at", *tie, "order_status").distinct()
                .join(per.select("_load_id", "_load_rank").distinct(), "_load_id"))
    found = (late.join(versions, key)
             .filter((F.col("_load_rank") < F.col("_late_rank")) & (F.col("updated_at") <= F.col("_late_at")))
             .groupBy(key, F.col("_late_rank").alias("_load_rank"))
             .agg(F.max(F.struct("updated_at", F.col("_load_rank"), *tie, "order_status")).alias("_found")))
    return (per.join(found, [key, "_load_rank"], "left")
            .withColumn("_prev_status", F.when(F.col("_best.u") > F.col("_last.updated_at"),
                                               F.col("_found.order_status"))
                        .otherwise(F.col("_best.v.order_status"))))


def summarize_loads(history: DataFrame, max_lag_hours: int = 48, key: str = "order_id") -> DataFrame:
    """Per load: rows, new orders, changed orders, backdated new orders, backward changes.

    Works on one row per (order, load), so the per-order window only orders an
    order's loads.  A new order is one first seen in this load; backdated only
    counts after the first load; backward compares the order's last version
    here with its latest version before that from an earlier load.
    """
    loads = ranked_loads(history)
    per = _status_before(history, load_order_versions(history, key), key)
    is_new = F.col("_best").isNull()
    backdated = (is_new & (F.col("_load_rank") > 1)
                 & (F.col("_first.updated_at")
                    > F.col("_first.order_purchase_timestamp") + hours(max_lag_hours)))
    backward = (F.col("_prev_status").isNotNull()
                & is_backward(F.col("_prev_status"), F.col("_last.order_status")))
    counted = per.groupBy("_load_id").agg(
        F.count_if(is_new).alias("new_orders"),
        F.count_if(~is_new).alias("changed_orders"),
        F.count_if(backdated).alias("backdated"),
        F.count_if(backward).alias("backward"))
    return (loads.join(counted, "_load_id", "left")
                 .select("_load_id", F.col("rows").cast("bigint"),
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("new_orders", "changed_orders", "backdated", "backward")]))


def late_rows(history: DataFrame) -> DataFrame:
    """History rows below the watermark reached by all earlier loads.

    The watermark per load is a running maximum over the per-load aggregate
    (one row per load) and is joined back by load id.
    """
    loads = ranked_loads(history)
    earlier = Window.orderBy("_load_rank").rowsBetween(Window.unboundedPreceding, -1)
    marks = loads.select("_load_id", F.max("_max_cursor").over(earlier).alias("prior_watermark"))
    return (history.join(marks, "_load_id")
                   .filter(F.col("updated_at") < F.col("prior_watermark"))
                   .select("_load_id", "order_id", "updated_at", "prior_watermark"))


def duplicate_rows_per_load(history: DataFrame) -> DataFrame:
    """Per load with surplus copies: rows, distinct rows, surplus rows (NULL equals NULL)."""
    copies = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_load = copies.groupBy("_load_id").agg(F.sum("_n").cast("bigint").alias("rows"),
                                              F.count(F.lit(1)).alias("distinct_rows"))
    return (per_load.withColumn("surplus_rows", F.col("rows") - F.col("distinct_rows"))
                    .filter(F.col("surplus_rows") > 0))
