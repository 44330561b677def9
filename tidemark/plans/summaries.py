"""What each load brought to every table: new and changed keys, and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.audit import summarize_loads
from tidemark.operators.mutations import stamp_updated_at
from tidemark.operators.profile import ranked_loads, union_all
from tidemark.operators.sequence import fill_forward
from tidemark.plans.audits import LOAD_SUMMARY_SQL, OUTLIER_PRICE
from tidemark.plans.marts import GEOLOCATION_LOAD_TIME
from tidemark.sources.tables import read_table
from tidemark.specs import SOURCE_TABLES

PENDING = "pending"
COUNTS = ("rows", "new_keys", "changed_keys", "backdated", "backward", "outlier_prices", "missing_scores")


def loads_of_cursors(tables, loads: DataFrame, cursor: str = "updated_at") -> DataFrame:
    """For every cursor value in ``tables``, the load that took it: the first one at or after it.

    Values and loads are sorted together once, latest first, and each load is
    carried on to the values before it.  Values after the last load are absent.
    """
    values = union_all([rows.select(cursor) for rows in tables]).distinct()
    load = F.struct("_load_rank", "_load_id").alias("_load")
    points = loads.select(F.col("_load_time").alias(cursor), load).unionByName(values, allowMissingColumns=True)
    order = [F.desc(cursor), F.desc_nulls_last("_load._load_rank")]
    marked = points.withColumn("_is_value", F.col("_load").isNull())
    return (fill_forward(marked, order, "_load").filter(F.col("_is_value") & F.col("_load").isNotNull())
            .select(cursor, "_load.*"))


def summarize_table(rows: DataFrame, keys, taken_by: DataFrame, anomalies: dict, cursor: str = "updated_at") -> DataFrame:
    """Per load: rows, keys seen for the first time, keys seen before, and counted ``anomalies``.

    ``taken_by`` gives the load of each cursor value; rows without one are
    pending.  Without ``keys`` every row is one of its own.
    """
    taken = (rows.join(taken_by, cursor, "left").withColumn("_load_id", F.coalesce("_load_id", F.lit(PENDING)))
             .withColumn("_load_rank", F.coalesce("_load_rank", F.lit(2**31 - 1))))
    counted = {name: F.count_if(condition).alias(name) for name, condition in anomalies.items()}
    if not keys:
        return (taken.groupBy("_load_id").agg(F.count(F.lit(1)).alias("rows"), *counted.values())
                .withColumn("new_keys", F.col("rows")).withColumn("changed_keys", F.lit(0)))
    per_key = taken.groupBy(*keys, "_load_id", "_load_rank").agg(F.count(F.lit(1)).alias("rows"), *counted.values())
    totals = per_key.groupBy("_load_id").agg(F.count(F.lit(1)).alias("_keys"),
                                             *[F.sum(c).alias(c) for c in ("rows", *anomalies)])
    first = per_key.groupBy(*keys).agg(F.min_by("_load_id", "_load_rank").alias("_load_id"))
    new = first.groupBy("_load_id").agg(F.count(F.lit(1)).alias("new_keys"))
    return (totals.join(new, "_load_id", "left").withColumn("new_keys", F.coalesce("new_keys", F.lit(0)))
            .withColumn("changed_keys", F.col("_keys") - F.col("new_keys")))


def change_summary_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per load and table with rows; orders are those of the replicated history."""
    history = read_table(spark, data_dir, "order_history")
    loads = ranked_loads(history)
    anomalies = {"order_items": {"outlier_prices": F.col("price") >= F.lit(OUTLIER_PRICE).cast("decimal(10,2)")},
                 "order_reviews": {"missing_scores": F.col("review_score").isNull()}}
    parts = {"shop_orders": summarize_loads(history).withColumnsRenamed(
        {"new_orders": "new_keys", "changed_orders": "changed_keys"})}
    tables = {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES if name != "shop_orders"}
    tables["geolocation"] = stamp_updated_at(tables["geolocation"], GEOLOCATION_LOAD_TIME)
    taken_by = loads_of_cursors(tables.values(), loads)
    for name, rows in tables.items():
        parts[name] = summarize_table(rows, SOURCE_TABLES[name].key, taken_by, anomalies.get(name, {}))
    return union_all([part.select("_load_id", F.lit(name).alias("table_name"),
                                  *[(F.col(c) if c in part.columns else F.lit(0)).cast("bigint").alias(c)
                                    for c in COUNTS]) for name, part in parts.items()])


def _summary_sql() -> str:
    """SQL stating the same summary."""
    parts = [f"SELECT _load_id, 'shop_orders' AS table_name, rows, new_orders AS new_keys, changed_orders AS "
             f"changed_keys, backdated, backward, 0 AS outlier_prices, 0 AS missing_scores FROM ({LOAD_SUMMARY_SQL})"]
    for name, spec in SOURCE_TABLES.items():
        if name == "shop_orders":
            continue
        key = f"row({', '.join(spec.key)})" if spec.key else "row(row_number() OVER ())"
        at = "updated_at" if spec.cursor else f"TIMESTAMP '{GEOLOCATION_LOAD_TIME}'"
        price = f"price >= {OUTLIER_PRICE}" if name == "order_items" else "false"
        score = "review_score IS NULL" if name == "order_reviews" else "false"
        parts.append(f"""
SELECT _load_id, '{name}', count(*), count(DISTINCT k) FILTER (WHERE rk = first), count(DISTINCT k) FILTER (WHERE rk > first),
       0, 0, count(*) FILTER (WHERE outlier), count(*) FILTER (WHERE missing)
FROM (SELECT *, min(rk) OVER (PARTITION BY k) AS first FROM (
        SELECT t.*, coalesce(l._load_id, '{PENDING}') AS _load_id, coalesce(l.rk, 1000000) AS rk
        FROM (SELECT {key} AS k, {at} AS at, {price} AS outlier, {score} AS missing FROM {name}) t
        ASOF LEFT JOIN loads l ON t.at <= l.t))
GROUP BY _load_id""")
    return ("WITH loads AS (SELECT _load_id, t, row_number() OVER (ORDER BY t, _load_id) AS rk FROM "
            "(SELECT _load_id, min(_load_time) AS t FROM order_history GROUP BY 1))\n" + "\nUNION ALL\n".join(parts))


CHANGE_SUMMARY_SQL = _summary_sql()
