"""Cases in which rows were once lost or a job failed."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.operators.audit import summarize_loads
from tidemark.operators.history import append_bronze
from tidemark.operators.profile import profile_nulls
from tidemark.plans.audits import daily_quality_dashboard
from tidemark.sources.csv import load_csv
from tidemark.specs import ALL_TABLES, TableSpec

NOTES = StructType([StructField("id", StringType()), StructField("note", StringType())])


@pytest.mark.parametrize("ends", [["\n"], ["\r\n"], ["\n", "\r\n"]])
def test_csv_record_ends_are_found_per_file(spark, tmp_path, ends):
    for i, end in enumerate(ends):
        rows = ["id,note", f'{i}a,"first\r\nsecond, ""quoted"""', f"{i}b,plain"]
        (tmp_path / f"part{i}.csv").write_bytes((end.join(rows) + end).encode())
    typed, bad, violations = load_csv(spark, str(tmp_path), TableSpec(name="notes", schema=NOTES, key=("id",)))
    assert {r.id: r.note for r in typed.collect()} == {
        k: v for i in range(len(ends)) for k, v in ((f"{i}a", 'first\r\nsecond, "quoted"'), (f"{i}b", "plain"))}
    assert bad.count() == 0 and violations.count() == 0


def test_load_tie_counts_the_later_load(spark):
    at, bought = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 1)
    rows = [("o", "created", bought, at, "L1", at, "1"), ("o", "approved", bought, at, "L2", dt.datetime(2024, 3, 3), "2"),
            ("o", "processing", bought, dt.datetime(2024, 3, 4), "L3", dt.datetime(2024, 3, 4), "3"),
            # A late version, older than the newest one: it is compared with what came before it.
            ("o", "created", bought, dt.datetime(2024, 3, 3), "L4", dt.datetime(2024, 3, 5), "4")]
    history = spark.createDataFrame(rows, "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                                          "updated_at timestamp_ntz, _load_id string, _load_time timestamp_ntz, _row_id string")
    assert {r._load_id: r.backward for r in summarize_loads(history).collect()} == {"L1": 0, "L2": 0, "L3": 0, "L4": 1}


def test_null_rates_of_an_empty_table(spark):
    found = profile_nulls(spark.createDataFrame([], NOTES), "notes").collect()
    assert {(r.rows, r.nulls, r.null_rate) for r in found} == {(0, 0, None)}


def test_quality_dashboard_without_orders(spark, tmp_path):
    for name in ("shop_orders", "order_reviews", "order_history"):
        spark.createDataFrame([], ALL_TABLES[name].schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    at = dt.datetime(2024, 3, 1)
    item = spark.createDataFrame([("o", 1, "p", "s", at, Decimal("6000.00"), Decimal("9.00"), at)],
                                 ALL_TABLES["order_items"].schema)
    item.write.parquet(str(tmp_path / "order_items.parquet"))
    assert [(r.day, r.orders, r.items, r.outlier_items)
            for r in daily_quality_dashboard(spark, str(tmp_path)).collect()] == [(at.date(), 0, 1, 1)]
