"""Incremental sync: watermarks, boundary rows, reruns and failures."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tidemark.plans.change_log import apply_pending_batches, change_state
from tidemark.specs import ORDER_COLUMNS, SHOP_ORDERS

T = dt.datetime
SCHEMA = "k string, v string, updated_at timestamp_ntz"


def report(df):
    return {r["table_name"]: (r["rows_loaded"], r["watermark"]) for r in df.collect()}


def test_change_log_resumes_and_ignores_older_changes(spark, tmp_path):
    columns = "change_seq bigint, change_type string, committed_at timestamp_ntz, order_id string, order_status string"
    rows = [(1, "insert", T(2024, 3, 1), "a", "created"), (2, "insert", T(2024, 3, 1), "b", "created"),
            (4, "delete", T(2024, 3, 2), "a", None), (3, "update", T(2024, 3, 3), "a", "shipped"),
            (5, "update", T(2024, 3, 3), "b", None)]
    log = spark.createDataFrame(rows, columns)
    for c in ORDER_COLUMNS:
        if c not in log.columns:
            log = log.withColumn(c, F.lit(None).cast(SHOP_ORDERS.type_of(c)))
    for part in (log.filter("change_seq <= 2"), log, log):
        apply_pending_batches(part, str(tmp_path))
    state = {r["order_id"]: (r["change_type"], r["order_status"]) for r in change_state(spark, str(tmp_path)).read().collect()}
    assert state == {"a": ("delete", None), "b": ("update", None)}
