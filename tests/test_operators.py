"""Edge cases of the operators on small rows built by the tests, odd rows included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.status import direction_of
from tidemark.operators import audit, constraints, history, orders, profile, sequence, silver
from tidemark.sources.csv import load_csv
from tidemark.specs import CUSTOMERS, ORDER_ITEMS, ORDER_REVIEWS, SHOP_ORDERS, TableSpec

T = dt.datetime


def test_csv_keeps_text_byte_for_byte(spark, tmp_path):
    # Made-up review text for the test: a BOM, commas, doubled quotes, CR LF inside a field,
    # an unquoted empty field (NULL), a quoted empty field ('') and a row with too few fields.
    path = tmp_path / "reviews.csv"
    lines = [
        "\ufeffreview_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp,updated_at",
        '"r1","o1",5,,"ótimo, ""chegou""\r\nrápido 👍",2018-01-01 00:00:00.000000,,'
        '2024-03-01 02:14:07.000000',
        '"r2","o1",,"",,,,2024-03-01 02:14:07.000000',
        '"r3"',
    ]
    path.write_bytes(("\r\n".join(lines) + "\r\n").encode("utf-8"))
    typed, bad, violations = load_csv(spark, str(path), ORDER_REVIEWS)
    rows = {r["review_id"]: r for r in typed.collect()}
    assert rows["r1"]["review_comment_message"] == 'ótimo, "chegou"\r\nrápido 👍'
    assert rows["r1"]["review_comment_title"] is None
    assert rows["r2"]["review_comment_title"] == ""
    assert rows["r2"]["review_score"] is None
    assert rows["r1"]["review_creation_date"] == T(2018, 1, 1)
    assert bad.count() == 1
    assert violations.count() == 0


def test_conform_types_reports_each_problem(spark):
    spec = TableSpec(name="t", schema=CUSTOMERS.schema, key=("customer_id",),
                     lengths={"customer_state": 2})
    text = spark.createDataFrame(
        [("c1", "u1", "01037", "x", "SP", "2024-01-01 00:00:00"),
         ("c2", "u2", "12,5", "x", "SPX", None),
         ("c3", None, None, None, None, "not a time")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, updated_at string")
    typed, violations = constraints.conform_types(text, spec)
    assert typed.filter("customer_id = 'c1'").first()["customer_zip_code_prefix"] == 1037
    found = {(r["row_key"], r["column_name"], r["problem"]) for r in violations.collect()}
    assert found == {("c2", "customer_zip_code_prefix", "unparsable"),
                     ("c2", "customer_state", "too_long"),
                     ("c3", "updated_at", "unparsable")}


def test_money_rounds_half_up_and_overflows(spark):
    text = spark.createDataFrame([("o1", "1", "1.005"), ("o2", "1", "100000000"), ("o3", "1", "12,50")],
                                 "order_id string, order_item_id string, price string")
    spec = TableSpec(name="order_items",
                     schema=_sub_schema(ORDER_ITEMS, ["order_id", "order_item_id", "price"]),
                     key=("order_id", "order_item_id"))
    typed, violations = constraints.conform_types(text, spec)
    assert typed.filter("order_id = 'o1'").first()["price"] == Decimal("1.01")
    problems = {r["row_key"]: r["problem"] for r in violations.collect()}
    assert problems == {"o2|1": "overflow", "o3|1": "unparsable"}


def _sub_schema(spec, columns):
    return StructType([spec.schema[c] for c in columns])


def test_null_score_passes_and_out_of_range_fails(spark):
    df = spark.createDataFrame([("r", f"o{i}", s) for i, s in enumerate([None, 1, 5, 0, 6])],
                               "review_id string, order_id string, review_score smallint")
    rules = {"review_score_range": F.col("review_score").between(1, 5)}
    bad = constraints.check_predicate(df, rules, "order_reviews", ["review_id", "order_id"],
                                      {"review_score_range": F.col("review_score")})
    assert sorted(r["value"] for r in bad.collect()) == ["0", "6"]


def test_primary_key_repeats_and_null_parts(spark):
    df = spark.createDataFrame([("r1", "o1"), ("r1", "o2"), ("r2", "o3"), ("r2", "o3"), (None, "o4")],
                               "review_id string, order_id string")
    found = {(r["row_key"], r["copies"]) for r in
             constraints.check_primary_key(df, ["review_id", "order_id"], "order_reviews").collect()}
    assert found == {("r2|o3", 2), ("|o4", 1)}


def test_foreign_key_null_passes_unknown_is_orphan(spark):
    items = spark.createDataFrame([("o1", None), ("o1", "p1"), ("o2", "p9"), ("o3", "p9")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame([("p1",)], "product_id string")
    fk = ORDER_ITEMS.foreign_keys[1]
    found = [tuple(r) for r in constraints.check_foreign_key(items, products, fk).collect()]
    assert found == [("p9", 2)]


def test_translation_labels_every_product(spark):
    products = spark.createDataFrame([("a", "pc_gamer"), ("b", "casa"), ("c", None)],
                                     "product_id string, product_category_name string")
    lookup = spark.createDataFrame([("casa", "home ")], "product_category_name string, "
                                                        "product_category_name_english string")
    out = {r["product_id"]: (r["category_english"], r["translation"])
           for r in silver.translate_categories(products, lookup).collect()}
    assert out == {"a": ("pc_gamer", "untranslated"), "b": ("home ", "translated"),
                   "c": (None, "uncategorized")}


def test_two_syncs_keep_both_versions_one_current(spark, tmp_path):
    schema = "order_id string, order_status string, updated_at timestamp_ntz"
    target = str(tmp_path / "bronze")
    v1 = spark.createDataFrame([("o1", "shipped", T(2024, 1, 1))], schema)
    history.append_bronze(v1, target, "L1", T(2024, 1, 1, 1))
    v2 = spark.createDataFrame([("o1", "delivered", T(2024, 1, 2))], schema)
    loaded = spark.read.parquet(target)
    extract = history.extract_incremental(v2, loaded.select("order_id", "order_status", "updated_at"))
    history.append_bronze(extract, target, "L2", T(2024, 1, 2, 1))
    history.append_bronze(extract, target, "L2", T(2024, 1, 2, 1))
    bronze = spark.read.parquet(target)
    assert bronze.count() == 2
    state = history.latest_state(bronze, ["order_id"], ["updated_at", "_load_time", "_load_id"],
                                 ["order_id", "order_status", "updated_at"]).collect()
    assert [(r["order_id"], r["order_status"]) for r in state] == [("o1", "delivered")]


def test_extract_boundary_takes_only_unseen_tied_rows(spark):
    schema = "k int, v string, updated_at timestamp_ntz"
    w = T(2024, 1, 15, 12)
    source = spark.createDataFrame([(1, "a", T(2024, 1, 1)), (2, "b", w), (3, None, w), (4, "d", w),
                                    (5, "e", T(2024, 1, 16))], schema)
    loaded = spark.createDataFrame([(1, "a", T(2024, 1, 1)), (2, "b", w), (3, None, w)], schema)
    got = sorted(r["k"] for r in history.extract_incremental(source, loaded).collect())
    assert got == [4, 5]
    assert sorted(r["k"] for r in history.extract_incremental(source, None).collect()) == [1, 2, 3, 4, 5]
    again = history.extract_incremental(source, source)
    assert again.count() == 0


def test_backdated_flags_late_first_version(spark):
    versions = spark.createDataFrame(
        [("o1", T(2024, 3, 5), T(2017, 6, 1)), ("o2", T(2024, 3, 5), T(2024, 3, 3)),
         ("o3", T(2024, 3, 5), T(2024, 3, 3, 0, 0)), ("o4", T(2024, 3, 1), T(2017, 1, 1))],
        "order_id string, updated_at timestamp_ntz, order_purchase_timestamp timestamp_ntz")
    exact = spark.createDataFrame([("o5", T(2024, 3, 5), T(2024, 3, 3))], versions.schema)
    initial = spark.createDataFrame([("o4",)], "order_id string")
    flagged = audit.flag_backdated(versions.unionByName(exact), initial)
    assert {r["order_id"]: r["lag_hours"] for r in flagged.collect()} == {"o1": 59256}


def test_backward_change_with_delivery_date_is_reported(spark):
    hist = spark.createDataFrame(
        [("o1", "shipped", None, T(2024, 3, 1), T(2024, 3, 1, 3)),
         ("o1", "created", T(2024, 3, 4), T(2024, 3, 5), T(2024, 3, 6, 3)),
         ("o1", "created", T(2024, 3, 4), T(2024, 3, 5), T(2024, 3, 7, 3))],
        "order_id string, order_status string, order_delivered_customer_date timestamp_ntz, "
        "updated_at timestamp_ntz, _load_time timestamp_ntz")
    cols = ["order_id", "order_status", "order_delivered_customer_date", "updated_at"]
    out = audit.audit_transitions(hist, columns=cols).collect()
    assert [(r["from_status"], r["to_status"], r["direction"]) for r in out] == [
        ("shipped", "created", "backward")]
    assert direction_of("shipped", "delivered") == "forward"
    assert direction_of("canceled", "delivered") == "backward"
    assert direction_of("shipped", "lost") == "unknown"


def test_split_payments_plain_and_exact(spark):
    df = spark.createDataFrame([("o1", Decimal("10.05"), 2), ("o2", Decimal("10.00"), 3)],
                               "order_id string, total decimal(20,2), parts int")
    out = {(r["order_id"], r["part"]): (r["amount"], r["amount_exact"])
           for r in orders.split_payments(df, "total", "parts").collect()}
    assert out[("o1", 1)] == (Decimal("5.03"), Decimal("5.03"))
    assert out[("o1", 2)] == (Decimal("5.03"), Decimal("5.02"))
    assert sum(v[1] for k, v in out.items() if k[0] == "o2") == Decimal("10.00")


def test_freight_floor_applies(spark):
    items = spark.createDataFrame([("o1", 1, Decimal("10.00"), Decimal("5.00")),
                                   ("o2", 1, Decimal("100.00"), Decimal("11.99")),
                                   ("o3", 1, Decimal("100.00"), Decimal("28.01"))],
                                  "order_id string, order_item_id int, price decimal(10,2), "
                                  "freight_value decimal(10,2)")
    assert sorted(r["order_id"] for r in audit.check_freight(items).collect()) == ["o2", "o3"]


def test_sample_takes_all_when_fewer_and_is_repeatable(spark):
    df = spark.createDataFrame([(f"o{i}", "shipped" if i < 3 else "delivered") for i in range(10)],
                               "order_id string, order_status string")
    shipped = F.col("order_status") == "shipped"
    assert orders.sample_rows(df, ["order_id"], 5, shipped).count() == 3
    a = [r[0] for r in orders.sample_rows(df.repartition(3), ["order_id"], 2, None, 7).collect()]
    b = [r[0] for r in orders.sample_rows(df.coalesce(1), ["order_id"], 2, None, 7).collect()]
    assert a == b and len(a) == 2


def test_sao_paulo_to_utc(spark):
    df = spark.createDataFrame([(T(2017, 10, 15, 0, 30),), (T(2018, 2, 17, 23, 30),)], "t timestamp_ntz")
    got = [r["t"] for r in silver.normalize_utc(df, ["t"]).collect()]
    assert got == [T(2017, 10, 15, 3, 30), T(2018, 2, 18, 1, 30)]


def test_dense_ids_keep_duplicates_and_have_no_gaps(spark):
    rows = [(i % 7, "x" if i % 3 else None) for i in range(500)] + [(1, "x")] * 20
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    numbered = sequence.add_surrogate_key(df, "id", ["a", "b"]).collect()
    ids = sorted(r["id"] for r in numbered)
    assert ids == list(range(1, len(rows) + 1))
    by_id = sorted(numbered, key=lambda r: r["id"])
    keys = [(r["a"], r["b"] or "") for r in by_id]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] != "", k[1]))


def test_number_children_restarts_per_parent(spark):
    df = spark.createDataFrame([("o1", 2), ("o1", 1), ("o1", 1), ("o2", 5), (None, 1)],
                               "order_id string, item int")
    out = sorted((r["order_id"] or "", r["item"], r["seq"])
                 for r in sequence.number_children(df, ["order_id"], ["item"], "seq").collect())
    assert out == [("", 1, 1), ("o1", 1, 1), ("o1", 1, 2), ("o1", 2, 3), ("o2", 5, 1)]


def test_approximate_distinct_is_close(spark):
    df = spark.range(0, 50000).select((F.col("id") % 20011).cast("string").alias("k"),
                                      F.lit(None).cast("string").alias("n"))
    row = profile.approx_profile_key(df, ["k", "n"], "t").first()
    assert abs(row["distinct_values"] - 20011) / 20011 < 0.02


def test_not_null_lists_every_cell(spark):
    df = spark.createDataFrame([("o1", None, None), ("o2", "c", T(2024, 1, 1))],
                               "order_id string, customer_id string, updated_at timestamp_ntz")
    spec = TableSpec(name="shop_orders", schema=df.schema, key=("order_id",),
                     required=("customer_id", "updated_at"))
    got = sorted(tuple(r) for r in constraints.check_not_null(df, spec).collect())
    assert got == [("shop_orders", "o1", "customer_id"), ("shop_orders", "o1", "updated_at")]
    assert SHOP_ORDERS.required[0] == "order_id"


def test_previous_row_equals_window_lag_with_a_hot_key(spark):
    from pyspark.sql import Window

    # One key holds most rows; ties in the order column are broken by v.
    rows = [("hot", i % 50, f"v{i}") for i in range(600)] + [(f"k{i}", i, "x") for i in range(40)]
    rows += [(None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(7)
    got = {(r["k"], r["t"], r["v"]): r["prev_v"] for r in
           sequence.previous_row(df, ["k"], ["t", "v"], ["v"]).collect()}
    lag = F.lag("v").over(Window.partitionBy("k").orderBy("t", "v"))
    want = {(r["k"], r["t"], r["v"]): r["p"] for r in df.select("*", lag.alias("p")).collect()}
    assert got == want


def test_sized_conf_scales_partitions():
    from tidemark.session import sized_conf

    small = sized_conf(10 * 1024 ** 2, 8)
    large = sized_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.files.maxPartitionBytes"] == "128m"


def test_change_table_keeps_the_newest_row_through_replays_and_compaction(spark, tmp_path):
    from tidemark.streaming.state import state_table

    schema = "k string, v int"
    table = state_table(spark, str(tmp_path / "state"), ["k"], spark.createDataFrame([], schema).schema)
    assert table.read().count() == 0
    table.compact()
    table.append(spark.createDataFrame([(f"k{i}", i) for i in range(100)], schema), 0)
    change = spark.createDataFrame([("k1", -1), ("new", 7)], schema)
    table.append(change, 1)
    table.append(change, 1)  # a replayed micro-batch replaces its own rows
    expected = {**{f"k{i}": i for i in range(100)}, "k1": -1, "new": 7}
    assert sorted(table.read().collect()) == sorted(expected.items())
    table.compact()
    assert sorted(table.read().collect()) == sorted(expected.items())
    table.append(spark.createDataFrame([("k1", 5)], schema), 2)
    table.compact()
    assert sorted(table.read().collect()) == sorted({**expected, "k1": 5}.items())


def test_durations_ignore_the_session_time_zone(spark):
    from tidemark.functions.timefn import micros_between, whole_hours_between

    df = spark.createDataFrame([(T(2017, 10, 15, 0, 0), T(2017, 10, 15, 16, 55, 8)),
                                (T(2017, 1, 1), T(2024, 3, 1, 0, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = [(r["us"], r["h"]) for r in df.select(
            micros_between(F.col("a"), F.col("b")).alias("us"),
            whole_hours_between(F.col("a"), F.col("b")).alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(60908 * 1_000_000, 16), (((2616 * 24) * 3600 + 1800) * 1_000_000, 2616 * 24)]


def test_lifecycle_reports_created_order_with_delivery_date(spark):
    orders = spark.createDataFrame(
        [("o1", "created", T(2018, 1, 1), T(2018, 1, 1, 0, 30), None, T(2018, 1, 9), T(2018, 1, 20)),
         ("o2", "delivered", T(2018, 1, 1), T(2018, 1, 1, 0, 30), T(2018, 1, 3), T(2018, 1, 6),
          T(2018, 1, 20))],
        "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    items = spark.createDataFrame([("o2", T(2018, 1, 5)), ("o9", T(2000, 1, 1))],
                                  "order_id string, shipping_limit_date timestamp_ntz")
    reviews = spark.createDataFrame([("o2", T(2018, 1, 8), T(2018, 1, 20))],
                                    "order_id string, review_creation_date timestamp_ntz, "
                                    "review_answer_timestamp timestamp_ntz")
    found = {tuple(r) for r in audit.check_lifecycle(orders, items, reviews).collect()}
    assert found == {("o1", "delivery_status"), ("o2", "review_lag")}


def test_status_longer_than_twenty_characters_is_too_long(spark):
    spec = TableSpec(name="shop_orders", schema=_sub_schema(SHOP_ORDERS, ["order_id", "order_status"]),
                     key=("order_id",), lengths={"order_status": 20})
    text = spark.createDataFrame([("o1", "x" * 20), ("o2", "y" * 21), ("o3", "é" * 20)],
                                 "order_id string, order_status string")
    _, violations = constraints.conform_types(text, spec)
    assert [(r["row_key"], r["problem"]) for r in violations.collect()] == [("o2", "too_long")]


def test_each_cursor_value_belongs_to_the_first_load_at_or_after_it(spark):
    import random

    from tidemark.plans.summaries import loads_of_cursors

    draw = random.Random(5)
    at = lambda n: dt.datetime(2024, 3, 1) + dt.timedelta(minutes=n)
    times = sorted(draw.choices(range(900), k=12)) + [900, 900]
    loads = spark.createDataFrame([(f"l{i}", i, at(t)) for i, t in enumerate(times)],
                                  "_load_id string, _load_rank int, _load_time timestamp_ntz")
    values = [draw.randint(0, 1000) for _ in range(400)]
    rows = [spark.createDataFrame([(at(v),) for v in part] + [(None,)], "updated_at timestamp_ntz")
            for part in (values[:200], values[200:])]
    found = loads_of_cursors(rows, loads)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.updated_at: r._load_rank for r in found.collect() if r.updated_at} == {
        at(v): next(i for i, t in enumerate(times) if t >= v) for v in values if v <= 900}


def test_median_price_of_odd_groups(spark):
    import statistics

    from tidemark.operators.profile import profile_prices

    groups = {"even": [1, 2, 2, 9], "odd": [5, 5, 7], None: [3, None, 4, 0], "one": [8], "none": [None]}
    df = spark.createDataFrame([(g, p) for g, prices in groups.items() for p in prices], "g string, price int")
    medians = lambda rows: {r["g"]: r["median_price"] for r in rows}
    expected = {g: statistics.median(known) if (known := [p for p in prices if p is not None]) else None
                for g, prices in groups.items()}
    assert medians(profile_prices(df, by=["g"]).collect()) == expected
    assert profile_prices(df).first()["median_price"] == 4
