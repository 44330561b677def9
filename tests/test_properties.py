"""Property tests against brute-force Python versions, on small generated rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.history import latest_state
from tidemark.operators.orders import split_payments

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

versions = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                              st.integers(0, 5), st.integers(0, 3),
                              st.sampled_from(["x", "y", None])), min_size=1, max_size=30)


@SETTINGS
@given(rows=versions)
def test_latest_state_is_the_greatest_version_per_key(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(k, base + dt.timedelta(hours=h), f"L{l}", v) for k, h, l, v in rows]
    df = spark.createDataFrame(data, "k string, updated_at timestamp_ntz, load string, v string")
    got = {r["k"]: (r["updated_at"], r["load"], r["v"]) for r in
           latest_state(df, ["k"], ["updated_at", "load"], ["k", "updated_at", "load", "v"]).collect()}
    want = {}
    for k, t, load, v in data:
        cand = (t, load, v)
        # NULL sorts below any value, as in Spark's ordering of structs.
        rank = (t, load, v is not None, v or "")
        if k not in want or rank > want[k][0]:
            want[k] = (rank, cand)
    assert got == {k: c for k, (_, c) in want.items()}


@SETTINGS
@given(cents=st.integers(-10**9, 10**9), parts=st.integers(1, 7))
def test_exact_split_sums_to_the_total(spark, cents, parts):
    total = Decimal(cents) / 100
    df = spark.createDataFrame([("o", total, parts)], "order_id string, total decimal(20,2), parts int")
    rows = sorted(split_payments(df, "total", "parts").collect(), key=lambda r: r["part"])
    assert [r["part"] for r in rows] == list(range(1, parts + 1))
    assert sum(r["amount_exact"] for r in rows) == total
    plain = rows[0]["amount"]
    assert plain == (total / parts).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert all(r["amount"] == plain for r in rows)
    assert abs(plain * parts - total) <= Decimal("0.01") * parts
    assert all(abs(r["amount_exact"] - plain) <= Decimal("0.01") * parts for r in rows)
