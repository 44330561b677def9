"""Sources and publishing: JDBC reads, predicate splits, versioned commits."""

import datetime as dt
import uuid

import pytest

from tidemark.sources.catalog import Catalog

T = dt.datetime


def test_catalog_publishes_all_or_nothing(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "cat"))
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")

    def stop(version):
        raise RuntimeError("stopped before publishing")

    with pytest.raises(RuntimeError):
        catalog.publish({"a": a, "b": b}, before_commit=stop)
    assert catalog.current() is None
    first = catalog.publish({"a": a, "b": b})
    with pytest.raises(RuntimeError):
        catalog.publish({"a": b, "b": a}, before_commit=stop)
    assert catalog.current()["version"] == first
    assert catalog.read("a").count() == 1 and catalog.read("b").count() == 2
