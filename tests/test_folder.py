"""A folder of CSV exports is published as a whole or not at all."""

import datetime as dt

from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType
from tidemark.plans.folder import load_folder
from tidemark.sources.catalog import Catalog
from tidemark.specs import ForeignKey, TableSpec

AT = dt.datetime(2024, 4, 1)


def table(name, *columns, **rules):
    fields = [StructField(c, IntegerType() if c == "n" else StringType()) for c in columns]
    return TableSpec(name=name, schema=StructType([*fields, StructField("updated_at", TimestampNTZType())]), **rules)


SPECS = {s.name: s for s in (
    table("shops", "shop", "city", key=("shop",), required=("city",)),
    table("sales", "sale", "shop", "n", key=("sale",), foreign_keys=(ForeignKey(("shop",), "shops", ("shop",)),)),
    table("points", "place", "n"))}


def write(folder, **files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_a_broken_rule_keeps_the_version_before(spark, tmp_path):
    target = str(tmp_path / "tables")
    good = write(tmp_path / "good", shops=["s,c", 'a,"two\nlines"', "b,x"], sales=["s,s,n", "1,a,5", "2,,6"],
                 points=["p,n", "y,1", "x,2", "x,2"])
    violations, counts = load_folder(spark, good, target, AT, SPECS)
    assert violations.isEmpty() and {r.table_name: (r.actual_rows, r.verdict) for r in counts.collect()} == {
        "shops": (2, "ok"), "sales": (2, "ok"), "points": (3, "ok")}
    catalog = Catalog(spark, target)
    assert sorted(map(tuple, catalog.read("points").collect())) == [(1, "x", 2, AT), (2, "x", 2, AT), (3, "y", 1, AT)]
    broken = write(tmp_path / "broken", shops=["s,c", "a,", "a,x"], sales=["s,s,n", "1,a,five", "2,z,6", "3,a"],
                   points=["p,n", "new,1"])
    violations, counts = load_folder(spark, broken, target, AT, SPECS)
    assert {(r.table_name, r.rule): r.violating_rows for r in violations.collect()} == {
        ("shops", "not_null:city"): 1, ("shops", "primary_key"): 2, ("sales", "foreign_key:shop"): 1,
        ("sales", "type:n"): 1, ("sales", "field_count"): 1}
    assert catalog.read("points").count() == 3 and catalog.read("shops").filter("shop = 'b'").count() == 1
