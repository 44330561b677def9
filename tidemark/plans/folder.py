"""Load a folder of CSV exports into published tables: all of them, or none."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.mutations import stamp_updated_at
from tidemark.operators.profile import union_all
from tidemark.operators.sequence import add_surrogate_key
from tidemark.plans.seed import full_refresh, verify_counts
from tidemark.sources.catalog import Catalog
from tidemark.sources.csv import load_csv
from tidemark.specs import SOURCE_TABLES, TableSpec


def read_export(spark: SparkSession, path: str, spec: TableSpec, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """One table's export, without its cursor column, as (rows, violations found on reading).

    Columns are bound by position.  All rows get the cursor value ``at``, and
    those of a table without a key a number.  Violations are counted per rule:
    field_count, and type:<column> for values that do not fit the declared type.
    """
    columns = [c for c in spec.columns if c != spec.cursor]
    rows, malformed, misfits = load_csv(spark, path, spec, columns)
    if not spec.key:
        rows = add_surrogate_key(rows, f"{spec.name}_id", columns)
    types = misfits.filter("problem <> 'too_long'").groupBy(F.concat(F.lit("type:"), "column_name").alias("rule"))
    found = (malformed.select(F.lit("field_count").alias("rule")).groupBy("rule").count()
             .unionByName(types.count()))
    return stamp_updated_at(rows, at), found.select(F.lit(spec.name).alias("table_name"), "rule",
                                                    F.col("count").alias("violating_rows"))


def load_folder(spark: SparkSession, folder: str, target: str, at: dt.datetime,
                specs: dict[str, TableSpec] = SOURCE_TABLES) -> tuple[DataFrame, DataFrame]:
    """Load ``<folder>/<table>.csv`` (a file or a folder of files) for every table of ``specs``.

    All rules are checked on all tables before anything is decided.  With no
    violation the tables are published under ``target`` at one instant;
    otherwise readers keep seeing the version before.  Returns the violations
    (table_name, rule, violating_rows) and, counted after publishing, the rows
    that readers see against those read from the files (table_name,
    actual_rows, expected_rows, verdict).
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        read = dict(zip(specs, pool.map(lambda s: read_export(spark, f"{folder}/{s.name}.csv", s, at), specs.values()),
                        strict=True))
        counts = dict(zip(specs, pool.map(lambda pair: pair[0].count(), read.values()), strict=True))
    frames = {name: rows for name, (rows, _) in read.items()}
    violations, _ = full_refresh(spark, frames, specs, target, found_before=union_all([v for _, v in read.values()]))
    catalog = Catalog(spark, target)
    published = {name: catalog.read(name) for name in specs} if catalog.current() else {}
    return violations, verify_counts(spark, published, counts)
