"""Full refresh of the source tables: validate, publish all together, verify counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.constraints import violation_counts
from tidemark.operators.profile import union_all
from tidemark.session import scratch_dir
from tidemark.sources.catalog import Catalog
from tidemark.sources.tables import read_table
from tidemark.specs import SOURCE_TABLES, TableSpec


class CountMismatch(RuntimeError):
    """Raised after a count report when a table is missing or has another row count."""


def full_refresh(spark: SparkSession, frames: dict[str, DataFrame], specs: dict[str, TableSpec],
                 target: str, before_commit: Callable[[str], None] | None = None,
                 validate: bool = True, found_before: DataFrame | None = None) -> tuple[DataFrame, str | None]:
    """Validate a set of related tables and publish them together when nothing is violated.

    Every table is checked (types are those of the declared schemas, then
    required values, lengths, row checks, primary keys and parent
    references) before anything is decided.  With no violation all tables are
    written to a new version and committed with one marker; otherwise nothing
    is published and the previous version stays current.  ``validate=False``
    publishes without checking (a plain all-or-nothing refresh).  Violations
    ``found_before``, on reading, count like those found here.  Returns the
    violations (table_name, rule, violating_rows) and the published version.
    """
    if validate:
        found = violation_counts(frames, specs)
        if found_before is not None:
            found = found.unionByName(found_before)
        # One row per broken rule: kept as plain rows, so that no frame stays cached.
        found = spark.createDataFrame(found.collect(), "table_name string, rule string, violating_rows bigint")
        if not found.isEmpty():
            return found, None
    else:
        found = spark.createDataFrame([], "table_name string, rule string, violating_rows bigint")
    version = Catalog(spark, target).publish(frames, before_commit=before_commit)
    return found, version


def seed_validate_and_publish(spark: SparkSession, data_dir: str, target: str | None = None
                              ) -> DataFrame:
    """Validate the nine source tables; publish them together only when clean."""
    frames = {name: read_table(spark, data_dir, name, spec) for name, spec in SOURCE_TABLES.items()}
    violations, _ = full_refresh(spark, frames, SOURCE_TABLES, target or scratch_dir(spark, "seed"))
    return violations


def verify_counts(spark: SparkSession, frames: dict[str, DataFrame], expected: dict[str, int]
                  ) -> DataFrame:
    """Actual against expected row counts for every table named in ``expected``.

    Verdict 'ok', 'mismatch' or 'missing' (the table is not among ``frames``).
    All tables are counted (one small aggregate each) before any verdict.
    """
    counted = [frames[n].agg(F.count(F.lit(1)).alias("actual_rows"))
                        .select(F.lit(n).alias("table_name"), "actual_rows")
               for n in expected if n in frames]
    wanted = spark.createDataFrame(list(expected.items()), "table_name string, expected_rows bigint")
    actual = union_all(counted) if counted else spark.createDataFrame(
        [], "table_name string, actual_rows bigint")
    verdict = (F.when(F.col("actual_rows").isNull(), F.lit("missing"))
                .when(F.col("actual_rows") == F.col("expected_rows"), F.lit("ok"))
                .otherwise(F.lit("mismatch")))
    return (wanted.join(actual, "table_name", "left")
                  .select("table_name", "actual_rows", "expected_rows", verdict.alias("verdict")))


def assert_counts_ok(report: DataFrame) -> None:
    """Fail after the report is complete if any table is not 'ok'."""
    bad = [r["table_name"] for r in report.filter(F.col("verdict") != "ok").select("table_name").collect()]
    if bad:
        raise CountMismatch(f"row counts differ for: {', '.join(sorted(bad))}")


def _violation_sql(specs: dict[str, TableSpec]) -> str:
    """SQL counting violating rows per (table, rule), as ``violation_counts`` does."""
    parts = []
    for name, spec in specs.items():
        for c in dict.fromkeys([*spec.key, *spec.required]):
            parts.append(f"SELECT '{name}', 'not_null:{c}', count(*) FROM {name} WHERE {c} IS NULL")
        for c, n in spec.lengths.items():
            parts.append(f"SELECT '{name}', 'length:{c}', count(*) FROM {name} WHERE length({c}) > {n}")
        for rule, predicate in spec.checks.items():
            parts.append(f"SELECT '{name}', 'check:{rule}', count(*) FROM {name} WHERE NOT ({predicate})")
        if spec.key:
            keys = ", ".join(spec.key)
            nulls = " OR ".join(f"{k} IS NULL" for k in spec.key)
            parts.append(f"SELECT '{name}', 'primary_key', coalesce(sum(n), 0) FROM "
                         f"(SELECT count(*) AS n FROM {name} GROUP BY {keys} HAVING count(*) > 1 OR {nulls})")
        for fk in spec.foreign_keys:
            c, pc = fk.columns[0], fk.parent_columns[0]
            parts.append(f"SELECT '{name}', 'foreign_key:{c}', count(*) FROM {name} WHERE {c} IS NOT NULL "
                         f"AND {c} NOT IN (SELECT {pc} FROM {fk.parent} WHERE {pc} IS NOT NULL)")
    union = "\nUNION ALL\n".join(parts)
    return (f"SELECT table_name, rule, CAST(violating_rows AS BIGINT) AS violating_rows FROM (\n{union}\n)"
            f" AS v(table_name, rule, violating_rows) WHERE violating_rows > 0")


SEED_VALIDATION_SQL = _violation_sql(SOURCE_TABLES)
