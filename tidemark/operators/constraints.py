"""Set-based constraint checks: types, lengths, required values, rules, keys, parents.

Spark enforces no constraints on Parquet data, so every rule is an explicit
query.  Each check returns the violating rows (never rejects by itself); a
strict caller raises when the result is not empty.  Row-level checks are a
single projection with no shuffle; key checks aggregate first, so a hot key is
reduced map-side; parent checks anti-join the child's distinct values only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from tidemark.functions.keys import row_key
from tidemark.specs import ForeignKey, TableSpec


def _any(conditions) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _key_text(spec: TableSpec) -> Column:
    return row_key(spec.key) if spec.key else F.lit(None).cast("string")


def check_not_null(df: DataFrame, spec: TableSpec, columns=None) -> DataFrame:
    """One row per (row, required column) holding NULL: table_name, row_key, column_name.

    Key columns are always required.  Empty strings are values, not NULLs.
    """
    columns = list(dict.fromkeys([*spec.key, *(columns or spec.required)]))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (df.filter(_any([F.col(c).isNull() for c in columns]))
              .select(F.lit(spec.name).alias("table_name"), _key_text(spec).alias("row_key"),
                      F.explode(missing).alias("column_name")))


def check_predicate(df: DataFrame, rules: dict[str, Column], table_name: str, key,
                    values: dict[str, Column] | None = None) -> DataFrame:
    """Rows where a rule is false; a rule that evaluates to NULL passes.

    Returns table_name, row_key, rule and value (the offending value as text).
    """
    values = values or {}
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(rule, F.lit(True)),
               F.struct(F.lit(name).alias("rule"),
                        values.get(name, F.lit(None)).cast("string").alias("value")))
        for name, rule in rules.items()]))
    return (df.select(F.lit(table_name).alias("table_name"), row_key(key).alias("row_key"),
                      F.explode(failed).alias("_f"))
              .select("table_name", "row_key", "_f.rule", "_f.value"))


def _empty_type_violations(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "table_name string, row_key string, column_name string, raw_value string, problem string")


def conform_types(text: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to the declared types and report what fails.

    Returns (typed rows, violations).  A violation is a non-NULL input whose
    cast is NULL: 'overflow' when the text is a number too large for its
    decimal, else 'unparsable'; strings longer than their declared length are
    'too_long'.  Money with extra decimals rounds half away from zero and is
    valid.  NULL is never a violation here.
    """
    typed_cols, problems = [], []
    for field in spec.schema.fields:
        raw = F.col(field.name)
        if isinstance(field.dataType, StringType):
            typed = raw
            limit = spec.lengths.get(field.name)
            if limit is not None:
                problems.append(F.when(F.length(raw) > limit, F.struct(
                    F.lit(field.name).alias("column_name"), raw.alias("raw_value"),
                    F.lit("too_long").alias("problem"))))
        else:
            typed = raw.try_cast(field.dataType)
            if isinstance(field.dataType, DecimalType):
                numeric = raw.try_cast("decimal(38,6)").isNotNull()
                kind = F.when(numeric, F.lit("overflow")).otherwise(F.lit("unparsable"))
            else:
                kind = F.lit("unparsable")
            problems.append(F.when(raw.isNotNull() & typed.isNull(), F.struct(
                F.lit(field.name).alias("column_name"), raw.alias("raw_value"),
                kind.alias("problem"))))
        typed_cols.append(typed.alias(field.name))
    typed_df = text.select(*typed_cols)
    if not problems:
        return typed_df, _empty_type_violations(text)
    violations = (text.select(F.lit(spec.name).alias("table_name"), _key_text(spec).alias("row_key"),
                              F.explode(F.array_compact(F.array(*problems))).alias("_v"))
                      .select("table_name", "row_key", "_v.column_name", "_v.raw_value", "_v.problem"))
    return typed_df, violations


def check_primary_key(df: DataFrame, keys, table_name: str | None = None) -> DataFrame:
    """Key values that occur on more than one row or contain a NULL, with their copies.

    Returns the key columns plus ``copies``; grouping treats NULL as a value,
    so all rows with the same partly-NULL key form one group.
    """
    keys = list(keys)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    bad = grouped.filter((F.col("copies") > 1) | _any([F.col(k).isNull() for k in keys]))
    if table_name is not None:
        bad = bad.select(F.lit(table_name).alias("table_name"), row_key(keys).alias("row_key"),
                         "copies")
    return bad


def check_foreign_key(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Values of a non-NULL reference that name no parent row, with the child rows carrying them.

    The child is counted per value first (a hot value is reduced map-side),
    then anti-joined with the parent's keys.  A NULL reference passes.
    """
    cols = list(fk.columns)
    refs = (child.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
                 .groupBy(*cols).agg(F.count(F.lit(1)).alias("child_rows")))
    parent_keys = parent.select(*[F.col(p).alias(c) for p, c in zip(fk.parent_columns, cols)])
    return refs.join(parent_keys, cols, "left_anti")


def violation_counts(frames: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Per (table_name, rule), the number of violating rows across a set of tables.

    Rules: not_null:<column>, length:<column>, check:<name>, primary_key and
    foreign_key:<column>.  Every copy of a repeated key counts.  All tables are
    checked; rules without violations are omitted.
    """
    parts = []
    for name, spec in specs.items():
        df = frames[name]
        counters = []
        for c in dict.fromkeys([*spec.key, *spec.required]):
            counters.append((f"not_null:{c}", F.count_if(F.col(c).isNull())))
        for c, n in spec.lengths.items():
            counters.append((f"length:{c}", F.count_if(F.length(F.col(c)) > n)))
        for rule, predicate in spec.check_columns().items():
            counters.append((f"check:{rule}", F.count_if(~F.coalesce(predicate, F.lit(True)))))
        if counters:
            row = df.agg(*[agg.alias(f"_c{i}") for i, (_, agg) in enumerate(counters)])
            stack = F.explode(F.array(*[
                F.struct(F.lit(rule).alias("rule"), F.col(f"_c{i}").alias("violating_rows"))
                for i, (rule, _) in enumerate(counters)]))
            parts.append(row.select(F.lit(name).alias("table_name"), stack.alias("_r"))
                            .select("table_name", "_r.rule", "_r.violating_rows"))
        if spec.key:
            dup = check_primary_key(df, spec.key)
            parts.append(dup.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")
                                 .alias("violating_rows"))
                            .select(F.lit(name).alias("table_name"),
                                    F.lit("primary_key").alias("rule"), "violating_rows"))
        for fk in spec.foreign_keys:
            if fk.parent not in frames:
                continue
            orphans = check_foreign_key(df, frames[fk.parent], fk)
            parts.append(orphans.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint")
                                     .alias("violating_rows"))
                                .select(F.lit(name).alias("table_name"),
                                        F.lit(f"foreign_key:{fk.name}").alias("rule"),
                                        "violating_rows"))
    result = reduce(DataFrame.unionByName, parts)
    return result.filter(F.col("violating_rows") > 0)
