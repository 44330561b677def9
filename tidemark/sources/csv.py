"""CSV exports of the source system, read by column position against a declared schema.

Every field is first read as text, in the declared column order (header names
are ignored and the header line is skipped), then cast with
:func:`conform_types`.  Quoted fields may hold commas, doubled quotes and
line breaks, which are kept byte for byte.  A file of any size is read by many
tasks (see :mod:`tidemark.sources.records`), and a folder may mix files with LF
and CR LF.  An unquoted empty field is NULL; a quoted empty field is the empty
string.  Rows with a wrong number of fields are returned separately, never
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.operators.constraints import conform_types
from tidemark.sources.records import csv_records
from tidemark.specs import TableSpec

# A value that never occurs in the data, so that only unquoted empty fields are NULL.
NULL_MARKER = "\u0001"
CORRUPT = "_corrupt_record"


def read_csv_text(spark: SparkSession, path, columns) -> DataFrame:
    """All fields as text plus ``_corrupt_record`` for rows with a wrong field count."""
    schema = StructType([StructField(c, StringType()) for c in [*columns, CORRUPT]])
    fields = F.from_csv("value", schema.toDDL(), {
        "multiLine": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT})
    return csv_records(spark, path).select(fields.alias("fields")).select("fields.*")


def load_csv(spark: SparkSession, path, spec: TableSpec, columns=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load a CSV export (a file, a folder or a list of either) against ``spec``.

    Returns (typed rows, rows with a wrong field count as raw text, type and
    length violations of the well-formed rows).
    """
    columns = list(columns or spec.columns)
    text = read_csv_text(spark, path, columns)
    bad = text.filter(F.col(CORRUPT).isNotNull()).select(CORRUPT)
    good = text.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    sub_spec = TableSpec(name=spec.name, schema=StructType([spec.schema[c] for c in columns]),
                         key=spec.key, required=spec.required, lengths=spec.lengths)
    typed, violations = conform_types(good, sub_spec)
    return typed, bad, violations
