"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.specs import ALL_TABLES, TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               spec: TableSpec | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema, never inferred.

    Column selection and filters applied later are pushed into the scan.
    """
    spec = spec or ALL_TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, name))
