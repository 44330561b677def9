"""Append-only history: incremental extraction, idempotent appends, latest state.

The history (the "bronze" layer) keeps every captured version of every row,
partitioned by ``_load_id``.  The cursor column (``updated_at``) drives
incremental extraction; the current state is derived from the history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import encode_row


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp_ntz literal that Catalyst can push into a scan.

    Built from text so that neither the Python process's nor the session's
    time zone shifts the wall-clock value.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def max_cursor(df: DataFrame, cursor: str = "updated_at") -> dt.datetime | None:
    """Largest cursor value of ``df`` (one scalar to the driver), or None."""
    return df.agg(F.max(cursor).alias("w")).first()["w"]


def latest_state(history: DataFrame, keys, order_by, columns=None) -> DataFrame:
    """Newest version of each key: the row with the greatest ``order_by`` tuple.

    Implemented as a grouped ``max`` over a struct whose leading fields are the
    ordering columns, so each partition keeps one candidate per key before the
    shuffle (partial aggregation).  A key holding a large share of all versions
    is reduced map-side instead of landing whole in one task.  Identical
    repeated rows count once by construction.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else [c for c in history.columns]
    payload = [c for c in columns if c not in keys]
    fields = ([F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
              + [F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)])
    best = history.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    picked = best.select(*keys, *[F.col(f"_best._p{i}").alias(c) for i, c in enumerate(payload)])
    return picked.select(*columns)


def extract_incremental(source: DataFrame, loaded: DataFrame | None, cursor: str = "updated_at",
                        watermark: dt.datetime | None = None, compare_columns=None) -> DataFrame:
    """Rows of ``source`` that the next incremental load must copy.

    With nothing loaded, every row.  Otherwise rows after the watermark, plus
    rows exactly at the watermark that have no identical row (NULL equal to
    NULL) already loaded at that value.  A strict ``>`` would lose rows that
    appear later with the watermark's value; a plain ``>=`` would reload them.
    The watermark becomes a literal, so the cursor filter reaches the scan
    (Parquet row-group statistics, or the database for JDBC sources).  A row
    without a cursor value would never be due, so reading one is an error.
    """
    compare_columns = list(compare_columns or source.columns)
    missing = F.raise_error(F.lit(f"a row has no value in its change cursor {cursor}"))
    dated = [F.coalesce(cursor, missing).alias(cursor) if c == cursor else F.col(c) for c in source.columns]
    if watermark is None and loaded is not None:
        watermark = max_cursor(loaded, cursor)
    if watermark is None:
        return source.select(*dated)
    w = ntz_literal(watermark)
    later = source.filter((F.col(cursor) > w) | F.col(cursor).isNull()).select(*dated)
    boundary = source.filter(F.col(cursor) == w).alias("_s")
    # Copies of one row collapse map-side before the join, so a large group of
    # identical loaded rows cannot pile up on one key of the anti-join.
    seen = loaded.filter(F.col(cursor) == w).select(*compare_columns).distinct().alias("_h")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"_s.{c}").eqNullSafe(F.col(f"_h.{c}")) for c in compare_columns])
    unseen = boundary.join(seen, same, "left_anti").select(*source.columns)
    return later.unionByName(unseen)


def with_load_columns(df: DataFrame, load_id: str, load_time: dt.datetime,
                      row_id: bool = False) -> DataFrame:
    """Add ``_load_id`` and ``_load_time``; with ``row_id`` also a ``_row_id``.

    The row id is 20 hex characters of a hash of the load id and the row's
    null-safe encoding, so writing the same load again yields the same ids.
    """
    out = (df.withColumn("_load_id", F.lit(load_id))
             .withColumn("_load_time", ntz_literal(load_time)))
    if row_id:
        out = out.withColumn("_row_id", F.substring(
            F.sha2(F.concat_ws("#", F.lit(load_id), encode_row(df.columns)), 256), 1, 20))
    return out


def append_bronze(df: DataFrame, target: str, load_id: str, load_time: dt.datetime,
                  row_id: bool = False) -> None:
    """Append one load to a history folder, idempotently.

    The history is partitioned by ``_load_id`` and written with dynamic
    partition overwrite: writing the same load id again replaces that load's
    partition instead of adding its rows twice, and leaves every other load
    untouched.
    """
    (with_load_columns(df, load_id, load_time, row_id)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_load_id")
        .parquet(target))
