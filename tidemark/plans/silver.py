"""Current-state tables of all source tables, built from their append-only history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tidemark.functions.keys import row_key
from tidemark.operators.profile import union_all
from tidemark.operators.silver import normalize_utc
from tidemark.plans.history import VERSION_ORDER
from tidemark.sources.catalog import Catalog


def current_rows(history: DataFrame, keys, cursor: str = "updated_at") -> DataFrame:
    """The newest version per key, its business times in UTC, and ``versions``, how many times it had.

    Business times are all wall-clock columns but the cursor, which the
    database stamps.  One aggregate, reduced before the shuffle.
    """
    columns = [c for c in history.columns if c not in ("_load_id", "_load_time")]
    payload = [c for c in columns if c not in keys]
    newest = history.groupBy(*keys).agg(F.max(F.struct(*VERSION_ORDER, F.struct(*payload).alias("_row"))).alias("_v"),
                                        F.count_distinct(cursor).alias("versions"))
    rows = newest.select(*keys, "_v._row.*", "versions").select(*columns, "versions")
    times = [f.name for f in history.schema if isinstance(f.dataType, TimestampNTZType) and f.name != cursor]
    return normalize_utc(rows, times)


def build_silver_tables(histories: dict[str, DataFrame], keys: dict[str, tuple[str, ...]], catalog: Catalog
                        ) -> DataFrame:
    """Publish the current rows of every table at one instant.

    Returns, per row, its table, key as text, cursor value and number of versions.
    """
    catalog.publish({name: current_rows(history, keys[name]) for name, history in histories.items()})
    return union_all([catalog.read(name).select(F.lit(name).alias("table_name"), row_key(keys[name]).alias("row_key"),
                                                "updated_at", "versions") for name in histories])
