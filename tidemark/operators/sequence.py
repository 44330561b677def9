"""Dense numbering of rows in a total order, without a single-partition window.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
leaves gaps.  Here the rows are range-partitioned and sorted, the sorted result
is checkpointed so its partitioning is fixed, each partition is counted, and
the running offsets (one value per partition, so a proven small table) are
broadcast back.  A key holding a large share of the rows is split across
several range partitions as long as its rows differ in the other sort columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def add_positions(df: DataFrame, order_by, name: str = "_pos") -> DataFrame:
    """Add a dense 0-based position in the order ``order_by`` (ascending, NULLs first).

    Rows equal in ``order_by`` are ordered by their position in the input, so
    even a large group of identical rows is split across range partitions.
    """
    checkpoint_root(df.sparkSession)
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    ordered = salted.orderBy(*order_by, "_salt").drop("_salt").checkpoint(eager=True)
    tagged = (ordered
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local)
            .drop("_part", "_mono", "_offset"))


def add_surrogate_key(df: DataFrame, name: str, order_by, start: int = 1) -> DataFrame:
    """Number all rows ``start..start+N-1`` in the order ``order_by``; duplicates all kept."""
    numbered = add_positions(df, order_by, "_pos")
    return numbered.select((F.col("_pos") + F.lit(start)).alias(name),
                           *[c for c in df.columns])


def number_children(df: DataFrame, parent_keys, order_by, name: str) -> DataFrame:
    """Number rows 1..n within each parent in the order ``order_by``.

    Positions come from one global sort over (parent keys, order), so a parent
    with very many children is spread over several tasks; the first position of
    each parent is a grouped minimum (reduced map-side) joined back.
    """
    parent_keys = list(parent_keys)
    numbered = add_positions(df, [*parent_keys, *order_by], "_pos")
    renamed = {k: f"_parent{i}" for i, k in enumerate(parent_keys)}
    first = (numbered.groupBy(*parent_keys).agg(F.min("_pos").alias("_first"))
                     .select(*[F.col(k).alias(v) for k, v in renamed.items()], "_first"))
    joined = numbered.join(first, [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()])
    return joined.select(*df.columns, (F.col("_pos") - F.col("_first") + 1).cast("int").alias(name))


def previous_row(df: DataFrame, keys, order_by, columns, prefix: str = "prev_") -> DataFrame:
    """Attach, to each row, ``columns`` of the row before it within its key (a skew-safe ``lag``).

    A window partitioned by the key would put all rows of a key in one task.
    Here the rows are sorted globally by (keys, order_by); a window per range
    partition finds the row before, and only each partition's last row is
    passed on to the next partition.  The first row of each key gets NULLs.
    """
    keys, columns = list(keys), list(columns)
    checkpoint_root(df.sparkSession)
    carried = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)],
                       *[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    placed = (df.withColumn("_salt", F.monotonically_increasing_id()).orderBy(*keys, *order_by, "_salt")
                .drop("_salt").checkpoint(eager=True)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_place", F.monotonically_increasing_id()))
    ends = placed.groupBy("_part").agg(F.max_by(carried, "_place").alias("_end"))
    edges = ends.select("_part", F.lag("_end").over(Window.orderBy("_part")).alias("_edge"))
    inside = F.lag(carried).over(Window.partitionBy("_part").orderBy("_place"))
    paired = (placed.withColumn("_inside", inside).join(F.broadcast(edges), "_part")
                    .withColumn("_before", F.coalesce("_inside", "_edge")))
    same_key = F.col("_before").isNotNull()
    for i, k in enumerate(keys):
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_before.k{i}"))
    return paired.select(*df.columns,
                         *[F.when(same_key, F.col(f"_before.c{i}")).alias(f"{prefix}{c}")
                           for i, c in enumerate(columns)],
                         same_key.alias(f"{prefix}exists"))


def fill_forward(df: DataFrame, order_by, column: str) -> DataFrame:
    """Replace NULLs in ``column`` by the last value before them in the order ``order_by``.

    One global sort serves the whole table: a running window fills each range
    partition, and only its last value is passed on to those after it.
    """
    checkpoint_root(df.sparkSession)
    placed = (df.orderBy(*order_by).checkpoint(eager=True)
                .withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()))
    ends = placed.filter(F.col(column).isNotNull()).groupBy("_part").agg(F.max_by(column, "_place").alias("_end"))
    # One row per partition.
    parts = placed.select("_part").distinct().join(ends, "_part", "left")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    edges = parts.select("_part", F.last("_end", ignorenulls=True).over(before).alias("_edge"))
    inside = F.last(column, ignorenulls=True).over(
        Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    filled = placed.withColumn(column, inside).join(F.broadcast(edges), "_part")
    return filled.withColumn(column, F.coalesce(column, "_edge")).select(*df.columns)
