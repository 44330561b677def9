"""The records of CSV files with quoted line breaks, found by many tasks per file.

Whether a line break ends a record depends on how many quotes stand before it
in the file.  So every part of a file (a split of Spark's text scan) first
counts its quotes; carrying their parity forward tells each part whether it
begins inside a quoted field.  Then all parts put their own lines together, and
a record that reaches over a border is joined from its pieces.

This holds for exports that quote every field with a quote in it, as databases
write them.  A stray quote in an unquoted field would shift all records after it;
they then show up with a wrong number of fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_dir


def _file_parts(lines: DataFrame) -> DataFrame:
    """One row per part of a file: its number, whether it begins inside quotes, and the file's record end."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    parts = lines.groupBy("file", "start").agg(
        F.sum(quotes).alias("quotes"), F.min_by(F.col("value").endswith("\r"), "line").alias("crlf"))
    order = Window.partitionBy("file").orderBy("start")
    before = F.sum("quotes").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return parts.select("file", "start", F.monotonically_increasing_id().alias("part"),
                        (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"), F.first("crlf").over(order).alias("crlf"))


def join_lines(lines: DataFrame) -> DataFrame:
    """Join the lines of each part to records: value, and for pieces of a record also part and begins.

    ``lines`` has value, part, inside, crlf and top (the part has the file's
    header, which is left out), in the order of the file within each part.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All in one function: executors need not have this library.
        import numpy as np
        import pyarrow.compute as pc

        part, inside, crlf, header, held, begins = None, 0, False, False, [], True

        def rows(values, part=None, begins=None, ended=True):
            values, n = pa.array(values, pa.string()), len(values)
            if ended and crlf:
                values = pc.replace_substring_regex(values, "\r$", "")
            return pa.RecordBatch.from_arrays([values, pa.array([part] * n, pa.int64()), pa.array([begins] * n, pa.bool_())],
                                              ["value", "part", "begins"])
        for batch in batches:
            if batch.column("part").null_count:
                raise RuntimeError("the files were split differently from one scan to the next; load them again")
            parts = batch.column("part").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)] if len(parts) else []
            for first, end in zip(edges, edges[1:]):
                lines = batch.slice(first, end - first)
                if parts[first] != part:
                    if held:
                        yield rows(["\n".join(held)], part, begins, ended=False)
                    part, held = int(parts[first]), []
                    inside, header = int(lines.column("inside")[0].as_py()), lines.column("top")[0].as_py()
                    crlf, begins = lines.column("crlf")[0].as_py(), not inside
                values = lines.column("value")
                after = (inside + np.cumsum(pc.count_substring(values, '"').to_numpy())) % 2
                inside, last = int(after[-1]), np.flatnonzero(after == 0)
                start = np.append(0, last + 1)
                whole = last == start[:-1]
                if len(last) and (held or not begins):
                    whole[0] = False
                if header and len(last):
                    # The first record of a file names its columns.
                    header, held, last, start, whole = False, [], last[1:], start[1:], whole[1:]
                several, pieces = [], values.take(pa.array(last[whole]))
                for a, b in zip(start[:-1][~whole].tolist(), last[~whole].tolist()):
                    text = "\n".join([*held, *values.slice(a, b - a + 1).to_pylist()])
                    if begins:
                        several.append(text)
                    else:
                        yield rows([text], part, False)
                    held, begins = [], True
                yield rows(pa.concat_arrays([pieces, pa.array(several, pa.string())]))
                held += values.slice(int(start[-1])).to_pylist()
        if held:
            yield rows(["\n".join(held)], part, begins, ended=False)
    return lines.mapInArrow(joined, "value string, part long, begins boolean")


def csv_records(spark: SparkSession, path) -> DataFrame:
    """All records below ``path`` (a file, a folder or a list), one ``value`` each, without headers.

    Record ends are cut off, LF or CR LF as in the file's header; line breaks
    within quotes stay as they are, and empty lines are left out.  The records
    are written once to the session's scratch folder and read from there.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    parts_path, records_path = scratch_dir(spark, "csv-parts"), scratch_dir(spark, "csv-records")
    _file_parts(lines.withColumn("line", F.monotonically_increasing_id())).write.parquet(parts_path)
    # One small row per split of a file, so small enough to broadcast; the lines must keep their order.
    parts = F.broadcast(spark.read.parquet(parts_path))
    (join_lines(lines.join(parts, ["file", "start"], "left")
                .select("value", "part", "inside", "crlf", (F.col("start") == 0).alias("top")))
     .write.option("compression", "zstd").parquet(records_path))
    found = spark.read.parquet(records_path)
    pieces = found.filter("part is not null").join(parts, "part")
    record = F.count_if("begins").over(Window.partitionBy("file").orderBy("start", "begins"))
    joined = (pieces.withColumn("record", record).groupBy("file", "record")
              .agg(F.array_sort(F.collect_list(F.struct("start", "begins", "value"))).alias("pieces"))
              .select(F.array_join("pieces.value", "\n").alias("value")))
    return found.filter("part is null").select("value").unionByName(joined).filter("value <> ''")
