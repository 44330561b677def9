"""Small file operations through the Hadoop FileSystem API of the session.

Works for any file system Spark can write to (local, HDFS, object stores),
so commit markers live next to the data they describe.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files below a folder."""
    p, fs = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; readers never see a partly written file.

    The content goes to a unique temporary name first and is then renamed to
    ``path``; an existing ``path`` is never replaced.
    """
    p, fs = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible entries of a directory (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if not s.getPath().getName().startswith("."))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` (atomic on file systems with atomic rename)."""
    src, fs = _fs(spark, source)
    dst, _ = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"cannot move {source} to {target}")


def partition_folder(spark: SparkSession, column: str, value: str) -> str:
    """Name of the folder that Spark writes for one value of a partition column."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{column}={names.escapePathName(value)}"


def data_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> list[str]:
    """Full paths of the data files directly inside ``folder``."""
    return [f"{folder.rstrip('/')}/{n}" for n in list_names(spark, folder) if n.endswith(suffix)]
