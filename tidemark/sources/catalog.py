"""Versioned publishing of table sets, all at one instant.

Parquet cannot commit several tables together, so each publish writes its
tables into a new version folder and then creates one small commit marker.
Readers only follow committed markers, so unpublished or half-written
versions stay invisible, the previous version stays readable after a
failure, and a set of tables is always seen from one version.  Markers are
only ever created, never overwritten; the newest one wins.  One writer per
root is assumed (concurrent publishers would each win in turn).

Layout under ``root``::

    _versions/<version>/<table>/part-*.parquet
    _commits/<sequence>-<version>.json   {"version": ..., "tables": [...]}
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import fs


class Catalog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, version: str, name: str) -> str:
        return f"{self.root}/_versions/{version}/{name}"

    def new_version(self) -> str:
        return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"

    def write(self, frames: dict[str, DataFrame], version: str, parallelism: int = 4) -> None:
        """Write the tables of one version, several at a time; nothing becomes visible yet."""
        def write_one(name):
            frames[name].write.mode("overwrite").parquet(self.table_path(version, name))

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(frames)))) as pool:
            list(pool.map(write_one, list(frames)))

    def commit(self, version: str, tables) -> None:
        """Make ``version`` the current one for ``tables`` (one atomic marker)."""
        marker = {"version": version, "tables": sorted(tables)}
        seq = f"{time.time_ns():020d}"
        fs.write_text_once(self.spark, f"{self.root}/_commits/{seq}-{version}.json",
                           json.dumps(marker))

    def publish(self, frames: dict[str, DataFrame],
                before_commit: Callable[[str], None] | None = None) -> str:
        """Write all tables to a new version, then commit them together."""
        version = self.new_version()
        self.write(frames, version)
        if before_commit is not None:
            before_commit(version)
        self.commit(version, frames.keys())
        return version

    def current(self) -> dict | None:
        """The newest commit marker, or None if nothing was ever published."""
        names = [n for n in fs.list_names(self.spark, f"{self.root}/_commits") if n.endswith(".json")]
        return json.loads(fs.read_text(self.spark, f"{self.root}/_commits/{names[-1]}")) if names else None

    def read(self, name: str, schema=None) -> DataFrame:
        """Read a table of the current version."""
        marker = self.current()
        if marker is None or name not in marker["tables"]:
            raise FileNotFoundError(f"{name} is not published under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(marker["version"], name))
