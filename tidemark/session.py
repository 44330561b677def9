"""Session construction and shared scratch space.

Jobs that write intermediate tables (versions, histories, checkpoints) put
them under the session's checkpoint directory, which on a cluster names a
shared file system that survives the loss of any executor.  A directory is
only created when the session has none configured, as in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps are kept as
# timestamp_ntz, so the session zone only matters for zoned conversions, and
# UTC keeps those explicit.  AQE re-plans joins from runtime sizes and splits
# skewed partitions, which the skewed seller, zip and category keys need.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context).
    When neither exists a local session gets a temporary folder; on a cluster
    a machine-local folder would lose data with its executor, so the setting
    is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
        configured = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"



def sized_conf(input_bytes: int, total_cores: int, split_mb: int = 128,
               shuffle_target_mb: int = 256) -> dict[str, str]:
    """Settings sized for an input volume and a cluster's total cores.

    Scans are split into ``split_mb`` pieces.  Shuffles start with enough
    partitions for ``shuffle_target_mb`` each (at least three per core, so a
    stage runs in several waves and a straggler costs little) and AQE
    coalesces the small ones at runtime; partitions five times larger than
    the median and above 1 GB count as skewed and are split in joins.
    """
    mb = 1024 * 1024
    initial = max(3 * total_cores, -(-input_bytes // (shuffle_target_mb * mb)))
    return {
        "spark.sql.files.maxPartitionBytes": f"{split_mb}m",
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{shuffle_target_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }
