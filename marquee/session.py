"""Session settings and the shared work folder.

Jobs never pick a machine-local folder on their own: written tables,
iterative state and stream checkpoints go below the checkpoint folder that
the cluster names in ``spark.checkpoint.dir`` (or that was set with
``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster session for these jobs should carry. AQE re-plans joins
# from measured sizes, coalesces small shuffle partitions and splits skewed
# ones; the session time zone is pinned so calendar bucketing is UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails when none is set.

    The configured ``spark.checkpoint.dir`` is preferred because it is stable
    across sessions, which resumable jobs need; the context's own checkpoint
    folder (a per-context subfolder) is the fallback. A local-mode session
    without either gets a fresh temporary folder; a cluster session must name
    a shared one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # One machine: its local disk is the folder every executor reaches.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder that every "
            "executor can reach (for example on the cluster's shared storage)")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/marquee/{job}/{uuid.uuid4().hex}"


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                min_partitions: int = 8) -> dict[str, str]:
    """Partition settings for jobs reading about ``input_bytes``.

    Shuffle partitions are sized so that each holds about ``partition_bytes``
    of input (AQE then coalesces small ones and splits skewed ones), and scan
    splits are capped at the same size so a task's input fits in executor
    memory without spilling.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
    }
