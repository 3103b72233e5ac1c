"""Session settings and shared storage locations.

Jobs that write (published tables, exports, streaming progress, checkpoints) put their output
under the shared folder the cluster names in ``spark.checkpoint.dir``. On a local master with
no such setting a fresh folder is made under the system temporary directory, which is only
sound because a local session runs on one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerlake") -> SparkSession:
    """A session with the settings the jobs are planned for.

    Adaptive execution re-plans joins from runtime sizes (broadcast when a side turns out
    small), coalesces small shuffle partitions and splits skewed join partitions.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (session or context setting), else the checkpoint folder
    already set on the context; when neither is set on a local master, sets a fresh folder of
    its own. On a cluster without the setting it refuses, since a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="run-")
    try:
        spark.conf.set(CHECKPOINT_CONF, root)
    except Exception:
        # a core setting may be fixed once the context runs; the context's checkpoint folder,
        # set next, is then what later calls find
        pass
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "ledgerlake", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, reading the shared folder from the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        shared_dir(spark)
