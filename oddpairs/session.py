"""Session helpers: recommended settings and the shared folder for materialised data.

The library never changes settings of a session it is given, with one
exception: a local-mode session without ``spark.checkpoint.dir`` gets a fresh
temporary folder, so that tests and single-machine runs work.  On a cluster the
checkpoint folder must be a shared file system (HDFS, S3A, ...) and must be
configured; machine-local folders would lose data with their executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for large runs.  Adaptive execution re-plans joins and coalesces
# small shuffle partitions; its skew handling splits oversized join partitions
# (one stored object can hold a large share of all lines).  Shuffles start
# from many partitions (size the initial number to about shuffle bytes / 128 MB
# for the largest input) and adaptive execution merges them towards the
# advisory size, so partitions fit executor memory at any scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "oddpairs", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides (for the command line)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, read from ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: the server reads spark.checkpoint.dir itself.
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set") from None
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddpairs-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3A, ...) "
        "so that materialised results survive the loss of an executor"
    )


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
