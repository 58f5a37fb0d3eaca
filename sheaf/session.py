"""Session settings and the shared work folder for hand-offs and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job wants: runtime re-planning (AQE) with skew-join splitting, session
# time zone pinned so timestamp text never depends on the machine, no web UI, streaming state on
# local disk (RocksDB) instead of the heap, and checkpoints removed once nothing refers to them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "sheaf", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above (the master comes from spark-submit)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder, shared by the cluster, where hand-offs and lineage cuts are written.

    It comes from ``spark.checkpoint.dir``. Only a local session without that setting gets
    a folder of its own.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        base = sc.getConf().get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            base = tempfile.mkdtemp(prefix="sheaf-")
        sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under :func:`checkpoint_root`, for files that outlive an executor."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def broadcast_within(df: DataFrame, rows: int) -> DataFrame:
    """``df``, written to the shared checkpoint folder and counted; marked for broadcast if
    it has up to ``rows`` rows, and left to an ordinary join beyond that."""
    checkpoint_root(df.sparkSession)
    written = df.checkpoint()
    return F.broadcast(written) if written.count() <= rows else written
