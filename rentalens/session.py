"""Session settings the jobs are written for, and where jobs keep their state.

Jobs that store tables, streaming checkpoints or iteration checkpoints put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never on a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the plans assume: time-zone-free timestamps, adaptive execution
# with runtime broadcast (size-checked), partition coalescing and skew splits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams that remember every rental id keep them on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app: str = "rentalens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus any overrides."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, shared by all executors."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/rentalens/{job}-{uuid.uuid4().hex[:12]}"
