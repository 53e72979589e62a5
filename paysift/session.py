"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock arithmetic, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, broadcast switch).
CORE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app_name: str = "paysift", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session with the UI off, for tests and tools."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", os.environ.get("PAYSIFT_DRIVER_MEMORY", "8g")))
    for key, value in CORE_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_core_conf(spark)
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def apply_core_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs assume (safe on a shared session)."""
    for key, value in CORE_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the cluster's shared checkpoint folder, setting ``fallback`` only when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    if not target and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to find: use a fresh private folder.
        target = tempfile.mkdtemp(prefix="paysift-checkpoints-")
    if not target:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's outputs."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/paysift-{name}-{uuid.uuid4().hex[:12]}"
