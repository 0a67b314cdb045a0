"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# splits skewed partitions at run time, zone-less timestamps are read in UTC,
# and streaming state lives in RocksDB, so large de-duplication and per-day
# state spills to local disk instead of executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, driver_memory: str = "8g",
                  **conf: str) -> SparkSession:
    """A session with the recommended settings, for command-line runs and tests."""
    builder = SparkSession.builder.master(master).appName("claimlens")
    settings = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                "spark.driver.memory": driver_memory, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage.  Only a local session
    without it gets a fresh folder of its own, which is then registered as the
    session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # getCheckpointDir returns a per-application sub-folder; keep its parent.
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running claimlens jobs")
        root = tempfile.mkdtemp(prefix="claimlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, root: str) -> str:
    """The folder under the shared work folder whose tables last from run to run, one per data root."""
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/warehouse/{name}"
