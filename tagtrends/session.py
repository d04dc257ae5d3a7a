"""Session helpers: building a session and finding the shared work folder.

Streaming checkpoints, sinks of the end-to-end jobs and lineage cuts all live
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder must be on shared storage, so the library never falls back to a
machine-local temporary folder: if the setting is missing it raises.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for.  Adaptive execution coalesces the
# small shuffles of per-batch boards and splits skewed partitions of hot tags.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tagtrends", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: jobs that keep state or cut lineage
    need a folder every executor can reach, so a missing setting raises.  A
    ``local`` session without the setting (a test or a laptop, where every
    task runs on this machine) gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(or call sparkContext.setCheckpointDir) before running stateful jobs")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used where one intermediate feeds several branches of a plan: it is
    computed once, and a lost executor later recomputes from the stored copy
    rather than from the raw input.  ``localCheckpoint`` would keep the copy on
    executors that can be lost, so the reliable checkpoint is used.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
