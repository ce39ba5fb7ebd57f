"""Session settings and shared work locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (day partitions and epoch conversions are UTC),
# adaptive execution for skewed joins and partition coalescing, and Arrow batches that stay small in Python, where
# decoded envelopes take many times their size.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session, and make sure
    ``Dataset.checkpoint`` has its shared folder."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def build_session(app_name: str = "changeflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (raises when the cluster names none)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state and tables")
        # A single-machine session (tests, local runs) with no folder configured gets its own.
        import tempfile

        root = tempfile.mkdtemp(prefix="changeflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/changeflow/{name}-{uuid.uuid4().hex[:12]}"
