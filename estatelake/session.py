"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC day boundaries, AQE for skew and
# partition coalescing, ANSI arithmetic with try_* where input is dirty.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows hold whole pages and documents: short batches keep Python workers and their buffers small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # JSON objects with a repeated key keep the last value, as JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the job settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("estatelake")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime settings that a job depends on."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. A cluster must name it. Only a
    local-mode session without it gets a fresh folder of its own, which is
    then recorded on the session so later calls agree.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        conf_dir = tempfile.mkdtemp(prefix="estatelake-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(conf_dir, "rdd"))
    return conf_dir


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)
