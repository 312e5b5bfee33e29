"""Session settings and the shared working folder.

Jobs that write (the lake copy, staged tables, the warehouse, CSV exports,
streaming checkpoints) need a folder that every executor can reach.  On a
cluster that is the folder named by ``spark.checkpoint.dir``; this module
reads it from the session and never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on; callers building their own session should
# keep them.  ANSI mode stays on (the Spark 4 default): bad casts go through
# try_cast explicitly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python passes handle whole files (lake copy, DOCX/PDF text): keep Arrow
    # batches to a few hundred files so a batch of large files fits in memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(master: str = "local[*]", app_name: str = "lakemart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Raises when none is configured: writing jobs must not fall back to a
    folder that only one machine can see.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach")
    return directory.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/lakemart/{purpose}-{uuid.uuid4().hex[:12]}"
