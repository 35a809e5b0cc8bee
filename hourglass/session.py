"""Session construction and shared-folder helpers.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared storage
(HDFS, object store) on a cluster.  Only a session on this machine alone gets a
temporary folder where none is named.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with
# skew-join splitting and partition coalescing, and no UI server.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "hourglass",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.partition("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hourglass-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder is configured; set spark.checkpoint.dir "
            "to shared storage before running jobs that stage data"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/hourglass-work/{label}-{uuid.uuid4().hex[:12]}"


def job_database(spark: SparkSession, label: str, database: str | None = None) -> str:
    """The database a job keeps its tables in.

    A named one is created if it doesn't exist and used again by later runs, which go on
    from its tables; without a name the job gets a new one.
    """
    if database is None:
        return scratch_database(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return database


def database_folder(spark: SparkSession, database: str, label: str) -> str:
    """A folder beside a database's tables, the same for every run of a job."""
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/_{label}"


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create a fresh catalog database stored under the checkpoint root."""
    name = f"hg_{label}_{uuid.uuid4().hex[:10]}"
    location = scratch_path(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
