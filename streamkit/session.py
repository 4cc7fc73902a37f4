"""Session settings and the shared work folder.

Jobs that write intermediate or final tables (ingest outputs, stream checkpoints,
iteration checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster; the
library never invents a machine-local folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the operators rely on. AQE re-plans shuffles at runtime (partition
# coalescing, skew-join splitting, broadcast conversion from measured sizes).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # JSON objects with a repeated key are valid JSON; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "streamkit",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``, or the
    folder given to ``SparkContext.setCheckpointDir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. an object-store or HDFS folder) before running jobs that write")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder.

    A fresh ``run_id`` gives a fresh run; passing the same id resumes it.
    """
    return f"{shared_dir(spark)}/streamkit/{job}/{run_id or uuid.uuid4().hex}"
