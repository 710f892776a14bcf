"""Session settings and the shared work folder.

Jobs that write intermediate or final output need a folder every executor can reach.  They use
the folder the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``), else the warehouse, and never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime partition coalescing, skew-join
# splitting and broadcast conversion) and an explicit UTC session zone for report formatting.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = None,
    app_name: str = "scoreflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.  Where neither is set,
    it is the warehouse, which all executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # a Spark Connect session has no SparkContext
            root = None
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/scoreflow/{name}-{uuid.uuid4().hex[:12]}"
