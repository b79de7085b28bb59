"""Session settings and the shared output folder.

Jobs that write snapshots, exports or checkpoints put them under the folder
the cluster names in ``spark.checkpoint.dir``: a shared, reliable location
that survives the loss of any executor. Nothing is ever written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "unitledger", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the clock pinned to UTC."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so that snapshots and checkpoints survive executor loss"
        )
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder for one job's output."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
