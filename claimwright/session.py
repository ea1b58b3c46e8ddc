"""SparkSession defaults and the shared directory for intermediate data."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect performance only, not results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession in UTC. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("claimwright")
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave it unset. That one uses the folder named by the
    environment variable CLAIMWRIGHT_SCRATCH_DIR, or else a folder in its own warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        shared_dir = os.environ.get(
            "CLAIMWRIGHT_SCRATCH_DIR", f"{warehouse_dir}/scratch"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/claimwright/{prefix}-{uuid.uuid4().hex}"
