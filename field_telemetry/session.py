"""The shared folder that jobs stage into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Staged batches, published tables of the stand-alone jobs and checkpoints
    all go below it, so every executor sees them and they survive the loss
    of any one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return path.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder below the shared work folder."""
    return f"{work_dir(spark)}/field_telemetry/{name}-{uuid.uuid4().hex}"
