"""Where jobs keep tables that outlive one run.

Stored results and stream checkpoints go under the folder the cluster names
in ``spark.checkpoint.dir`` (shared by all executors), in a sub-folder per
job and per input root, so different inputs never share state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if the session names none."""
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            d = current.rstrip("/").rsplit("/", 1)[0]
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return d.rstrip("/")


def input_key(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """Folder for one job's stored state over the inputs under ``root``."""
    return f"{shared_dir(spark)}/provender/{job}/{input_key(root)}"
