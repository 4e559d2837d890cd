"""Where jobs keep their intermediate and report files.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir`` (shared storage that
every executor can reach). Each run takes a fresh sub-folder, so reruns never overwrite each
other's intermediates and nothing outside it is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when the session names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for job intermediates"
            )
        spark.sparkContext.setCheckpointDir(configured)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path for one run of one job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/salesgate/{purpose}/{uuid.uuid4().hex}"


def store_once(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a fresh folder and return them read from there, for work that reads them again.

    Parquet takes a fraction of the space of a checkpoint, which keeps rows as they lie in memory, and
    the rows are computed a single time.
    """
    folder = new_run_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.parquet(folder)
