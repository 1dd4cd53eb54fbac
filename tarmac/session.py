"""Shared-storage helpers.

Jobs that save intermediate tables or keep streaming state write them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors, so a lost executor
never takes saved work with it. Only a local-mode session, which is a single machine, gets a
scratch folder when it names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A session running in local mode is one machine, so when it names no folder a fresh local
    scratch folder is set as its checkpoint folder. On a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs that save intermediate tables need a shared folder"
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when the session names none."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return shared_dir(spark)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tarmac-work/{label}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def materialize(df: DataFrame) -> DataFrame:
    """Save ``df`` to the shared checkpoint folder and cut its lineage.

    Used between the rounds of iterative jobs so that plans stay short and a lost executor
    only costs the current round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
