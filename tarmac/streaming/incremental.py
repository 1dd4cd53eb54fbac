"""Incremental jobs over tables that grow as rows land, with Structured Streaming.

Each job reads its table as a file stream, keeps its progress and state in a checkpoint folder
under the shared checkpoint directory, and publishes results per micro-batch into an output
folder keyed by batch id. Writing a batch replaces that batch's folder, so a batch replayed
after a failure or restart overwrites its own earlier attempt instead of adding to it: the
published results are exactly-once. Jobs run with the ``availableNow`` trigger, processing
everything that has landed and then stopping, and return the final result as a batch
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a stream of its files in landing order.

    A table stored as a folder of Parquet files is streamed file by file (``max_files`` per
    micro-batch); a table stored as one file is picked out of its folder by name.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _is_local_file(path: str) -> bool:
    """Whether ``path`` is a single file on the local file system (tables on cluster storage
    are folders of files)."""
    if "://" in path and not path.startswith("file:"):
        return False
    return os.path.isfile(path.removeprefix("file://").removeprefix("file:"))


def batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_id={batch_id}"


def publish_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))


def read_published(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The rows that all batches so far have published; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(out_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_available(stream_writer, checkpoint: str) -> None:
    """Start a query on everything that has landed, wait for it, and raise if it failed."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The last published value of every key across all micro-batches of an update log."""
    log = spark.read.parquet(out_dir)
    newest = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("batch_id").desc())
    return log.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").drop("_n", "batch_id")
