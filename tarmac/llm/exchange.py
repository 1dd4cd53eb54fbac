"""Questions between blocks of documents and shards of an index.

Corpus-wide facts about words and passages (who has this one first, how often is it there) are
too many to send one row each. Documents are dealt to blocks, and the index to shards by hash.
Each block sends each shard one message with its distinct keys; the shard answers all blocks in
the order in which they asked. Both sides hold one block or shard at a time. There are as many
blocks and shards as shuffle partitions, so the usual setting bounds their size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parts_of(docs: DataFrame) -> int:
    """Number of blocks, and of shards."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_block(docs: DataFrame, id_col: str, parts: int) -> DataFrame:
    """``docs`` with ``_block``, the same for all rows of an id."""
    return docs.withColumn("_block", F.pmod(F.xxhash64(id_col, F.lit(5)), F.lit(parts)).cast("int"))


def pack(values: np.ndarray) -> bytes:
    """Values byte by byte of significance, which compresses well for sorted or small ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return planes.T.tobytes()


def unpack(data: bytes | pa.Scalar, dtype: type) -> np.ndarray:
    data = data.as_buffer() if isinstance(data, pa.Scalar) else data
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def shard_cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of the shards in ascending 64-bit keys, each shard an equal range of keys."""
    shard = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(shard, np.arange(parts + 1, dtype=np.uint64))


def only_array(column: pa.ChunkedArray) -> pa.Array:
    """A column in one piece."""
    whole = column.combine_chunks()
    if isinstance(whole, pa.ChunkedArray):
        return whole.chunk(0) if whole.num_chunks else pa.array([], whole.type)
    return whole
