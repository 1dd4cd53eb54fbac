"""Conversations as numbered turns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with the turns of each conversation numbered from 1.

    Turns follow their ``turn``, null first. Turns that tie, repeated rows among them, follow
    their role, then their text's first 32 characters, then a hash of the text, so that sorting
    never needs whole texts. A null role or text becomes empty. Rows without a ``conv_id`` belong
    to no conversation and are left out. Other columns are dropped.
    """
    rows = conversations.filter("conv_id is not null").select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.withColumns({"_start": F.substring("text", 1, 32), "_hash": F.xxhash64("text")})
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "_start", "_hash")
    return rows.withColumn("turn", F.row_number().over(order)).drop("_start", "_hash")
