"""A saved table with one row per key that later arrivals update.

Each batch saves its own best row per key. From time to time everything so far is merged into one
folder, in which keys are distinct, so reading costs what the distinct keys and a few later
batches hold, however many batches there were. Nothing is changed in place: a merge counts from
the moment its one-row record is saved, and a job that stops before leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.lookups import bounded_broadcast
from tarmac.streaming.incremental import batch_folder, publish_batch, read_published

MERGES = "upto bigint, rows bigint, folder string"


@dataclass
class KeyedTable:
    """The table saved under ``folder``: for each ``keys``, the row that comes last in ``order``.

    With ``first`` it is the row that comes first. Where ``order`` is only names of columns, rows equal in
    those are compared by their other values. ``derive`` computes the columns in ``derived`` from the
    others: they are saved, but not shuffled to find the row. Merging waits until the batches since the last
    merge hold ``merge_share`` as many rows as it did, so all merges together write each row a
    bounded number of times. Merged folders and batches are left in place; none but the
    latest and the batches after it are read again.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str | Column]
    first: bool = False
    merge_share: float = 0.5
    derived: Sequence[str] = ()
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def best(self, rows: DataFrame) -> DataFrame:
        """One row per key. Values that ``order`` names are shuffled once, as part of the row that they rank."""
        values = [c for c in rows.columns if c not in (*self.keys, *self.derived)]
        if all(isinstance(c, str) for c in self.order):
            pick = F.min if self.first else F.max
            best = pick(F.struct(*self.order, *[c for c in values if c not in self.order]))
        else:
            pick = F.min_by if self.first else F.max_by
            best = pick(F.struct(*values), F.struct(*self.order))
        found = rows.groupBy(*self.keys).agg(best.alias("_best")).select(*self.keys, "_best.*")
        return self.derive(found).select(*rows.columns)

    def publish(self, rows: DataFrame, batch_id: int, only_news: bool = False) -> None:
        """Add a batch. A batch published again, after a restart, replaces its earlier attempt.

        With ``only_news`` rows are saved only where they change the table.
        """
        merged = self._merged()
        if merged is not None and batch_id <= merged.upto:
            return
        best = self.best(rows)
        publish_batch(self._news(best, batch_id) if only_news and merged is not None else best, self._batches, batch_id)
        if merged is None and batch_id == 0:
            self._record(batch_id, batch_folder(self._batches, batch_id))
        elif merged is None:
            self.merge(batch_id)
        elif self._later(merged, batch_id + 1).count() >= self.merge_share * merged.rows:
            self.merge(batch_id)

    def merge(self, upto: int) -> None:
        """Bring all batches up to ``upto``, which must be complete, together in one new folder."""
        folder = f"{self.folder.rstrip('/')}/merged/{uuid.uuid4().hex}"
        self.read(before=upto + 1).write.parquet(folder)
        self._record(upto, folder)

    def read(self, before: int | None = None) -> DataFrame:
        """The table, or what it was before batch ``before``; empty before the first batch."""
        merged = self._merged()
        later = self._later(merged, before)
        if merged is None:
            return self.best(later)
        held = self.spark.read.schema(self.schema).parquet(merged.folder)
        return held if later.isEmpty() else self.best(held.unionByName(later))

    @property
    def _batches(self) -> str:
        return f"{self.folder.rstrip('/')}/batches"

    def _merged(self) -> Row | None:
        merges = read_published(self.spark, f"{self.folder.rstrip('/')}/merges", MERGES)
        return merges.orderBy(F.desc("upto")).first()

    def _later(self, merged: Row | None, before: int | None) -> DataFrame:
        batches = read_published(self.spark, self._batches, f"{self.schema}, batch_id bigint")
        if merged is not None:
            batches = batches.filter(F.col("batch_id") > merged.upto)
        if before is not None:
            batches = batches.filter(F.col("batch_id") < before)
        return batches.drop("batch_id")

    def _record(self, upto: int, folder: str) -> None:
        """Make ``folder`` the table as of batch ``upto``."""
        rows = self.spark.read.schema(self.schema).parquet(folder).count()
        record = self.spark.createDataFrame([(upto, rows, folder)], MERGES).coalesce(1)
        record.write.mode("append").parquet(f"{self.folder.rstrip('/')}/merges")

    def _news(self, best: DataFrame, batch_id: int) -> DataFrame:
        """Rows that the table lacks, or that take the place of what it has."""
        rank = F.struct(*self.order)
        asked = bounded_broadcast(best.select(*self.keys), save=True)
        seen = self.read(before=batch_id).join(asked, list(self.keys), "left_semi").select(*self.keys, rank.alias("_seen"))
        beats = rank < F.col("_seen") if self.first else rank > F.col("_seen")
        return best.join(seen, list(self.keys), "left").filter(F.col("_seen").isNull() | beats).drop("_seen")
