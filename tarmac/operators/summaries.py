"""Grouped summaries, ranked top-k lists and rankings within groups.

Sums, means and counts aggregate partially on each task before the shuffle, so a key that
holds a large share of the rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.util import as_col

_AGGREGATES = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}


def summarize(
    df: DataFrame,
    by: Sequence[str | Column],
    cols: Sequence[str],
    how: str = "sum",
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """One aggregate (``sum``, ``avg``, ``min`` or ``max``) of each of ``cols`` per ``by`` key.

    Each result column is named explicitly (``names[c]``, or ``c`` itself) instead of Spark's
    generated ``sum(c)``. NULLs are skipped, an all-NULL group gives NULL and a NULL key forms
    its own group.
    """
    agg = _AGGREGATES[how]
    named = names or {}
    return df.groupBy(*by).agg(*[agg(as_col(c)).alias(named.get(c, c)) for c in cols])


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order`` (which must end with tie-breakers), numbered 1..k.

    Spark plans ``orderBy().limit()`` as a per-task top-k followed by a merge of k rows per
    task, so the input is never sorted as a whole.
    """
    first = df.orderBy(*order).limit(k)
    numbered = first.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_name, *[c for c in df.columns])


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_name: str = "rank"
) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, .. in ``order`` (distinct numbers, ties broken by order)."""
    window = Window.partitionBy(*[as_col(g) for g in group]).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(window))


def pivot_sum(
    df: DataFrame, row_key: str, col_key: str, values: Sequence[int], measure: str, name_format: str
) -> DataFrame:
    """A grid: one row per ``row_key``, one column per value in ``values`` holding the sum of
    ``measure`` for that cell (NULL when the cell is empty). The column set is fixed by
    ``values``, so no extra pass is needed to discover it.
    """
    grid = df.groupBy(row_key).pivot(col_key, list(values)).agg(F.sum(as_col(measure)))
    return grid.withColumnsRenamed({str(v): name_format.format(v) for v in values})
