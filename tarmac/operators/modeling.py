"""Normalising a wide table into facts and dimensions, and checking the dependencies that assumes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.util import as_col


def normalize(
    df: DataFrame, key: Sequence[str], dependents: Sequence[str], keep_dependents: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(rest, dim)``.

    ``dim`` holds the distinct ``key + dependents`` combinations; ``rest`` is ``df`` without the
    dependent columns (or unchanged with ``keep_dependents``). NULL counts as a value in the
    distinct step, and a key carrying two dependents gives two dimension rows: run
    :func:`dependency_conflicts` to find such keys.
    """
    dim = df.select(*[as_col(c) for c in [*key, *dependents]]).distinct()
    rest = df if keep_dependents else df.drop(*dependents)
    return rest, dim


def dependency_conflicts(
    df: DataFrame,
    key: Sequence[str],
    dependent: str,
    values_name: str,
    count_name: str,
) -> DataFrame:
    """Keys (all parts non-NULL) that carry two or more distinct non-NULL ``dependent`` values.

    Returns the key, the distinct values ascending as an array, and the number of rows with the
    key. Rows are first reduced to distinct ``(key, value)`` pairs with their counts, so a key
    with millions of rows still only collects its handful of distinct values.
    """
    keyed = df.filter(reduce(lambda a, b: a & b, [as_col(k).isNotNull() for k in key]))
    pairs = keyed.groupBy(*key, dependent).agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy(*key)
        .agg(
            F.array_sort(F.collect_list(as_col(dependent))).alias(values_name),
            F.sum("_n").alias(count_name),
        )
        .filter(F.size(values_name) >= 2)
    )
