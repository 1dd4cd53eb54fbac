"""Approximate summaries that stay small however large the input grows.

Distinct counts use HyperLogLog++ and quantiles use Spark's mergeable quantile summary; both
aggregate partially on each task, so only fixed-size sketches cross the shuffle. Sampling is a
narrow filter decided by a hash of each row's position in its file, so it is reproducible and
independent of how the input is split into tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.util import as_col


def distinct_estimate(col: str | Column, relative_sd: float = 0.01) -> Column:
    """Approximate count of distinct non-NULL values (HyperLogLog++)."""
    return F.approx_count_distinct(as_col(col), rsd=relative_sd)


def quantile_estimates(
    col: str | Column, probabilities: Sequence[float], accuracy: int = 10_000
) -> list[Column]:
    """One approximate percentile per probability; each is a value present in the data whose
    rank is within ``n / accuracy`` of the exact rank."""
    c = as_col(col)
    return [F.percentile_approx(c, p, accuracy) for p in probabilities]


def heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float, count_name: str
) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their counts.

    The per-key counts are combined on each task before the shuffle, so what crosses the
    network is one row per key and task, and the counts are exact, which meets any error bound
    a sketch would have to be tuned for.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counted.filter(F.col(count_name) >= F.lit(min_share) * total)


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (name of the source file and the row's position in it).

    Only valid directly on a file scan; the pair identifies a row independently of how the
    scan is split into tasks, so it survives task retries and differently sized clusters.
    """
    return df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def bernoulli_sample(
    df: DataFrame, fraction: float, seed: int, identity: Sequence[str] = ("_file", "_row")
) -> DataFrame:
    """Keep each row independently with probability ``fraction``, the same rows on every run.

    The decision is a hash of the seed and the row's identity columns mapped onto [0, 1), so
    exact copies of a row at different positions are sampled independently.
    """
    bits = F.xxhash64(F.lit(seed), *[as_col(c) for c in identity])
    unit = F.pmod(bits, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.filter(unit < F.lit(fraction))
