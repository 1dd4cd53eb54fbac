"""Connected components of a link table, by joins only.

Links are rewired until every node points straight at the smallest node it can reach: first
every node hands its larger neighbours to its smallest one, then its smaller neighbours. The
number of rounds grows with the logarithm of the longest chain. No node's neighbours are ever
gathered in one place, so a node with very many links costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and the node itself, to its smallest one."""
    pairs = links.select("a", "b")
    if larger:
        pairs = pairs.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    moved = pairs.join(least, "a")
    moved = moved.filter("b > a").select("b", "low") if larger else moved.select("b", "low")
    if not larger:
        moved = moved.union(least.select(F.col("a").alias("b"), "low"))
    return moved.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that has a link.

    ``links`` holds pairs of ids in its first two columns, in any order and any number of
    times. A node linked only to itself, and a link with a null end, count for nothing.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    state = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    state = materialize(state.filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    seen = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
        state = materialize(_hand_over(_hand_over(state, larger=True), larger=False))
    stars = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(state.select("b", "b").distinct())
