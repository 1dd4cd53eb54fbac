"""Breadth-first search over an edge table, one join per hop.

Each round joins the current frontier (the nodes first reached in the previous round) with
the edges and removes nodes already reached. Frontier and reached sets are bounded by the
number of distinct nodes, so they are broadcast after a size check while the edge table stays
where it is. Every round is saved to the shared checkpoint folder, which keeps plans short
and lets a lost executor cost only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize

# Most nodes of a frontier or reached set, one short code each, that are shipped to every task.
DEFAULT_BROADCAST_ROWS = 500_000


def shortest_legs(
    edges: DataFrame, src: str, dst: str, start: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Nodes reachable from ``start`` with the fewest hops to each (``node``, ``hops``); ``start`` has 0.

    Runs one round per hop until no new node is found, so the number of rounds is the
    largest hop count plus one whatever the size of the graph. Each round counts the nodes it
    found; those counts decide whether the frontier and the reached set are small enough to
    broadcast, without a separate size check.
    """
    spark = edges.sparkSession
    links = materialize(
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    )
    reached = materialize(spark.createDataFrame([(start, 0)], "node string, hops int"))
    frontier, frontier_size, reached_size = reached, 1, 1
    hops = 0

    def small(df: DataFrame, size: int) -> DataFrame:
        return F.broadcast(df) if size <= max_broadcast_rows else df

    while True:
        hops += 1
        step = small(frontier.select(F.col("node").alias("src")), frontier_size)
        found = links.join(step, "src").select(F.col("dst").alias("node")).distinct()
        fresh = found.join(small(reached.select("node"), reached_size), "node", "left_anti")
        fresh = materialize(fresh.withColumn("hops", F.lit(hops)))
        fresh_size = fresh.count()
        if fresh_size == 0:
            return reached
        reached = materialize(reached.unionByName(fresh))
        frontier, frontier_size = fresh, fresh_size
        reached_size += fresh_size


def pagerank(
    edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85, error: float = 1e-4
) -> DataFrame:
    """``node, pagerank`` of a weighted directed graph; the values add up to 1.

    A node passes its rank on along its edges in proportion to their weights; a node without
    outgoing edges passes it to all nodes alike. Rounds stop when every value is sure to lie
    within the share ``error`` of the exact solution: no node has less than ``(1 - damping) / n``,
    and the distance left is at most the last round's change times ``damping / (1 - damping)``.
    Edges with a null end or without a positive weight don't count. Each round costs one join and
    one aggregate over the distinct edges.
    """
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).alias("weight"))
    links = links.filter("src is not null and dst is not null and weight > 0")
    links = materialize(links.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    out = links.groupBy("src").agg(F.sum("weight").alias("_all"))
    shares = materialize(links.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_all")).alias("share")))
    nodes = materialize(links.select(F.col("src").alias("node")).union(links.select("dst")).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("pagerank", F.lit(0.0))
    enough = error * (1 - damping) ** 2 / (n * damping)
    ranks = nodes.withColumns({"pagerank": F.lit(1.0 / n), "before": F.lit(0.0)})
    while True:
        passed = shares.join(ranks.select(F.col("node").alias("src"), "pagerank"), "src")
        received = passed.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("pagerank") * F.col("share")).alias("got"))
        step = materialize(ranks.join(received, "node", "left").fillna(0.0, ["got"]))
        total, got, change = step.agg(
            F.sum("pagerank"), F.sum("got"), F.sum(F.abs(F.col("pagerank") - F.col("before")))
        ).first()
        if change <= enough:
            return step.select("node", (F.col("pagerank") / total).alias("pagerank"))
        # What wasn't passed along edges belongs to nodes without any and goes to all alike.
        everyone = (1 - damping + damping * (total - got)) / n
        ranks = step.select("node", (F.col("got") * damping + everyone).alias("pagerank"), F.col("pagerank").alias("before"))
