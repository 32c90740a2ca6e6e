"""Connected components of an undirected graph held as DataFrames.

In each round every linked node steps to the neighbour of the smallest hash, or stays
if its own is smaller, and the links are redrawn between the nodes that were stepped
to. That leaves out about half of them or more, whatever the graph looks like, so all
rounds together cost little more than the first, and their number grows with the
logarithm of the nodes. When no link is left, the steps are followed backwards from the
last round to the first, and every group takes the name of its smallest node.

A node with a huge number of links, or a group that holds half of all nodes, is a hot
key in the joins; these go through :mod:`cardlake.operators.lookup`. All aggregates
combine map-side. Each round's tables are written to the shared folder, which cuts the
lineage and lets a lost executor recompute at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.operators.lookup import hot_keys, lookup, shuffled


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _one_way(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, each in one direction only."""
    return links.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def _steps(links: DataFrame) -> DataFrame:
    """(node, to): where every linked node steps."""
    def ranked(node: str):
        return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))

    nearest = _both_ways(links).groupBy("src").agg(F.min(ranked("dst")).alias("next"))
    return nearest.select(F.col("src").alias("node"), F.least("next", ranked("src")).getField("node").alias("to"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (any
    direction, repeats allowed); edge ends that are not nodes are ignored.
    """
    storage.shared_root(nodes.sparkSession)
    nodes = nodes.select("node").distinct()
    links = storage.materialize(
        _one_way(edges).join(shuffled(nodes.withColumnRenamed("node", "src")), "src", "left_semi")
        .join(shuffled(nodes.withColumnRenamed("node", "dst")), "dst", "left_semi").select("src", "dst"), "graph-links")
    rounds = []
    while not links.isEmpty():
        steps = storage.materialize(_steps(links), "graph-steps")
        rounds.append(steps)
        moved = links
        for end in ("src", "dst"):
            there = steps.select(F.col("node").alias(end), F.col("to").alias("new"))
            moved = lookup(moved, there, end, hot_keys(links, end)).drop(end).withColumnRenamed("new", end)
        links = storage.materialize(_one_way(moved), "graph-links")
    if not rounds:
        return nodes.select("node", F.col("node").alias("component"))

    roots = rounds.pop().select("node", F.col("to").alias("root"))
    while rounds:
        steps = rounds.pop()
        # Nodes that had no link left in the next round stayed where they were.
        onward = steps.select("to").distinct().withColumnRenamed("to", "node").join(shuffled(roots), "node", "left").select(
            F.col("node").alias("to"), F.coalesce("root", "node").alias("root"))
        roots = storage.materialize(lookup(steps, onward, "to", hot_keys(steps, "to")).select("node", "root"), "graph-roots")
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    named = lookup(roots, names, "root", hot_keys(roots, "root")).select("node", "component")
    return nodes.join(shuffled(named), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
