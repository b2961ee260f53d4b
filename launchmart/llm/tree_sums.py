"""Totals over every subtree of a forest, by parallel tree contraction.

Each round rakes the leaves, whose totals are known, into their parents and then
compresses the chains of nodes that have one child left: a chain becomes its top node.
After compressing, every inner node has two children or more, so a round removes at
least half of the nodes and the rounds grow with the logarithm of the tree's size,
however deep it is. The top of a chain is found by doubling: each node skips to where
its target points, so a chain of n nodes takes log2(n) joins.

Contracted nodes are then expanded again, last round first. A node's total is that of
its chain's top less what was gathered above the node.

All steps are joins and grouped sums of narrow rows. Children of one parent are summed
inside each map task before they are shuffled, so a node may have any number of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchmart.llm.tables import stored


def plus(value: str, more: str) -> Column:
    return (F.col(value) + F.coalesce(more, F.lit(0))).alias(value)


def rake(active: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """The leaves of ``active``, and the other nodes with their leaves' values added and the number of ``kids`` left."""
    kids = active.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    counted = stored(active.join(kids, "node", "left"), "tree-nodes")
    leaves = counted.where("kids is null")
    gathered = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("raked"), *[F.sum(v).alias(f"raked_{v}") for v in values])
    inner = counted.where("kids is not null").join(gathered, "node", "left")
    left = F.col("kids") - F.coalesce("raked", F.lit(0))
    return leaves.select("node", *values), stored(inner.select("node", "parent", *[plus(v, f"raked_{v}") for v in values], left.alias("kids")), "raked-nodes")


def chains(active: DataFrame, values: list[str]) -> DataFrame:
    """``node``, ``top`` and the values gathered ``above_`` it, for every only child: the top is the first node of its chain."""
    single = active.where("kids = 1").select(F.col("node").alias("top"), F.col("parent").alias("next"), *[F.col(v).alias(f"above_{v}") for v in values])
    child = active.select("node", F.col("parent").alias("top")).join(single, "top")
    # The search ends at a parent that isn't an only child itself.
    higher = single.select(F.col("top").alias("next"), F.lit(True).alias("open"))
    links = stored(child.join(higher, "next", "left").select("node", "top", *[f"above_{v}" for v in values], F.coalesce("open", F.lit(False)).alias("open")), "chain-links")
    while not links.where("open").isEmpty():
        ahead = links.select(F.col("node").alias("top"), F.col("top").alias("next"), F.col("open").alias("more"), *[F.col(f"above_{v}").alias(f"next_{v}") for v in values])
        moved = links.where("open").join(ahead, "top").select("node", F.col("next").alias("top"), *[plus(f"above_{v}", f"next_{v}") for v in values], F.col("more").alias("open"))
        links = stored(moved.union(links.where("not open")), "chain-links")
    return links.drop("open")


def compress(active: DataFrame, links: DataFrame, values: list[str]) -> DataFrame:
    """``active`` with every chain merged into its top node."""
    merged = active.join(links.select("node", "top"), "node").groupBy(F.col("top").alias("node")).agg(*[F.sum(v).alias(f"merged_{v}") for v in values])
    tops = links.select(F.col("node").alias("parent"), "top")
    rest = active.join(links.select("node"), "node", "left_anti").join(merged, "node", "left").join(tops, "parent", "left")
    return stored(rest.select("node", F.coalesce("top", "parent").alias("parent"), *[plus(v, f"merged_{v}") for v in values]), "compressed-nodes")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each of the ``values``, its sum over the node and all below it.

    ``tree`` has one row per ``node`` with its ``parent`` (null for a root) and integer
    ``values`` without nulls. An empty tree gives an empty result.
    """
    active, leaves, contracted = tree.select("node", "parent", *values), [], []
    while True:
        done, active = rake(active, values)
        leaves.append(done)
        if active.isEmpty():
            break
        links = chains(active, values)
        if not links.isEmpty():
            contracted.append(links)
            active = compress(active, links, values)
        else:
            active = active.drop("kids")
    totals = reduce(DataFrame.union, leaves)
    for links in reversed(contracted):
        above = totals.select(F.col("node").alias("top"), *values)
        below = links.join(above, "top").select("node", *[(F.col(v) - F.col(f"above_{v}")).alias(v) for v in values])
        totals = stored(totals.union(below), "subtree-sums")
    return totals
