"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.operators.reuse import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (columns ``a``, ``b``) with its component.

    Returns ``node`` and ``component``, the smallest node reachable, for every
    node with a link to another one.  Links may repeat, point either way or
    join a node to itself; rows with a NULL end are ignored.  An empty table
    gives an empty result.

    Each round hangs the larger neighbours of every node, then its smaller
    ones, under the smallest neighbour, until all components are stars.  The
    number of rounds grows with the logarithm of the number of nodes.  Every
    round is written to the shared checkpoint folder, so a lost executor costs
    no earlier round.  A node with very many links never gathers them in one
    task: minima are combined before the shuffle, and the joins can be split.
    """
    edges = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        large = materialize(large)
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        edges = materialize(small)
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    inner = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return inner.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
