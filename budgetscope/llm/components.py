"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetscope.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node that has an edge to another one, with the smallest node it can reach.

    ``edges`` has two long columns, ``a`` and ``b``; direction and repeats
    don't matter, nulls and loops are left out.  Returns ``node`` and
    ``component``.

    The rounds alternate two steps until nothing changes: every node hands the
    smallest of its neighbours to its larger neighbours, then to its smaller
    ones.  Their number grows with the logarithm of the longest chain.  No step
    gathers the neighbours of a node: a minimum is taken before the shuffle and
    joined back.
    """
    graph = written(_down(edges, "a", "b"), "edges")
    before = None
    while True:
        both = graph.union(graph.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = _down(both.where("b > a").join(least, "a"), "b", "least")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        graph = written(_down(smaller.select("b", "least").union(smaller.select("a", "least")), "b", "least"), "edges")
        now = graph.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _down(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct edges from the larger node to the smaller one."""
    return edges.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")) \
        .where("a > b").distinct()
