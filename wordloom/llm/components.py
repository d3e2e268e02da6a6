"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.storage import stored


def _to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to its smallest neighbour.

    With ``only_larger`` just the neighbours above ``a`` move, which keeps every
    node linked to something smaller.
    """
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = edges.join(smallest, "a")
    if only_larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = smallest.select("a", F.col("low").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, both integers).

    A component is named by its smallest node.  Large-star and small-star steps
    alternate until every node points straight at its component's smallest
    node; the number of steps grows with the logarithm of the longest path.  The
    edges of a step never outnumber those of the step before by more than the
    nodes, so a component with a third of all nodes stays linear in size.
    Null ends and self-links are ignored; no edges give no rows.
    """
    edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both, only_larger=True)
        edges = stored(_to_smallest(large, only_larger=False), "components")
