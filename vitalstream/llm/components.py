"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b bigint): the smallest node reachable.

    Each round lets every node follow its first neighbour and then contracts the
    edges, which shrink by a constant share a round.  Nodes are ordered by id at
    first, which finishes stars at once, and by hash later, so that no long chain
    of growing ids slows the contraction.  An empty table gives no rows.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        order = F.col("b") if not steps else F.xxhash64("b")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # A node is its own neighbour, which the row made from each edge's end adds.
        near = both.select("a", F.explode(F.array("a", "b")).alias("b"))
        step = stored(near.groupBy("a").agg(F.min_by("b", F.struct(order, "b")).alias("next")), "component-step")
        moved = (
            edges.join(step, "a").select(F.col("next").alias("a"), F.col("b").alias("old"))
            .join(step.select(F.col("a").alias("old"), F.col("next").alias("b")), "old").select("a", "b")
        )
        edges = stored(moved.where("a <> b").distinct(), "edges")
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps[-1]
    for step in reversed(steps[:-1]):
        later = roots.select(F.col("a").alias("next"), F.col("next").alias("root"))
        roots = step.join(later, "next", "left").select("a", F.coalesce("root", "next").alias("next"))
    if len(steps) == 1:
        return roots.select(F.col("a").alias("node"), F.col("next").alias("component"))
    roots = stored(roots, "component-roots")
    least = stored(roots.groupBy("next").agg(F.min("a").alias("component")), "component-least")
    return roots.join(least, "next").select(F.col("a").alias("node"), "component")
