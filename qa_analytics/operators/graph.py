"""Connected components over an edge table, as iterated DataFrame joins.

Each round every node joins the neighbour (or itself) that comes first in a
random order drawn anew for the round, and the edges are rewritten between what
is left. Long chains and dense groups both shrink by a constant factor a round,
and edges inside a finished group disappear, so later rounds read ever less.
Edges and labels are written to the shared checkpoint folder every round: lineage
stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qa_analytics.sources.storage import checkpoint_root


def _drawn(node: str, round_no: int) -> Column:
    """The node with its place in the random order of a round."""
    return F.struct(F.xxhash64(F.lit(round_no), F.col(node)).alias("place"), F.col(node).alias("node"))


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``edges(src, dst)`` -> ``(node, component)`` with component = smallest node of its component.

    Rounds continue until no edge is left, so the result is always exact. With
    ``max_rounds`` the job fails rather than return labels that have not settled.
    A node whose only edges lead to itself is not returned.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
        F.struct(F.col("dst").alias("a"), F.col("src").alias("b")),
    )).alias("e")).select("e.a", "e.b")
    left = both.where(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = None
    rounds = 0
    while labels is None or not left.isEmpty():
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
        rounds += 1
        joins = left.groupBy("a").agg(F.min(_drawn("b", rounds)).alias("first")).select(
            "a", F.least("first", _drawn("a", rounds))["node"].alias("to")
        ).checkpoint()
        if labels is None:
            labels = joins.select(F.col("a").alias("node"), F.col("to").alias("label"))
        else:
            moved = joins.withColumnRenamed("a", "label")
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("to", "label").alias("label"))
            labels = labels.checkpoint()
        left = (
            left.join(joins, "a").select(F.col("to").alias("from"), F.col("b").alias("a")).join(joins, "a")
            .select(F.col("from").alias("a"), F.col("to").alias("b"))
            .where(F.col("a") != F.col("b")).distinct().checkpoint()
        )
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def star_edges(members: DataFrame, group: list[str], node: str) -> DataFrame:
    """Link every member of a group to the group's smallest member: connectivity without all pairs."""
    hub = members.groupBy(*group).agg(F.min(node).alias("_hub"))
    return members.join(hub, group).where(F.col(node) != F.col("_hub")).select(
        F.col(node).alias("src"), F.col("_hub").alias("dst")
    ).distinct()
