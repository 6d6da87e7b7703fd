"""Connected components of an undirected graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.operators.lineage import materialize

#: Links that one task of a round handles.
LINKS_PER_TASK = 500_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id that has a link to another.

    Each round points every id at its smallest linked id, follows the pointers
    to their ends, and keeps only the links that still join two different
    ends. Every id but a local minimum is merged in a round, so few rounds
    are needed; loop state is checkpointed, and the driver sees counts only.
    """
    def between(edges: DataFrame, one: str, other: str) -> DataFrame:
        return (edges.select(F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))
                .where("low < high").distinct())

    edges = materialize(between(links, a, b))
    tasks = -(-edges.count() // LINKS_PER_TASK) or 1

    def settled(state: DataFrame) -> DataFrame:
        return materialize(state.coalesce(tasks))

    found = None
    while not edges.isEmpty():
        ends = settled(edges.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("component")))
        open_edges = edges.join(ends, edges.high == ends.id).where("low != component").select("low", "high")
        while True:
            further = ends.select(F.col("id").alias("component"), F.col("component").alias("next"))
            jumped = settled(ends.join(further, "component", "left")
                                 .select("id", F.coalesce("next", "component").alias("component"),
                                         F.col("next").isNotNull().alias("moved")))
            ends = jumped.select("id", "component")
            if jumped.where("moved").isEmpty():
                break
        if found is None:
            found = ends
        else:
            next_end = ends.select(F.col("id").alias("component"), F.col("component").alias("next"))
            found = settled(found.join(next_end, "component", "left")
                                .select("id", F.coalesce("next", "component").alias("component"))
                                .unionByName(ends.join(found.select("id"), "id", "left_anti")))
        low, high = (ends.select(F.col("id").alias(side), F.col("component").alias(f"{side}_end"))
                     for side in ("low", "high"))
        edges = settled(between(open_edges.join(low, "low", "left").join(high, "high")
                                    .select(F.coalesce("low_end", "low").alias("one"), "high_end"), "one", "high_end"))
    if found is None:
        return edges.select(F.col("low").alias("id"), F.col("high").alias("component"))
    return found
