"""Shortest ways between all pairs of airports.

All sources search at once: a frontier of (source, airport) pairs moves on by
one flight per round, so the number of rounds is the longest of all shortest
ways. Every round is checkpointed; the driver only learns whether it is empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.operators.graph import Graph
from skyroutes.operators.lineage import materialize


def _rounds(routes: DataFrame) -> list[DataFrame]:
    """Per number of hops, the pairs first joined by so many: ``src, dst, hops, ways``."""
    onwards = routes.select(F.col("src").alias("dst"), F.col("dst").alias("next"))
    found = [materialize(routes.withColumns({"hops": F.lit(1), "ways": F.lit(1.0)}))]
    while not found[-1].isEmpty():
        known = reduce(DataFrame.unionByName, found).select("src", "dst")
        further = (found[-1].join(onwards, "dst").where("src != next").groupBy("src", F.col("next").alias("dst"))
                   .agg(F.sum("ways").alias("ways")))
        found.append(materialize(further.join(known, ["src", "dst"], "left_anti")
                                 .select("src", "dst", F.lit(len(found) + 1).alias("hops"), "ways")))
    return found


def _routes(g: Graph) -> DataFrame:
    return materialize(g.edges.where("src != dst").select("src", "dst").distinct())


def hops(g: Graph) -> DataFrame:
    """``src, dst, hops``: the fewest flights from every airport to each other one that it can reach."""
    return reduce(DataFrame.unionByName, _rounds(_routes(g))).select("src", "dst", "hops")


def betweenness(g: Graph) -> DataFrame:
    """``id, betweenness``: over all pairs of other airports, the share of their shortest ways through ``id``.

    After the search the rounds are walked backwards: what the ways through an
    airport are worth is passed on to the airports right before it, in
    proportion to the number of shortest ways that lead there.
    """
    routes = _routes(g)
    rounds = _rounds(routes)
    before = routes.select(F.col("src").alias("via"), "dst")
    worth = [rounds[-1].select("src", "dst", "ways", F.lit(0.0).alias("worth"))]
    for nearer in rounds[-2::-1]:
        passed = (worth[-1].select("src", "dst", ((1 + F.col("worth")) / F.col("ways")).alias("each")).join(before, "dst")
                  .groupBy("src", F.col("via").alias("dst")).agg(F.sum("each").alias("each")))
        worth.append(materialize(nearer.join(passed, ["src", "dst"], "left").select(
            "src", "dst", "ways", F.coalesce(F.col("ways") * F.col("each"), F.lit(0.0)).alias("worth"))))
    total = reduce(DataFrame.unionByName, worth).groupBy(F.col("dst").alias("id")).agg(F.sum("worth").alias("betweenness"))
    return g.vertices.join(total, "id", "left").select("id", F.coalesce("betweenness", F.lit(0.0)).alias("betweenness"))
