"""Iterative graph algorithms as DataFrame loops: PageRank, label propagation and
strongly connected components.

All three work on the collapsed edge list ``(group..., src, dst, w)``, whose
size is bounded by the number of routes rather than the number of flights.
Loop state is checkpointed every few rounds (``lineage.materialize``), so
plans stay a few rounds deep and a lost executor costs at most those rounds.
Only counts reach the driver, to test convergence; the graph itself never
does.

With ``Graph.group_cols`` set, one run handles every group's graph at once
(for example one PageRank per month): the group columns simply join the key
of every join and aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.operators.graph import Graph, weighted_edges
from skyroutes.operators.lineage import materialize


def pagerank(g: Graph, reset_probability: float = 0.15, iterations: int = 10,
             checkpoint_interval: int = 5) -> DataFrame:
    """PageRank after a fixed number of synchronous rounds: ``group..., id, pagerank``.

    Every rank starts at 1.0. Each round sets
    ``r(v) = p + (1 - p) * sum_u r(u) * w(u, v) / out(u)`` with ``w`` the
    number of flights from u to v and ``out(u)`` all flights leaving u. Rank
    held by a vertex without departures is not passed on. After the last
    round the ranks of each graph are scaled to sum to its vertex count.
    The ranks are checkpointed every ``checkpoint_interval`` rounds.
    """
    gc = list(g.group_cols)
    p = float(reset_probability)
    w = weighted_edges(g)
    out_w = w.groupBy(*gc, "src").agg(F.sum("w").alias("out_w"))
    transitions = materialize(
        w.join(out_w, gc + ["src"]).select(*gc, "src", "dst", (F.col("w") / F.col("out_w")).alias("share")))
    vertices = materialize(g.vertices.select(*gc, "id"))
    zero = vertices.select(*gc, "id", F.lit(0.0).alias("c"))
    ranks = vertices.select(*gc, "id", F.lit(1.0).alias("rank"))
    for i in range(1, iterations + 1):
        sent = (transitions.join(ranks.withColumnRenamed("id", "src"), gc + ["src"])
                .select(*gc, F.col("dst").alias("id"), (F.col("rank") * F.col("share")).alias("c")))
        ranks = (sent.unionByName(zero).groupBy(*gc, "id")
                 .agg((F.lit(p) + F.lit(1.0 - p) * F.sum("c")).alias("rank")))
        if i % checkpoint_interval == 0 or i == iterations:
            ranks = materialize(ranks)
    if gc:
        totals = ranks.groupBy(*gc).agg(F.sum("rank").alias("_total"), F.count(F.lit(1)).alias("_n"))
        return ranks.join(totals, gc).select(
            *gc, "id", (F.col("rank") * F.col("_n") / F.col("_total")).alias("pagerank"))
    total, n = ranks.agg(F.sum("rank"), F.count(F.lit(1))).first()
    factor = (n / total) if total else 1.0
    return ranks.select("id", (F.col("rank") * F.lit(factor)).alias("pagerank"))


def label_propagation(g: Graph, rounds: int = 5, checkpoint_interval: int = 5) -> DataFrame:
    """Communities by synchronous label voting: ``group..., id, label``.

    Labels start as the vertex ids. In each round every flight gives each of
    its ends one vote for the other end's label of the previous round,
    ignoring direction (a self-loop gives its vertex two votes for its own
    label). The label with most votes wins, ties to the smallest label. The
    labels need not converge, so the round count is part of the result.
    The labels are checkpointed every ``checkpoint_interval`` rounds.
    """
    gc = list(g.group_cols)
    w = weighted_edges(g)
    # One "vote" row per (receiver, sender), both directions, weighted by flights.
    votes_in = materialize(
        w.select(*gc, F.col("dst").alias("receiver"), F.col("src").alias("sender"), "w")
        .unionByName(w.select(*gc, F.col("src").alias("receiver"), F.col("dst").alias("sender"), "w"))
        .groupBy(*gc, "receiver", "sender").agg(F.sum("w").alias("w")))
    # Every vertex with an edge receives votes in every round, so each round's
    # labels come from its votes alone and the previous labels are read once
    # per round; vertices without edges keep their own id.
    labels = votes_in.select(*gc, F.col("receiver").alias("id")).distinct() \
        .select(*gc, "id", F.col("id").alias("label"))
    for i in range(1, rounds + 1):
        tally = (votes_in.join(labels.select(*gc, F.col("id").alias("sender"), "label"), gc + ["sender"])
                 .groupBy(*gc, "receiver", "label").agg(F.sum("w").alias("votes")))
        labels = (tally.groupBy(*gc, F.col("receiver").alias("id"))
                  .agg(F.min(F.struct((-F.col("votes")).alias("nv"), F.col("label").alias("l")))
                       .getField("l").alias("label")))
        if i % checkpoint_interval == 0 or i == rounds:
            labels = materialize(labels)
    isolated = g.vertices.select(*gc, "id").join(labels.select(*gc, "id"), gc + ["id"], "left_anti")
    return labels.unionByName(isolated.select(*gc, "id", F.col("id").alias("label")))


def _restrict(edges: DataFrame, vertices: DataFrame, gc: list[str]) -> DataFrame:
    """Edges whose both ends are still in ``vertices``."""
    vs = vertices.select(*gc, F.col("id").alias("src"))
    vd = vertices.select(*gc, F.col("id").alias("dst"))
    return edges.join(vs, gc + ["src"], "left_semi").join(vd, gc + ["dst"], "left_semi")


def strongly_connected_components(g: Graph) -> DataFrame:
    """Strongly connected components: ``group..., id, component``.

    ``component`` is the smallest id of the vertex's component. Each outer
    round first trims, to a fixpoint, vertices without incoming or outgoing
    edges (each is its own component), then colours every vertex with the
    smallest id that reaches it and walks edges backwards from each colour's
    root within the colour; the vertices reached form the root's component.

    Each step of the inner loops is one checkpointed frame that carries a
    "changed" flag, so a step costs one job plus an emptiness probe.
    """
    gc = list(g.group_cols)
    key = gc + ["id"]
    # Self-loops never change a component; without them trimming removes more.
    edges = materialize(g.edges.where(F.col("src") != F.col("dst")).select(*gc, "src", "dst").distinct())
    remaining = materialize(g.vertices.select(*key))
    n_remaining = remaining.count()
    found: list[DataFrame] = []

    while n_remaining > 0:
        # Trim to a fixpoint.
        while n_remaining > 0:
            keep = materialize(remaining
                               .join(edges.select(*gc, F.col("src").alias("id")), key, "left_semi")
                               .join(edges.select(*gc, F.col("dst").alias("id")), key, "left_semi"))
            n_keep = keep.count()
            if n_keep == n_remaining:
                break
            found.append(remaining.join(keep, key, "left_anti").select(*key, F.col("id").alias("component")))
            remaining, n_remaining = keep, n_keep
            edges = materialize(_restrict(edges, remaining, gc))
        if n_remaining == 0:
            break
        # Colour: the smallest id that reaches each vertex.
        colour = remaining.select(*key, F.col("id").alias("colour"), F.lit(True).alias("changed"))
        while True:
            offers = (edges.join(colour.where("changed").select(*gc, F.col("id").alias("src"),
                                                                F.col("colour").alias("offer")), gc + ["src"])
                      .groupBy(*gc, F.col("dst").alias("id")).agg(F.min("offer").alias("offer")))
            colour = materialize(
                colour.join(offers, key, "left")
                .select(*key, F.least(F.col("colour"), F.coalesce(F.col("offer"), F.col("colour"))).alias("colour"),
                        F.coalesce(F.col("offer") < F.col("colour"), F.lit(False)).alias("changed")))
            if colour.where("changed").isEmpty():
                break
        colour = colour.drop("changed")
        # Walk backwards from each root within its colour.
        members = materialize(colour.where(F.col("id") == F.col("colour")).withColumn("fresh", F.lit(True)))
        while True:
            reached = (edges.join(members.where("fresh").select(*gc, F.col("id").alias("dst"),
                                                                F.col("colour").alias("c")), gc + ["dst"])
                       .select(*gc, F.col("src").alias("id"), "c")
                       .join(colour, key).where(F.col("colour") == F.col("c"))
                       .select(*key, "colour").distinct()
                       .join(members, key, "left_anti"))
            members = materialize(members.withColumn("fresh", F.lit(False))
                                  .unionByName(reached.withColumn("fresh", F.lit(True))))
            if members.where("fresh").isEmpty():
                break
        found.append(members.select(*key, F.col("colour").alias("component")))
        remaining = materialize(remaining.join(members, key, "left_anti"))
        n_remaining = remaining.count()
        edges = materialize(_restrict(edges, remaining, gc))
    found.append(remaining.select(*key, F.col("id").alias("component")))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
