"""Hops and betweenness against a plain search, on small graphs made for these tests."""

import random
from collections import defaultdict, deque

from skyroutes.operators import paths
from skyroutes.operators.graph import Graph, graph_vertices


def graph_of(spark, edges):
    table = spark.createDataFrame(edges, "src string, dst string")
    return Graph(graph_vertices(table), table)


def plain(edges):
    """Hops of every pair, and betweenness by counting the ways of every pair through every airport."""
    onwards = defaultdict(set)
    for a, b in edges:
        onwards[a].add(b)
    names = sorted({x for edge in edges for x in edge})
    hops, ways = {}, {}
    for start in names:
        hops[start, start], ways[start, start] = 0, 1
        waiting = deque([start])
        while waiting:
            here = waiting.popleft()
            for there in onwards[here]:
                if (start, there) not in hops:
                    hops[start, there], ways[start, there] = hops[start, here] + 1, 0
                    waiting.append(there)
                if hops[start, there] == hops[start, here] + 1:
                    ways[start, there] += ways[start, here]
    through = {v: sum(ways[s, v] * ways[v, t] / ways[s, t] for s, t in hops
                      if len({s, t, v}) == 3 and (s, v) in hops and (v, t) in hops and hops[s, v] + hops[v, t] == hops[s, t])
               for v in names}
    return {(s, t): n for (s, t), n in hops.items() if s != t}, through


def check(spark, edges):
    hops, through = plain(edges)
    g = graph_of(spark, edges)
    assert {(r.src, r.dst): r.hops for r in paths.hops(g).collect()} == hops
    found = {r.id: r.betweenness for r in paths.betweenness(g).collect()}
    assert found.keys() == through.keys() and all(abs(found[v] - through[v]) < 1e-9 for v in through)
    assert abs(sum(found.values()) - sum(n - 1 for n in hops.values())) < 1e-6


def test_a_chain_with_two_equal_ways(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("a", "b"), ("e", "e")]
    check(spark, edges)
    found = {r.id: r.betweenness for r in paths.betweenness(graph_of(spark, edges)).collect()}
    assert found == {"a": 0.0, "b": 1.0, "c": 1.0, "d": 3.0, "e": 0.0}


def test_random_graphs(spark):
    pick = random.Random(9)
    check(spark, [(f"x{pick.randrange(25)}", f"x{pick.randrange(25)}") for _ in range(45)])


def test_a_graph_without_routes(spark):
    g = graph_of(spark, [("a", "a")])
    assert paths.hops(g).count() == 0
    assert [tuple(r) for r in paths.betweenness(g).collect()] == [("a", 0.0)]
