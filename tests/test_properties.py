"""Randomised checks of the graph operators against brute force on small graphs,
and of the sketches against exact answers on the sf0.01 tables."""

import itertools
import math
import os

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyroutes.operators import algorithms, approx, graph, traffic
from skyroutes.plans.tables import flights

NODES = ["A", "B", "C", "D", "E", "F"]

edge_lists = st.lists(
    st.tuples(st.sampled_from(NODES), st.sampled_from(NODES), st.integers(min_value=1, max_value=6)),
    min_size=1, max_size=18)

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def make_graph(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string, date int")
    return graph.Graph(graph.graph_vertices(df), df)


def reach(edges):
    nodes = {u for u, _, _ in edges} | {v for _, v, _ in edges}
    out = {n: set() for n in nodes}
    for u, v, _ in edges:
        out[u].add(v)
    closure = {}
    for n in nodes:
        seen, todo = {n}, [n]
        while todo:
            for m in out[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        closure[n] = seen
    return closure


@SLOW
@given(edge_lists)
def test_components_equal_mutual_reachability(spark, edges):
    closure = reach(edges)
    expected = {n: min(m for m in closure[n] if n in closure[m]) for n in closure}
    got = {r.id: r.component for r in algorithms.strongly_connected_components(make_graph(spark, edges)).collect()}
    assert got == expected


@SLOW
@given(edge_lists)
def test_pagerank_equals_power_iteration(spark, edges):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    out = {n: 0 for n in nodes}
    for u, _, _ in edges:
        out[u] += 1
    rank = {n: 1.0 for n in nodes}
    for _ in range(10):
        nxt = {n: 0.0 for n in nodes}
        for u, v, _ in edges:
            nxt[v] += rank[u] / out[u]
        rank = {n: 0.15 + 0.85 * nxt[n] for n in nodes}
    scale = len(nodes) / sum(rank.values())
    got = {r.id: r.pagerank for r in algorithms.pagerank(make_graph(spark, edges)).collect()}
    assert got == pytest.approx({n: rank[n] * scale for n in nodes}, rel=1e-9)


@SLOW
@given(edge_lists)
def test_label_propagation_equals_synchronous_votes(spark, edges):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    label = {n: n for n in nodes}
    for _ in range(5):
        votes = {n: {} for n in nodes}
        for u, v, _ in edges:
            votes[v][label[u]] = votes[v].get(label[u], 0) + 1
            votes[u][label[v]] = votes[u].get(label[v], 0) + 1
        label = {n: (min(votes[n].items(), key=lambda kv: (-kv[1], kv[0]))[0] if votes[n] else label[n])
                 for n in nodes}
    got = {r.id: r.label for r in algorithms.label_propagation(make_graph(spark, edges)).collect()}
    assert got == label


@SLOW
@given(edge_lists)
def test_degrees_sum_to_edge_count(spark, edges):
    g = make_graph(spark, edges)
    assert sum(r.in_degree for r in graph.in_degrees(g).collect()) == len(edges)
    assert sum(r.out_degree for r in graph.out_degrees(g).collect()) == len(edges)
    assert sum(r.degree for r in graph.total_degrees(g).collect()) == 2 * len(edges)


def test_repartitioning_changes_no_result(spark, sf001):
    df = flights(spark, sf001)
    g1 = graph.build_graph(df)
    g2 = graph.build_graph(df.repartition(13, "Dest"))
    a = sorted(tuple(r) for r in algorithms.label_propagation(g1).collect())
    b = sorted(tuple(r) for r in algorithms.label_propagation(g2).collect())
    assert a == b


def _exact(sf_dir, sql):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW flights AS SELECT * FROM read_parquet('{os.path.join(sf_dir, 'flights.parquet')}')")
    return con.sql(sql).fetchall()


def test_distinct_destinations_within_bounds(spark, sf001):
    exact = dict(_exact(sf001, "SELECT Origin, count(DISTINCT Dest) FROM flights WHERE Dest IS NOT NULL GROUP BY 1"))
    got = {r.airport: r.est_destinations for r in approx.approx_distinct_destinations(flights(spark, sf001)).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 10:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


def test_distance_quantiles_within_rank_error(spark, sf001):
    values = {}
    for month, d in _exact(sf001, "SELECT Month, Distance FROM flights WHERE Distance IS NOT NULL ORDER BY 1, 2"):
        values.setdefault(month, []).append(d)
    got = approx.approx_distance_quantiles(flights(spark, sf001)).collect()
    assert {r.month for r in got} == set(values)
    for r in got:
        ds = values[r.month]
        m = len(ds)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks, (r.month, q, v)
            assert min(abs(k - q * m) for k in ranks) <= 0.01 * m + 1, (r.month, q, v)


def test_counts_add_up_on_the_flight_table(spark, sf001):
    df = flights(spark, sf001)
    n = df.count()
    assert traffic.monthly_progression(df).agg(F.sum("flights")).first()[0] == 2 * n
    assert traffic.flights_by_month(df).agg(F.sum("flights")).first()[0] == n
    assert traffic.airport_monthly_traffic(df).agg(F.sum("movements")).first()[0] == 2 * n
    g = graph.build_graph(df)
    edges = graph.edge_count(g).first().n
    assert graph.in_degrees(g).agg(F.sum("in_degree")).first()[0] == edges
    assert graph.out_degrees(g).agg(F.sum("out_degree")).first()[0] == edges
    ranks = algorithms.pagerank(g).agg(F.sum("pagerank"), F.count(F.lit(1))).first()
    assert ranks[0] == pytest.approx(ranks[1])
