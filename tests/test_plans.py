"""Plan checks: no Python in the plans, no cartesian products, pushdown and pruning reach the scan."""

import pytest

from skyroutes.plans import flight_queries as fq
from skyroutes.plans import graph_queries as gq

LAZY_QUERIES = [
    fq.top_routes, fq.flights_by_month, fq.yearly_flights_by_month, fq.airport_monthly_traffic,
    fq.busiest_airport_by_year_month, fq.monthly_share_leader, fq.monthly_max_inverse_share_dest,
    fq.monthly_min_distance_airport, fq.monthly_progression, fq.route_reciprocity, fq.unknown_airports,
    fq.isolated_airports, fq.weekly_exact_routes, fq.weekly_last_route, fq.current_flights_by_month,
    fq.raw_flights_by_month, fq.approx_distinct_routes_per_airport, fq.approx_distance_quantiles,
    gq.graph_edges, gq.airports_list, gq.airport_count, gq.in_degrees, gq.degree_ratio, gq.long_flights,
    gq.source_sink_airports, gq.top_airports_by_degree,
    
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    """The plan as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_plan_stays_in_the_jvm(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    for bad in FORBIDDEN:
        assert bad not in plan, bad


def test_graph_edges_push_filters_and_prune_columns(spark, sf0001):
    plan = plan_text(gq.long_flights(spark, sf0001))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    for f in ("IsNotNull(Origin)", "IsNotNull(Dest)", "GreaterThan(Distance,500)"):
        assert f in pushed, pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "TailNum" not in read_schema and "load_ts" not in read_schema
    assert "Origin" in read_schema and "Distance" in read_schema


def test_monthly_leader_is_an_aggregation_not_a_window(spark, sf0001):
    plan = plan_text(fq.monthly_share_leader(spark, sf0001))
    assert "Window" not in plan
