"""Flights with unknown airports, and routes with very many flights, on rows made up for these tests."""

from skyroutes.operators import traffic
from skyroutes.operators.graph import Graph, graph_vertices

SCHEMA = "Year int, Month int, DayofMonth int, Origin string, Dest string"


def test_unknown_ends_are_no_route_but_count_for_the_month(spark):
    rows = [(2007, 1, 1, "AAA", "BBB")] + [(2007, 1, 1, None, "BBB")] * 3 + [(2007, 1, 1, "AAA", None)] * 2
    flights = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in traffic.top_routes(flights).collect()] == [("AAA", "BBB", 1)]
    assert [tuple(r) for r in traffic.weekly_route_weeks(flights, 1).collect()] == [("AAA", "BBB", 1)]
    assert traffic.weekly_route_weeks(flights, 3).count() == 0
    share = traffic.monthly_airport_leader(flights, metric="share").first()
    assert (share.airport, share.share) == ("AAA", 0.5)
