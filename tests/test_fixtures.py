"""Hand-made fixtures with expected values worked out by hand.

The flight fixture has parallel flights, a self-loop (DEN), an airport with
only departures (HNL), one with only arrivals (SJC), ties, and a date that
falls in ISO week 1 of the next year.
"""

import os
import tempfile

import pytest

from skyroutes.operators import algorithms, graph

FLIGHTS_CSV = """Year,Month,DayofMonth,DayOfWeek,Origin,Dest,Distance
2007,1,1,1,ATL,BOS,946
2007,1,2,2,ATL,BOS,946
2007,1,3,3,BOS,ORD,867
2007,1,4,4,ORD,ATL,606
2007,1,5,5,HNL,ATL,4502
2007,1,8,1,ATL,BOS,946
2007,1,9,2,ATL,BOS,946
2007,1,10,3,BOS,ORD,867
2007,1,11,4,ORD,ATL,606
2007,1,12,5,ORD,ATL,606
2007,2,5,1,ORD,DEN,888
2007,2,6,2,DEN,SFO,967
2007,2,7,3,SFO,DEN,967
2007,2,8,4,DEN,DEN,0
2007,2,9,5,SFO,SJC,30
2007,2,10,6,SFO,DEN,967
2007,12,31,1,BOS,ORD,867
"""


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _int_graph(spark, pairs):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    return graph.Graph(graph.graph_vertices(edges), edges)


def test_chain_of_components_is_fully_resolved(spark):
    pairs = []
    for k in range(0, 12, 2):
        pairs += [(k, k + 1), (k + 1, k)]
    pairs += [(k, k + 1) for k in range(1, 10, 2)]
    g = _int_graph(spark, pairs)
    full = dict(rows(algorithms.strongly_connected_components(g), "id", "component"))
    assert full == {v: v - v % 2 for v in range(12)}


def test_label_propagation_oscillates(spark):
    g = _int_graph(spark, [(0, 1)])
    assert dict(rows(algorithms.label_propagation(g, 4), "id", "label")) == {0: 0, 1: 1}
    assert dict(rows(algorithms.label_propagation(g, 5), "id", "label")) == {0: 1, 1: 0}


# Made-up lines for the test: empty, spaces only, doubled and trailing spaces,
# a tab, punctuation, digits and accents.
TEXT_LINES = ["", "   ", "a b", " a  b  ", "a\tb", "¡Dulcinea, DULCINEA! dulcinea's",
              "Dulcinea-Toboso Dul3cinea", "señor Señor senor 1605"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(1, i + 1, s) for i, s in enumerate(TEXT_LINES)]
    return spark.createDataFrame(rows, "book_id long, line_no long, line string")
