"""Operators: functions from DataFrames to lazy DataFrames.

* ``traffic``: route, monthly and weekly flight statistics.
* ``graph``: the airport graph, degrees, edge filters.
* ``algorithms``: PageRank, label propagation, strongly connected components.
* ``triangles``: time-ordered flight triangles.
* ``text``: line, token and word statistics.
* ``approx``: sketch-based distinct counts and quantiles.
"""
