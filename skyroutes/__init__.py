"""skyroutes: PySpark analytics for air-traffic and other origin-destination data.

Route, monthly and weekly traffic statistics; airport-graph analytics
(degrees, edge filters, time-ordered triangles, PageRank, strongly connected
components, label propagation); line, token and word counts over text; and
streaming versions of the running counts. Everything is expressed with
Spark DataFrame operations.
"""

__version__ = "0.1.0"
