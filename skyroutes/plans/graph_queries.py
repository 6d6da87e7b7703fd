"""Named airport-graph queries over a data folder.

The graph has one edge per flight with known ends and a real date, codes as
stored; see ``operators.graph``. The ``*_SQL`` constants state the results in
plain SQL (DuckDB dialect) for the tests; the iterative ones are unrolled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.operators import algorithms, graph, paths, triangles
from skyroutes.plans.tables import flights


def airport_graph(spark: SparkSession, data_dir: str, group_cols: tuple[str, ...] = ()) -> graph.Graph:
    """The airport graph of the flight table, optionally one graph per group of columns."""
    return graph.build_graph(flights(spark, data_dir), group_cols=group_cols)


def _per_period(spark: SparkSession, data_dir: str, **periods: str) -> graph.Graph:
    """One graph per period, with flight columns renamed to ``periods`` keys (e.g. year="Year")."""
    df = flights(spark, data_dir)
    for new, old in periods.items():
        df = df.withColumn(new, F.col(old))
    return graph.build_graph(df, group_cols=tuple(periods))


# Edges of the graph in SQL: flights with known ends and a real date.
GRAPH_EDGES_CTE = """
WITH dated AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS fd FROM flights),
edges AS (
  SELECT Origin AS src, Dest AS dst, CAST(dayofyear(fd) AS INTEGER) AS date, Distance, fd AS flight_date,
         Year AS year, Month AS month
  FROM dated WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND fd IS NOT NULL),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
"""


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph's edge list: one edge per flight with day of year, date and distance."""
    return airport_graph(spark, data_dir).edges


GRAPH_EDGES_SQL = GRAPH_EDGES_CTE + "SELECT src, dst, date, Distance, flight_date FROM edges"


def airports_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All airports of the graph."""
    return airport_graph(spark, data_dir).vertices


AIRPORTS_LIST_SQL = GRAPH_EDGES_CTE + "SELECT id FROM vertices"


def airport_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of airports in the graph."""
    return graph.vertex_count(airport_graph(spark, data_dir))


AIRPORT_COUNT_SQL = GRAPH_EDGES_CTE + "SELECT count(*) AS n FROM vertices"


def flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of flights (edges) in the graph, parallel ones included."""
    return graph.edge_count(airport_graph(spark, data_dir))


FLIGHT_COUNT_SQL = GRAPH_EDGES_CTE + "SELECT count(*) AS n FROM edges"


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per airport."""
    return graph.in_degrees(airport_graph(spark, data_dir))


IN_DEGREES_SQL = GRAPH_EDGES_CTE + "SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst"


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per airport."""
    return graph.out_degrees(airport_graph(spark, data_dir))


OUT_DEGREES_SQL = GRAPH_EDGES_CTE + "SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src"


def degree_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals divided by departures, for airports with both."""
    return graph.degree_ratio(airport_graph(spark, data_dir))


DEGREE_RATIO_SQL = GRAPH_EDGES_CTE + """
SELECT i.id, CAST(i.n AS DOUBLE) / o.n AS degree_ratio
FROM (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst) i
JOIN (SELECT src AS id, count(*) AS n FROM edges GROUP BY src) o USING (id)
"""


def long_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose distance is over 500 miles."""
    return graph.filter_edges(airport_graph(spark, data_dir), lambda d: d > 500)


LONG_FLIGHTS_SQL = GRAPH_EDGES_SQL + " WHERE Distance > 500"


def source_sink_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports that only send flights (source) or only receive them (sink)."""
    return graph.source_sink_vertices(airport_graph(spark, data_dir))


SOURCE_SINK_AIRPORTS_SQL = GRAPH_EDGES_CTE + """
SELECT id, 'source' AS kind FROM vertices
WHERE id IN (SELECT src FROM edges) AND id NOT IN (SELECT dst FROM edges)
UNION ALL
SELECT id, 'sink' FROM vertices
WHERE id IN (SELECT dst FROM edges) AND id NOT IN (SELECT src FROM edges)
"""


def top_airports_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airports with the most arrivals plus departures."""
    return graph.top_by_degree(airport_graph(spark, data_dir), k=10)


TOP_AIRPORTS_BY_DEGREE_SQL = GRAPH_EDGES_CTE + """,
deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id)
SELECT id, degree, CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank
FROM deg ORDER BY degree DESC, id LIMIT 10
"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every airport: ten rounds, reset probability 0.15."""
    return algorithms.pagerank(graph.collapse(airport_graph(spark, data_dir), keep=()), 0.15, 10)


def _pagerank_sql(groups: tuple[str, ...], rounds: int = 10, p: float = 0.15) -> str:
    """PageRank unrolled into one CTE per round (per group of ``groups``)."""
    gsel = "".join(f"{g}, " for g in groups)
    gon = "".join(f" AND t.{g} = r.{g}" for g in groups)
    gvon = "".join(f" AND v.{g} = s.{g}" for g in groups)
    sql = GRAPH_EDGES_CTE + f""",
gvert AS (SELECT DISTINCT {gsel}src AS id FROM edges UNION SELECT DISTINCT {gsel}dst FROM edges),
w AS (SELECT {gsel}src, dst, count(*) AS w FROM edges GROUP BY ALL),
outw AS (SELECT {gsel}src, sum(w) AS o FROM w GROUP BY ALL),
t AS (SELECT w.*, w.w / outw.o AS share FROM w JOIN outw USING ({gsel}src)),
r0 AS (SELECT {gsel}id, 1.0::DOUBLE AS rank FROM gvert)"""
    for i in range(1, rounds + 1):
        sql += f""",
s{i} AS (SELECT {''.join(f't.{g}, ' for g in groups)}t.dst AS id, sum(r.rank * t.share) AS c
         FROM t JOIN r{i - 1} r ON t.src = r.id{gon} GROUP BY ALL),
r{i} AS MATERIALIZED (SELECT {''.join(f'v.{g}, ' for g in groups)}v.id, {p} + {1 - p} * coalesce(s.c, 0.0) AS rank
         FROM gvert v LEFT JOIN s{i} s ON v.id = s.id{gvon})"""
    gby = ", ".join(groups)
    if groups:
        sql += f"""
SELECT {gsel}r.id, r.rank * tot.n / tot.total AS pagerank
FROM r{rounds} r JOIN (SELECT {gby}, sum(rank) AS total, count(*) AS n FROM r{rounds} GROUP BY {gby}) tot
  USING ({gby})"""
    else:
        sql += f"""
SELECT id, rank * (SELECT count(*) FROM r{rounds}) / (SELECT sum(rank) FROM r{rounds}) AS pagerank FROM r{rounds}"""
    return sql


PAGERANK_SQL = _pagerank_sql(())


def monthly_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank computed separately on each year-month's flight graph, all months in one run."""
    return algorithms.pagerank(
        graph.collapse(_per_period(spark, data_dir, year="Year", month="Month"), keep=()), 0.15, 10)


MONTHLY_PAGERANK_SQL = _pagerank_sql(("year", "month"))


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport communities after five synchronous rounds of label voting."""
    return algorithms.label_propagation(graph.collapse(airport_graph(spark, data_dir), keep=()), 5)


def _label_propagation_sql(rounds: int = 5) -> str:
    sql = GRAPH_EDGES_CTE + """,
w AS (SELECT src, dst, count(*) AS w FROM edges GROUP BY ALL),
votes_in AS (SELECT receiver, sender, sum(w) AS w FROM (
    SELECT dst AS receiver, src AS sender, w FROM w UNION ALL SELECT src, dst, w FROM w) GROUP BY ALL),
l0 AS (SELECT id, id AS label FROM vertices)"""
    for i in range(1, rounds + 1):
        sql += f""",
t{i} AS (SELECT v.receiver AS id, l.label, sum(v.w) AS votes FROM votes_in v JOIN l{i - 1} l ON v.sender = l.id
         GROUP BY ALL),
b{i} AS (SELECT id, label FROM (
         SELECT *, row_number() OVER (PARTITION BY id ORDER BY votes DESC, label) AS rn FROM t{i}) WHERE rn = 1),
l{i} AS MATERIALIZED (SELECT l.id, coalesce(b.label, l.label) AS label FROM l{i - 1} l LEFT JOIN b{i} b USING (id))"""
    return sql + f"\nSELECT id, label FROM l{rounds}"


LABEL_PROPAGATION_SQL = _label_propagation_sql()


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected components, each named after its smallest airport code; full fixpoint."""
    return algorithms.strongly_connected_components(graph.collapse(airport_graph(spark, data_dir), keep=()))


STRONG_COMPONENTS_SQL = GRAPH_EDGES_CTE + """,
routes AS (SELECT DISTINCT src, dst FROM edges),
closure AS (
  WITH RECURSIVE r(s, t) AS (SELECT src, dst FROM routes
                             UNION SELECT r.s, routes.dst FROM r JOIN routes ON r.t = routes.src)
  SELECT * FROM r)
SELECT v.id, least(v.id, coalesce(min(c1.t), v.id)) AS component
FROM vertices v
LEFT JOIN closure c1 ON c1.s = v.id AND EXISTS (SELECT 1 FROM closure c2 WHERE c2.s = c1.t AND c2.t = v.id)
GROUP BY v.id
"""


def yearly_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected components of each year's flight graph, all years in one run."""
    return algorithms.strongly_connected_components(
        graph.collapse(_per_period(spark, data_dir, year="Year"), keep=()))


YEARLY_COMPONENTS_SQL = GRAPH_EDGES_CTE + """,
yroutes AS (SELECT DISTINCT year, src, dst FROM edges),
yvert AS (SELECT DISTINCT year, src AS id FROM edges UNION SELECT DISTINCT year, dst FROM edges),
closure AS (
  WITH RECURSIVE r(year, s, t) AS (SELECT year, src, dst FROM yroutes
       UNION SELECT r.year, r.s, y.dst FROM r JOIN yroutes y ON r.year = y.year AND r.t = y.src)
  SELECT * FROM r)
SELECT v.year, v.id, least(v.id, coalesce(min(c1.t), v.id)) AS component
FROM yvert v
LEFT JOIN closure c1 ON c1.year = v.year AND c1.s = v.id
  AND EXISTS (SELECT 1 FROM closure c2 WHERE c2.year = v.year AND c2.s = c1.t AND c2.t = v.id)
GROUP BY v.year, v.id
"""


def temporal_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport triple, the number of time-ordered flight triangles a -> b -> c -> a."""
    return triangles.temporal_triangle_counts(airport_graph(spark, data_dir))


TRIANGLE_LEGS_CTE = GRAPH_EDGES_CTE + """,
legs AS (SELECT src, dst, date, Distance, count(*) AS w FROM edges GROUP BY ALL),
matches AS (
  SELECT ab.src AS a, ab.dst AS b, bc.dst AS c, ab.date AS ab_date, bc.date AS bc_date, ca.date AS ca_date,
         ab.Distance AS ab_distance, bc.Distance AS bc_distance, ca.Distance AS ca_distance,
         ab.w * bc.w * ca.w AS copies
  FROM legs ab JOIN legs bc ON ab.dst = bc.src AND ab.date < bc.date
       JOIN legs ca ON bc.dst = ca.src AND ca.dst = ab.src AND bc.date < ca.date
  WHERE ab.src <> ab.dst AND bc.src <> bc.dst)
"""

TEMPORAL_TRIANGLE_COUNTS_SQL = TRIANGLE_LEGS_CTE + """
SELECT a, b, c, CAST(sum(copies) AS BIGINT) AS triangles FROM matches GROUP BY a, b, c
"""


def temporal_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time-ordered flight triangle a -> b -> c -> a, one row per match."""
    return triangles.temporal_triangles(airport_graph(spark, data_dir))


TEMPORAL_TRIANGLES_SQL = TRIANGLE_LEGS_CTE + """
SELECT a, b, c, ab_date, bc_date, ca_date, ab_distance, bc_distance, ca_distance
FROM (SELECT *, unnest(range(copies)) AS copy_no FROM matches)
"""


def airport_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest flights from each airport to every other that it can reach."""
    return paths.hops(airport_graph(spark, data_dir))


def airport_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each airport matters as a stopover: its share of the shortest ways between all others."""
    return paths.betweenness(airport_graph(spark, data_dir))
