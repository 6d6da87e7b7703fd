"""The airport graph and its relational operators.

A ``Graph`` is two DataFrames: ``vertices(id)`` and ``edges(src, dst, date,
Distance, flight_date)``, one edge per flight. It is a directed multigraph:
parallel flights and self-loops are kept. Optional ``group_cols`` (for
example ``year`` and ``month``) make one value hold many independent graphs,
one per group, so per-period analytics run as one distributed job instead of
a driver loop over periods. An optional ``weight`` column lets one edge row
stand for several identical flights (see ``collapse``); every count then
sums the weight.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroutes.functions.columns import flight_date
from skyroutes.operators.lineage import materialize


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame
    group_cols: tuple[str, ...] = field(default=())
    weight: str | None = None


def flights_of(g: Graph) -> Column:
    """The number of flights an edge row stands for."""
    return F.col(g.weight).cast("bigint") if g.weight else F.lit(1).cast("bigint")


def flight_edges(df: DataFrame, origin: str = "Origin", dest: str = "Dest", distance: str = "Distance",
                 year: str = "Year", month: str = "Month", day: str = "DayofMonth",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One edge per flight whose ends are known and whose date parts form a real date.

    Columns ``src, dst, date, Distance, flight_date`` (plus ``keep``): ``date``
    is the day of the year (1-366). Codes are kept exactly as stored.
    """
    fdate = flight_date(year, month, day)
    return (df.where(F.col(origin).isNotNull() & F.col(dest).isNotNull())
            .select(*[F.col(k) for k in keep],
                    F.col(origin).alias("src"), F.col(dest).alias("dst"),
                    F.dayofyear(fdate).alias("date"), F.col(distance).cast("int").alias("Distance"),
                    fdate.alias("flight_date"))
            .where(F.col("flight_date").isNotNull()))


def graph_vertices(edges: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct codes at either end of the edges (per group)."""
    g = [F.col(c) for c in group_cols]
    return (edges.select(*g, F.explode(F.array("src", "dst")).alias("id"))
            .distinct())


def build_graph(df: DataFrame, group_cols: tuple[str, ...] = (), **kw) -> Graph:
    """Build the airport graph of a flight table.

    ``group_cols`` names flight-level columns (for example ``Year``) that
    split the flights into separate graphs; they are kept, lower-cased to
    ``year``/``month`` style names by the caller if wanted.
    """
    edges = flight_edges(df, keep=tuple(group_cols), **kw)
    return Graph(graph_vertices(edges, tuple(group_cols)), edges, tuple(group_cols))


def collapse(g: Graph, keep: tuple[str, ...] = ("date", "Distance"), weight: str = "flights") -> Graph:
    """The same graph with identical edges merged into one row carrying their flight count.

    Rows are grouped by ``group..., src, dst`` and ``keep``; the result has a
    weight column and is checkpointed, so a report that asks many questions
    of one graph scans the flights once. Its size is bounded by routes x
    days x distinct distances, not by the flight count.
    """
    edges = materialize(g.edges.groupBy(*g.group_cols, "src", "dst", *keep)
                        .agg(F.sum(flights_of(g)).alias(weight)))
    return Graph(materialize(graph_vertices(edges, g.group_cols)), edges, g.group_cols, weight)


def weighted_edges(g: Graph) -> DataFrame:
    """Parallel edges collapsed to ``(group..., src, dst, w)`` with ``w`` the flight count.

    This is the input of every iterative algorithm: its size is bounded by the
    number of routes, not by the number of flights.
    """
    return g.edges.groupBy(*g.group_cols, "src", "dst").agg(F.sum(flights_of(g)).alias("w"))


def vertex_count(g: Graph) -> DataFrame:
    """One row, ``n``: the number of airports."""
    return g.vertices.agg(F.count(F.lit(1)).alias("n"))


def edge_count(g: Graph) -> DataFrame:
    """One row, ``n``: the number of flights, parallel edges and self-loops included."""
    return g.edges.agg(F.coalesce(F.sum(flights_of(g)), F.lit(0).cast("bigint")).alias("n"))


def in_degrees(g: Graph, sort: bool = False) -> DataFrame:
    """``id, in_degree`` for every vertex with at least one arrival."""
    out = g.edges.groupBy(*g.group_cols, F.col("dst").alias("id")).agg(F.sum(flights_of(g)).alias("in_degree"))
    return out.orderBy(F.desc("in_degree"), "id") if sort else out


def out_degrees(g: Graph, sort: bool = False) -> DataFrame:
    """``id, out_degree`` for every vertex with at least one departure."""
    out = g.edges.groupBy(*g.group_cols, F.col("src").alias("id")).agg(F.sum(flights_of(g)).alias("out_degree"))
    return out.orderBy(F.desc("out_degree"), "id") if sort else out


def _degrees(g: Graph) -> DataFrame:
    """``id, in_degree, out_degree`` in one aggregation over both ends of every edge."""
    w, zero = flights_of(g), F.lit(0).cast("bigint")
    ends = g.edges.select(*g.group_cols, F.explode(F.array(
        F.struct(F.col("src").alias("id"), zero.alias("i"), w.alias("o")),
        F.struct(F.col("dst").alias("id"), w.alias("i"), zero.alias("o")))).alias("_e"))
    return (ends.groupBy(*g.group_cols, F.col("_e.id").alias("id"))
            .agg(F.sum("_e.i").cast("bigint").alias("in_degree"), F.sum("_e.o").cast("bigint").alias("out_degree")))


def degree_ratio(g: Graph, ascending: bool = True, sort: bool = False) -> DataFrame:
    """``id, degree_ratio`` = arrivals / departures, for vertices that have both."""
    d = _degrees(g).where((F.col("in_degree") > 0) & (F.col("out_degree") > 0))
    out = d.select(*g.group_cols, "id", (F.col("in_degree") / F.col("out_degree")).alias("degree_ratio"))
    if sort:
        out = out.orderBy(F.asc("degree_ratio") if ascending else F.desc("degree_ratio"), "id")
    return out


def total_degrees(g: Graph) -> DataFrame:
    """``id, degree`` = arrivals + departures (a self-loop adds 2)."""
    d = _degrees(g)
    return d.select(*g.group_cols, "id", (F.col("in_degree") + F.col("out_degree")).alias("degree"))


def top_by_degree(g: Graph, k: int = 10) -> DataFrame:
    """The ``k`` vertices with the largest degree: ``id, degree, rank``, ties by id.

    The ordered limit keeps at most ``k`` rows per task before the final
    merge; the rank is numbered over those ``k`` rows only.
    """
    top = total_degrees(g).orderBy(F.desc("degree"), F.asc("id")).limit(k)
    return top.select("id", "degree",
                      F.row_number().over(Window.orderBy(F.desc("degree"), F.asc("id"))).alias("rank"))


def source_sink_vertices(g: Graph) -> DataFrame:
    """Vertices that only send flights (``kind = source``) or only receive them (``sink``)."""
    d = _degrees(g)
    kind = F.when(F.col("in_degree") == 0, F.lit("source")).when(F.col("out_degree") == 0, F.lit("sink"))
    return d.select(*g.group_cols, "id", kind.alias("kind")).where(F.col("kind").isNotNull())


def filter_edges(g: Graph, condition: Callable[[Column], Column] | Column, column: str = "Distance") -> DataFrame:
    """Edges that pass a predicate.

    ``condition`` is either a ready ``Column`` or a function from the named
    column to a boolean ``Column`` (for example ``lambda d: d > 500``), so the
    predicate stays a Catalyst expression that can be pushed down.
    """
    pred = condition(F.col(column)) if callable(condition) else condition
    return g.edges.where(pred)
