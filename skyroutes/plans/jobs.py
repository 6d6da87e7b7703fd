"""The three batch jobs: flight statistics, airport graph and text statistics.

Each job takes the location of its input and returns one tidy report frame
(``section`` plus the keys and values of that section), so a scheduler can
write it anywhere with ``df.write``. ``run_*`` helpers also write the report
when an output folder is given.

Input locations may be a Parquet table or, for the flight jobs, delivered
CSV files (``format="csv"``); for the text job, a ``book_lines`` table or
plain-text files (``format="text"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.operators import algorithms, graph, text, traffic, triangles
from skyroutes.operators.lineage import materialize
from skyroutes.plans.tables import table_path
from skyroutes.sources.flights import read_flights, read_flights_csv
from skyroutes.sources.text import read_book_lines, read_text_lines

# Columns of the flight and graph reports.
_REPORT = (("section", "string"), ("month", "int"), ("airport", "string"), ("origin", "string"),
           ("dest", "string"), ("value", "double"), ("label", "string"))


def _load_flights(spark: SparkSession, path: str, format: str) -> DataFrame:
    if format == "csv":
        return read_flights_csv(spark, path)
    return read_flights(spark, path)


def _report(df: DataFrame, section: str, **cols: Column) -> DataFrame:
    """Project one result onto the common report columns."""
    out = []
    for name, typ in _REPORT:
        if name == "section":
            out.append(F.lit(section).alias(name))
        else:
            out.append((cols[name] if name in cols else F.lit(None)).cast(typ).alias(name))
    return df.select(*out)


def flight_statistics_report(flights: DataFrame, top_n: int = 5, weekly_max_n: int = 3,
                             weekly_min_n: int = 2) -> DataFrame:
    """Route, monthly and weekly statistics of a flight table as one report.

    Sections: ``top_routes``, ``monthly_max_inverse_share_origin`` (a quiet
    departure airport per month), ``monthly_min_inverse_share_origin`` (a busy
    one), ``monthly_min_distance``, ``flights_by_month``,
    ``monthly_progression``, ``weekly_last_route`` and ``weekly_first_route``.
    """
    c = F.col
    # One scan of the flights: every section reads the checkpointed route days.
    days = materialize(traffic.daily_routes(flights))
    parts = [
        _report(traffic.top_routes(days, top_n, weight="flights"), "top_routes",
                origin=c("origin"), dest=c("dest"), value=c("flights")),
        _report(traffic.monthly_airport_leader(days, "Origin", maximum=True, weight="flights"),
                "monthly_max_inverse_share_origin", month=c("month"), airport=c("airport"),
                value=c("inverse_share")),
        _report(traffic.monthly_airport_leader(days, "Origin", maximum=False, weight="flights"),
                "monthly_min_inverse_share_origin", month=c("month"), airport=c("airport"),
                value=c("inverse_share")),
        _report(traffic.monthly_min_distance(days), "monthly_min_distance",
                month=c("month"), airport=c("airport"), value=c("miles")),
        _report(traffic.flights_by_month(days, weight="flights"), "flights_by_month",
                month=c("month"), value=c("flights")),
        _report(traffic.monthly_progression(days, weight="flights"), "monthly_progression",
                month=c("month"), airport=c("airport"), value=c("flights")),
        _report(traffic.weekly_route(days, weekly_max_n, maximum=True, weight="flights"), "weekly_last_route",
                origin=c("origin"), dest=c("dest"), value=c("weeks")),
        _report(traffic.weekly_route(days, weekly_min_n, maximum=False, weight="flights"), "weekly_first_route",
                origin=c("origin"), dest=c("dest"), value=c("weeks")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def airport_graph_report(flights: DataFrame, long_flight_miles: int = 500) -> DataFrame:
    """Counts, degrees, ratios, communities, components, long flights and triangles of the graph.

    Sections: ``airport_count``, ``flight_count``, ``in_degree``,
    ``out_degree``, ``degree_ratio``, ``pagerank``, ``label`` (community after
    five rounds), ``component``, ``long_flights`` (edge count over
    ``long_flight_miles``) and ``temporal_triangles`` (match count).
    """
    c = F.col
    # One scan of the flights: identical edges (same route, day and distance)
    # collapse into one weighted, checkpointed row, and every section reads that.
    g = graph.collapse(graph.build_graph(flights))
    parts = [
        _report(graph.vertex_count(g), "airport_count", value=c("n")),
        _report(graph.edge_count(g), "flight_count", value=c("n")),
        _report(graph.in_degrees(g), "in_degree", airport=c("id"), value=c("in_degree")),
        _report(graph.out_degrees(g), "out_degree", airport=c("id"), value=c("out_degree")),
        _report(graph.degree_ratio(g), "degree_ratio", airport=c("id"), value=c("degree_ratio")),
        _report(algorithms.pagerank(g), "pagerank", airport=c("id"), value=c("pagerank")),
        _report(algorithms.label_propagation(g), "label", airport=c("id"), label=c("label")),
        _report(algorithms.strongly_connected_components(g), "component",
                airport=c("id"), label=c("component")),
        _report(graph.filter_edges(g, lambda d: d > long_flight_miles)
                .agg(F.coalesce(F.sum(graph.flights_of(g)), F.lit(0)).alias("n")),
                "long_flights", value=c("n")),
        _report(triangles.temporal_triangle_counts(g).agg(F.sum("triangles").alias("n")),
                "temporal_triangles", value=F.coalesce(c("n"), F.lit(0))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_statistics_job(spark: SparkSession, source: str, word: str = "pos", format: str = "parquet") -> DataFrame:
    """Per book: line count, token count and occurrences of ``word``.

    ``source`` is a ``book_lines`` Parquet table or, with ``format="text"``,
    plain-text files (one book per file). Columns ``book_id, lines, tokens,
    word_hits``.
    """
    lines = read_text_lines(spark, source) if format == "text" else read_book_lines(spark, source)
    return text.text_statistics(lines, word)


def flight_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight statistics report over the ``flights`` table of a data folder."""
    return flight_statistics_report(read_flights(spark, table_path(data_dir, "flights")))


def airport_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport graph report over the ``flights`` table of a data folder."""
    return airport_graph_report(read_flights(spark, table_path(data_dir, "flights")))


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of the ``book_lines`` table of a data folder, for the word "pos"."""
    return text_statistics_job(spark, table_path(data_dir, "book_lines"), "pos")


def run_flight_statistics(spark: SparkSession, source: str, output: str | None = None,
                          format: str = "parquet") -> DataFrame:
    """Load flights from ``source`` and build (and optionally write) the statistics report."""
    report = flight_statistics_report(_load_flights(spark, source, format))
    if output:
        report.write.mode("overwrite").parquet(output)
    return report


def run_airport_graph(spark: SparkSession, source: str, output: str | None = None,
                      format: str = "parquet") -> DataFrame:
    """Load flights from ``source`` and build (and optionally write) the graph report."""
    report = airport_graph_report(_load_flights(spark, source, format))
    if output:
        report.write.mode("overwrite").parquet(output)
    return report
