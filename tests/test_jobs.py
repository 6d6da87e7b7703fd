"""The three jobs produce every report section from their input location."""

import os
from skyroutes.plans import jobs
from skyroutes.plans.tables import table_path


def test_flight_statistics_report_sections(spark, sf0001):
    report = jobs.run_flight_statistics(spark, table_path(sf0001, "flights"))
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections >= {"top_routes", "monthly_max_inverse_share_origin", "monthly_min_inverse_share_origin",
                        "monthly_min_distance", "flights_by_month", "monthly_progression"}
    assert report.where("section = 'top_routes'").count() == 5


def test_airport_graph_report_sections(spark, sf0001):
    report = jobs.run_airport_graph(spark, table_path(sf0001, "flights"))
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {"airport_count", "flight_count", "in_degree", "out_degree", "degree_ratio", "pagerank",
                        "label", "component", "long_flights", "temporal_triangles"}
    n = report.where("section = 'airport_count'").first().value
    assert report.where("section = 'component'").count() == n


def test_text_statistics_job_reads_plain_text(spark, tmp_path):
    book = tmp_path / "book.txt"
    # Made-up prose for the test.
    book.write_text("pos Pos, otro\n\n   \nPOS pos's\n", encoding="utf-8")
    row = jobs.text_statistics_job(spark, str(tmp_path), word="pos", format="text").first()
    assert (row.lines, row.tokens, row.word_hits) == (4, 6, 3)
    assert os.path.exists(book)


def test_flight_statistics_report_reads_the_flights_once(spark, sf0001):
    report = jobs.flight_statistics_job(spark, sf0001)
    assert not report.inputFiles()
