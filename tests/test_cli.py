"""The command-line entry point runs a job end to end and writes its report."""

from skyroutes.__main__ import main


def test_text_statistics_from_the_command_line(spark, tmp_path):
    books = tmp_path / "books"
    books.mkdir()
    # Made-up prose for the test.
    (books / "one.txt").write_text("pos dos\n\nPOS, tres\n", encoding="utf-8")
    out = tmp_path / "report"
    main(["text-statistics", "--input", str(books), "--format", "text", "--word", "pos", "--output", str(out)])
    row = spark.read.parquet(str(out)).first()
    assert (row.lines, row.tokens, row.word_hits) == (3, 5, 2)


def test_flight_statistics_from_the_command_line(spark, sf0001, tmp_path):
    out = tmp_path / "report"
    main(["flight-statistics", "--input", f"{sf0001}/flights.parquet", "--output", str(out)])
    sections = {r.section for r in spark.read.parquet(str(out)).select("section").distinct().collect()}
    assert {"top_routes", "flights_by_month", "monthly_progression"} <= sections
