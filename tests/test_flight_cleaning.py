"""Cleaning flight records, worked by hand; all flights are made up."""

import datetime as dt

from skyroutes.plans.flight_cleaning import clean_flights, set_aside

SCHEMA = ("Year int, Month int, DayofMonth int, UniqueCarrier string, FlightNum int, Origin string, Dest string, CRSDepTime int, "
          "CRSArrTime int, CRSElapsedTime int, DepDelay int, ArrDelay int, Cancelled int, Diverted int, load_ts timestamp_ntz")


def at(day, hour=0, minute=0):
    return dt.datetime(2006, 1, day, hour, minute)


ROWS = [
    (2006, 1, 1, "AA", 1, " xxa", "XXB", 2330, 15, 45, 40, -5, 0, 0, at(3)),     # lands after midnight
    (2006, 1, 1, "AA", 1, "XXA", "XXC", 2330, 15, 45, 0, 0, 0, 0, at(3)),        # as late, greater code as delivered
    (2006, 1, 1, "AA", 1, "XXA", "XXD", 2330, 15, 45, 0, 0, 0, 0, at(2)),        # older
    (2006, 1, 2, "AA", 2, "XXA", "XXB", 10, 2350, 45, 0, None, 0, 1, at(3)),     # lands the evening before, two zones west
    (2006, 1, 3, "AA", 3, "XXA", "XXB", 1200, 2400, 720, None, None, 1, 0, at(4)),
    (2006, 1, 4, "AA", 4, "XXA", "XXB", 600, 1800, 0, 0, 0, 0, 0, at(5)),        # half a day either way: the earlier
    (2006, 1, 5, "AA", 5, "XXA", "XXB", 600, None, 60, 3, 4, 0, 0, at(6)),
    (2006, 2, 30, "AA", 6, "XXA", "XXB", 600, 700, 60, 0, 0, 0, 0, at(6)),
    (2006, 1, 6, "AA", 7, "X1A", "XXB", 600, 700, 60, 0, 0, 0, 0, at(7)),
    (2006, 1, 6, "AA", 8, "XXA", "XXBB", 600, 700, 60, 0, 0, 0, 0, at(7)),
]


def test_one_row_per_flight_with_full_times(spark):
    records = spark.createDataFrame(ROWS + ROWS, SCHEMA)
    got = {r.flight_num: tuple(r)[3:] for r in clean_flights(records).collect()}
    assert got == {
        1: ("XXA", "XXB", at(1, 23, 30), at(2, 0, 10), at(2, 0, 15), at(2, 0, 10), False, False),
        2: ("XXA", "XXB", at(2, 0, 10), at(2, 0, 10), at(1, 23, 50), None, False, True),
        3: ("XXA", "XXB", at(3, 12), None, at(4), None, True, False),
        4: ("XXA", "XXB", at(4, 6), at(4, 6), at(3, 18), at(3, 18), False, False),
        5: ("XXA", "XXB", at(5, 6), at(5, 6, 3), None, None, False, False)}


def test_impossible_records_are_set_aside_with_a_reason(spark):
    records = spark.createDataFrame(ROWS + ROWS, SCHEMA)
    assert sorted((r.FlightNum, r.reason) for r in set_aside(records).collect()) == [
        (6, "no real date"), (7, "departure airport is no code"), (8, "arrival airport is no code")]
