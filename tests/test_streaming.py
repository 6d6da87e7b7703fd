"""Streaming jobs: stopped and restarted halfway, results equal the batch answer.

Flight records and book lines here are made up for the tests. Each test
lands the input as files in delivery order, runs the job over the first
half, stops, lands the second half and restarts from the same checkpoint.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from skyroutes.streaming import flights as flight_streams

FLIGHT_SCHEMA = ("Year int, Month int, DayofMonth int, UniqueCarrier string, FlightNum int, Origin string, "
                 "Dest string, load_ts timestamp_ntz")


def _flights(spark):
    rows = []
    base = dt.datetime(2007, 1, 1)
    for i in range(60):
        day = 1 + i % 20
        origin = ["ATL", "BOS", "ORD"][i % 3]
        arrival = dt.datetime(2007, 1, day) + dt.timedelta(days=1 + (i % 4), hours=i % 7)
        if i % 11 == 0:
            arrival += dt.timedelta(days=30)  # a late delivery
        rows.append((2007, 1, day, "AA", i, origin, "DEN", arrival))
    rows.append((2007, 2, 30, "AA", 999, "ATL", "DEN", base + dt.timedelta(days=40)))  # impossible day
    rows.append((2007, 1, 5, "AA", 998, "ATL", "DEN", dt.datetime(2007, 1, 13)))  # exactly at the limit
    rows.sort(key=lambda r: r[-1])
    return rows


def _land(spark, rows, schema, folder, start, stamp0):
    """Write each row group as its own file with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(rows):
        path = os.path.join(folder, f"part-{start + i:04d}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (stamp0 + start + i, stamp0 + start + i))


def _chunks(rows, n):
    size = (len(rows) + n - 1) // n
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def _source(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="skyroutes-stream-")


def test_daily_airport_traffic_survives_restart(spark, run_dir):
    rows = _flights(spark)
    parts = _chunks(rows, 6)
    landing, out, ckpt = (os.path.join(run_dir, d) for d in ("landing", "out", "ckpt"))
    _land(spark, parts[:3], FLIGHT_SCHEMA, landing, 0, 1_600_000_000)
    for q in flight_streams.start_daily_airport_traffic(_source(spark, landing, FLIGHT_SCHEMA), out, ckpt):
        q.awaitTermination()
    _land(spark, parts[3:], FLIGHT_SCHEMA, landing, 3, 1_600_000_000)
    for q in flight_streams.start_daily_airport_traffic(_source(spark, landing, FLIGHT_SCHEMA), out, ckpt):
        q.awaitTermination()
    got = {(r.airport, r.day): r.departures
           for r in flight_streams.daily_airport_traffic_result(spark, out, ckpt).collect()}

    expected: dict = {}
    late = 0
    for y, m, d, _, _, origin, _, arrival in rows:
        try:
            day = dt.date(y, m, d)
        except ValueError:
            continue
        if arrival > dt.datetime.combine(day, dt.time()) + dt.timedelta(days=8):
            late += 1
            continue
        expected[(origin, day)] = expected.get((origin, day), 0) + 1
    assert got == expected
    assert late > 0
    assert spark.read.parquet(os.path.join(out, "late")).count() == late
    final = spark.read.parquet(os.path.join(out, "final"))
    assert final.count() > 0
    # A day is written to the final output at most once.
    assert final.groupBy("airport", "day").count().where(F.col("count") > 1).count() == 0


def test_flights_by_month_survives_restart(spark, run_dir):
    rows = _flights(spark) + [(2006, 12, 31, "AA", 5, "ATL", "DEN", dt.datetime(2007, 1, 2))]
    rows.sort(key=lambda r: r[-1])
    parts = _chunks(rows, 4)
    landing, out, ckpt = (os.path.join(run_dir, d) for d in ("landing", "out", "ckpt"))
    _land(spark, parts[:2], FLIGHT_SCHEMA, landing, 0, 1_600_000_000)
    flight_streams.start_flights_by_month(_source(spark, landing, FLIGHT_SCHEMA), out, ckpt).awaitTermination()
    _land(spark, parts[2:], FLIGHT_SCHEMA, landing, 2, 1_600_000_000)
    flight_streams.start_flights_by_month(_source(spark, landing, FLIGHT_SCHEMA), out, ckpt).awaitTermination()
    got = {(r.year, r.month): r.flights for r in flight_streams.flights_by_month_result(spark, out).collect()}
    expected: dict = {}
    for r in rows:
        expected[(r[0], r[1])] = expected.get((r[0], r[1]), 0) + 1
    assert got == expected


def test_daily_traffic_before_any_input_is_empty(spark, run_dir):
    landing, out, ckpt = (os.path.join(run_dir, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    for q in flight_streams.start_daily_airport_traffic(_source(spark, landing, FLIGHT_SCHEMA), out, ckpt):
        q.awaitTermination()
    result = flight_streams.daily_airport_traffic_result(spark, out, ckpt)
    assert result.count() == 0 and result.columns == ["airport", "day", "departures"]


def test_a_window_in_both_the_final_rows_and_the_state_counts_once(spark):
    row = "date '2007-01-01' AS day, timestamp '2007-01-01' AS event_day"
    final = spark.sql(f"SELECT 'ATL' AS airport, {row}, 5L AS departures")
    state = spark.sql(f"""SELECT struct(airport, day, event_day) AS key, struct(n) AS value
                          FROM (SELECT explode(array('ATL', 'BOS')) AS airport, {row}, 5L AS n)""")
    assert sorted((r.airport, r.departures) for r in flight_streams.all_windows(final, state).collect()) == [("ATL", 5), ("BOS", 5)]
