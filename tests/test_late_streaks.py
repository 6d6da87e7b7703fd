"""Late streaks from a stream that is stopped and started again; all flights are made up."""

import datetime as dt
import json

import pytest

from skyroutes.streaming.streaks import late_streaks_result, start_late_streaks
from tests.test_streaming import _chunks, _land, _source

SCHEMA = ("Year int, Month int, DayofMonth int, UniqueCarrier string, FlightNum int, Origin string, Dest string, "
          "CRSDepTime int, ArrDelay int, load_ts timestamp_ntz")


def flight(day, number, delay, loaded, dst="XXB", leaves=600):
    return (2006, 1, day, "AA", number, "XXA", dst, leaves, delay, dt.datetime(2006, 1, 1) + dt.timedelta(days=loaded - 1))


ROWS = sorted([
    flight(1, 1, 20, 2), flight(1, 2, 15, 2, leaves=700), flight(2, 1, None, 3), flight(3, 1, 0, 4),
    flight(3, 1, 40, 10),                                                        # revised in time: late after all
    flight(4, 1, 14, 5), flight(4, 1, 99, 20),                                   # revised too late: stays punctual
    flight(5, 1, 30, 6, dst="XXC"), flight(5, 1, 30, 7),                         # revised to another destination
    flight(6, 1, 30, 7), flight(7, 1, 31, 8), flight(7, 1, 31, 8),               # delivered twice
    flight(20, 9, 0, 21, dst="XXD"), flight(25, 1, 16, 26)], key=lambda row: row[-1])


@pytest.mark.parametrize("files", [2, 7])
def test_streaks_do_not_depend_on_batches_or_restarts(spark, tmp_path, files):
    landing, out, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "out", "checkpoint"))
    parts = _chunks(ROWS, files)
    half = files // 2
    for start, some in ((0, parts[:half]), (half, parts[half:])):
        _land(spark, some, SCHEMA, landing, start, 1_600_000_000)
        start_late_streaks(_source(spark, landing, SCHEMA), out, checkpoint).awaitTermination()
    first = ("XXA", "XXB", dt.date(2006, 1, 1), "AA", 1, 3, 40)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [first]
    streaks = late_streaks_result(spark, out, checkpoint).collect()
    assert sorted(map(tuple, streaks)) == [first, ("XXA", "XXB", dt.date(2006, 1, 5), "AA", 1, 4, 31)]


def test_state_holds_only_open_days_after_a_batch_that_covers_weeks(spark, tmp_path):
    landing, out, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "out", "checkpoint"))
    _land(spark, [ROWS], SCHEMA, landing, 0, 1_600_000_000)
    start_late_streaks(_source(spark, landing, SCHEMA), out, checkpoint).awaitTermination()
    state = spark.read.format("statestore").option("batchId", 0).load(checkpoint).select("value.groupState.*").first()
    assert [json.loads(flight)[0] for flight in json.loads(state.held)] == ["2006-01-20", "2006-01-25"]
