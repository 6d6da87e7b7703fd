"""Routes whose flights arrive late several times in a row, from a stream of flight records.

Records arrive in delivery (``load_ts``) order and may be revised until seven
days after the end of their flight day. State is kept per departure airport,
because a revision may name another destination: the flights of days that are
still open, and the running streak of each route. When a day closes, its
flights are added to the streaks in order, and a streak is written once a
punctual flight has ended it. Days close at the end of the micro-batch that
shows their time is up, so between batches the state holds an airport's
flights of some eight days, however long the time that a batch covers.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyroutes.functions.columns import flight_date
from skyroutes.streaming.flights import ALLOWED_LATENESS_DAYS, _trigger
from skyroutes.streaming.sinks import exists
from skyroutes.streaming.state import state_partitions as partitions_of_state

#: A flight is late from this many minutes of arrival delay on.
LATE_MINUTES = 15
#: How far records may be out of delivery order; also covers the hour that clocks skip in spring.
DISORDER_HOURS = 2
STREAK_SCHEMA = "src string, dst string, day date, carrier string, flight_num int, flights bigint, max_delay int"


def _counting(flights: DataFrame) -> DataFrame:
    """Records that came in time, with the moment (``closes``, milliseconds) from which their day can't change."""
    deadline = F.date_add("day", ALLOWED_LATENESS_DAYS + 1).cast("timestamp_ntz")
    return (flights.withColumn("day", flight_date()).where(F.col("load_ts") <= deadline)
            .select(F.col("Origin").alias("src"), F.col("load_ts").cast("timestamp").alias("delivered"),
                    F.unix_millis(F.col("load_ts").cast("timestamp")).alias("at"),
                    F.unix_millis(deadline.cast("timestamp")).alias("closes"),
                    F.to_json(F.array(F.col("day").cast("string"), "UniqueCarrier", F.col("FlightNum").cast("string"))).alias("flight"),
                    F.col("load_ts").cast("string").alias("version"),
                    F.to_json(F.struct(F.col("day").cast("string").alias("day"), F.col("CRSDepTime").alias("leaves"),
                                       F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("number"),
                                       F.col("Dest").alias("dst"), F.col("ArrDelay").alias("delay"))).alias("record")))


def _extend(streaks: dict, records: Iterable[str]) -> Iterator[tuple]:
    """Add flights to the streaks of their routes, in order; yields the streaks that a punctual flight ends."""
    known = (r for r in map(json.loads, records) if r.get("delay") is not None and r.get("leaves") is not None)
    for r in sorted(known, key=lambda r: (r["day"], r["leaves"], r["carrier"], r["number"])):
        if r["delay"] < LATE_MINUTES:
            if r["dst"] in streaks:
                yield r["dst"], *streaks.pop(r["dst"])
        else:
            day, carrier, number, flights, most = streaks.get(r["dst"], (r["day"], r["carrier"], r["number"], 0, r["delay"]))
            streaks[r["dst"]] = (day, carrier, number, flights + 1, max(most, r["delay"]))


def _rows(src: str, streaks: Iterable[tuple], least: int) -> pd.DataFrame:
    rows = [(src, dst, pd.Timestamp(day).date(), *rest) for dst, day, *rest in streaks if rest[2] >= least]
    return pd.DataFrame(rows, columns=["src", "dst", "day", "carrier", "flight_num", "flights", "max_delay"])


def late_streaks(flights: DataFrame, least: int = 3) -> DataFrame:
    """Streaks of ``least`` or more late flights of a flight stream, each once it can't change any more."""

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held, streaks = map(json.loads, state.get) if state.exists else ({}, {})
        now = state.getCurrentWatermarkMs()
        for batch in batches:
            if len(batch):
                # The next batch's watermark is at least this, and Spark drops what is older.
                now = max(now, int(batch["at"].max()) - DISORDER_HOURS * 3_600_000)
            for flight, version, closes, record in zip(batch["flight"], batch["version"], batch["closes"], batch["record"]):
                if flight not in held or held[flight][0] < version:
                    held[flight] = (version, int(closes), record)
        closed = defaultdict(list)
        for flight in [flight for flight, (_, closes, _) in held.items() if closes <= now]:
            _, closes, record = held.pop(flight)
            closed[closes].append(record)
        ended = [streak for closes in sorted(closed) for streak in _extend(streaks, closed.pop(closes))]
        state.update((json.dumps(held), json.dumps(streaks)))
        if held:
            state.setTimeoutTimestamp(min(closes for _, closes, _ in held.values()))
        yield _rows(key[0], ended, least)

    return (_counting(flights).withWatermark("delivered", f"{DISORDER_HOURS} hours").groupBy("src")
            .applyInPandasWithState(follow, STREAK_SCHEMA, "held string, streaks string", "append", GroupStateTimeout.EventTimeTimeout))


def start_late_streaks(flights: DataFrame, output: str, checkpoint: str, least: int = 3, available_now: bool = True,
                       processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start reporting late streaks; ``output`` receives each one when no further record can change it."""
    writer = (late_streaks(flights, least).writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    with partitions_of_state(flights.sparkSession, state_partitions):
        return _trigger(writer, available_now, processing_time).start()


def late_streaks_result(spark: SparkSession, output: str, checkpoint: str, least: int = 3) -> DataFrame:
    """All streaks so far: those reported, and those that the checkpointed state still holds open.

    When a run stopped between writing streaks and recording that batch, the
    state still has them too; the reported row counts.
    """
    reported = spark.createDataFrame([], STREAK_SCHEMA)
    if exists(spark, os.path.join(output, "_spark_metadata")):
        reported = spark.read.schema(STREAK_SCHEMA).parquet(output)
    if not exists(spark, os.path.join(checkpoint, "state")):
        return reported

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for src, held, streaks in zip(batch["src"], batch["held"], batch["streaks"]):
                running = json.loads(streaks)
                ended = list(_extend(running, [record for _, _, record in json.loads(held).values()]))
                yield _rows(src, [*ended, *((dst, *streak) for dst, streak in running.items())], least)

    state = spark.read.format("statestore").load(checkpoint)
    still_open = (state.select("key.*", "value.groupState.*").toDF("src", "held", "streaks")
                  .mapInPandas(finish, STREAK_SCHEMA))
    return reported.unionByName(still_open.join(reported, ["src", "dst", "day", "carrier", "flight_num"], "left_anti"))
