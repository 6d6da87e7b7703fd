"""Streaming flight counts.

Flight records arrive as a stream in delivery (``load_ts``) order, for
example as Parquet files landing in a folder. Two jobs:

* Running flights per year and month: an update-mode aggregation whose state
  lives in the query checkpoint; each micro-batch writes the changed counts
  to a changelog sink.
* Daily departures per airport in event time: the event time is the flight
  day, and a record is late when it arrives more than seven days after the
  end of that day. Late records never count and go to a side output. The
  on-time counts are an append-mode aggregation with a watermark, so each
  day's row is written once, when no on-time record can still arrive.
  Windows not final yet stay in the checkpointed state and can be read at
  any time with ``daily_airport_traffic_result``.

A record's lateness depends only on the record, so results do not depend on
how the stream is cut into batches or where it was stopped and restarted.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyroutes.functions.columns import flight_date
from skyroutes.streaming.sinks import ChangelogSink, exists, latest
from skyroutes.streaming.state import state_partitions as partitions_of_state

# A record is on time until this long after the end of its flight day.
ALLOWED_LATENESS_DAYS = 7
# Watermark delay: the lateness limit (end of day + 7 days) plus a margin, so a
# day is only closed after every on-time record of it has passed.
WATERMARK_DELAY = "8 days 1 hour"
# Columns of the daily departure counts as read back from the sinks.
DAILY_TRAFFIC_SCHEMA = "airport string, day date, event_day timestamp, departures bigint"


def _trigger(query, available_now: bool, processing_time: str | None):
    if processing_time:
        return query.trigger(processingTime=processing_time)
    if available_now:
        return query.trigger(availableNow=True)
    return query


def flights_by_year_month_updates(flights: DataFrame) -> DataFrame:
    """Running flights per year and month of a flight stream: ``year, month, flights``."""
    return (flights.groupBy(F.col("Year").alias("year"), F.col("Month").alias("month"))
            .agg(F.count(F.lit(1)).alias("flights")))


def start_flights_by_month(flights: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                           processing_time: str | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Start the running year-month count; changed counts go to ``output`` after each batch.

    ``state_partitions`` fixes the number of state partitions when the query
    starts for the first time (default: the session's shuffle partitions).
    """
    writer = (flights_by_year_month_updates(flights).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(ChangelogSink(output)))
    with partitions_of_state(flights.sparkSession, state_partitions):
        return _trigger(writer, available_now, processing_time).start()


def flights_by_month_result(spark: SparkSession, output: str, snapshots: str | None = None) -> DataFrame:
    """Current running counts written by ``start_flights_by_month`` (see ``sinks.compact``)."""
    return latest(spark, output, ["year", "month"], snapshots, schema="year int, month int, flights bigint")


def _with_lateness(flights: DataFrame, origin: str = "Origin") -> DataFrame:
    """Records with a real flight day and known origin, flagged ``late`` by their own arrival time."""
    day = flight_date()
    deadline = F.date_add(F.col("day"), ALLOWED_LATENESS_DAYS + 1).cast("timestamp_ntz")
    return (flights.where(F.col(origin).isNotNull())
            .withColumn("day", day)
            .where(F.col("day").isNotNull())
            .withColumn("late", F.col("load_ts") > deadline))


def _event_time() -> Column:
    # The flight day, or the arrival day if a record ever arrived before its
    # flight day, so the watermark never runs ahead of the delivery clock.
    return F.least(F.col("day").cast("timestamp"), F.date_trunc("day", F.col("load_ts")).cast("timestamp"))


def daily_departures(flights: DataFrame, origin: str = "Origin") -> DataFrame:
    """On-time departures per airport and flight day, as an append-mode aggregation.

    Columns ``airport, day, event_day, departures``; ``event_day`` is the
    watermark column (equal to the day at midnight for every record that
    arrives after its flight).
    """
    on_time = _with_lateness(flights, origin).where(~F.col("late")).withColumn("event_day", _event_time())
    return (on_time.withWatermark("event_day", WATERMARK_DELAY)
            .groupBy(F.col(origin).alias("airport"), "day", "event_day")
            .agg(F.count(F.lit(1)).alias("departures")))


def late_records(flights: DataFrame, origin: str = "Origin") -> DataFrame:
    """Records that arrived after their lateness limit, for the side output."""
    return _with_lateness(flights, origin).where(F.col("late")).drop("late")


def start_daily_airport_traffic(flights: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                                processing_time: str | None = None,
                                state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start the daily departure count and its late-record side output.

    ``output/final`` receives each (airport, day) row once it is final;
    ``output/late`` receives the late records. Each query keeps its own
    checkpoint under ``checkpoint``; ``state_partitions`` as in
    ``start_flights_by_month``.
    """
    counts = (daily_departures(flights).writeStream
              .outputMode("append").format("parquet")
              .option("path", os.path.join(output, "final"))
              .option("checkpointLocation", os.path.join(checkpoint, "counts")))
    late = (late_records(flights).writeStream
            .outputMode("append").format("parquet")
            .option("path", os.path.join(output, "late"))
            .option("checkpointLocation", os.path.join(checkpoint, "late")))
    with partitions_of_state(flights.sparkSession, state_partitions):
        return [_trigger(counts, available_now, processing_time).start(),
                _trigger(late, available_now, processing_time).start()]


def daily_airport_traffic_result(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Departures per airport and day so far: final rows plus the windows still open.

    Open windows are read from the aggregation's checkpointed state with
    Spark's state-store reader, so nothing is recounted from the input. When a
    run stopped between writing final rows and recording that batch, those
    windows are still in the state too; the final row counts.
    """
    final = spark.createDataFrame([], DAILY_TRAFFIC_SCHEMA)
    if exists(spark, os.path.join(output, "final", "_spark_metadata")):
        final = spark.read.schema(DAILY_TRAFFIC_SCHEMA).parquet(os.path.join(output, "final"))
    rows = final
    if exists(spark, os.path.join(checkpoint, "counts", "state")):
        state = spark.read.format("statestore").load(os.path.join(checkpoint, "counts"))
        rows = all_windows(final, state)
    return rows.groupBy("airport", "day").agg(F.sum("departures").cast("bigint").alias("departures"))


def all_windows(final: DataFrame, state: DataFrame) -> DataFrame:
    """Final rows and the windows of ``state`` (key, value) that have no final row yet."""
    window = ["airport", "day", "event_day"]
    keys = state.schema["key"].dataType.fieldNames()
    value = state.schema["value"].dataType.fieldNames()[0]
    still_open = state.select(*[F.col("key").getField(k).alias(name) for k, name in zip(keys, window)],
                              F.col("value").getField(value).alias("departures"))
    return final.unionByName(still_open.join(final, window, "left_anti"))
