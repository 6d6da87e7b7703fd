"""Turning delivered flight records into a clean flight table.

The clean table has one row per flight, with tidy airport codes and full
times instead of clock readings. Records that cannot be right are written
beside it, each with the reason.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.functions.columns import flight_date
from skyroutes.operators.lineage import ensure_checkpoint_dir
from skyroutes.operators.schedules import minutes
from skyroutes.plans.tables import flights

DAY_MINUTES = 24 * 60


def _checked(records: DataFrame) -> DataFrame:
    """Records with their ``day``, tidied codes ``src`` and ``dst``, and a ``reason`` if they cannot be right."""
    def unreadable(code: str) -> Column:
        return ~F.coalesce(F.col(code).rlike(r"\A[A-Z]{3}\z"), F.lit(False))

    return (records.withColumns({"day": flight_date(), "src": F.upper(F.trim("Origin")), "dst": F.upper(F.trim("Dest"))})
            .withColumn("reason", F.when(F.col("day").isNull(), "no real date")
                        .when(unreadable("src"), "departure airport is no code")
                        .when(unreadable("dst"), "arrival airport is no code")))


def set_aside(records: DataFrame) -> DataFrame:
    """The different records that cannot be right, as delivered, with their ``reason``."""
    return _checked(records).where("reason IS NOT NULL").select(*records.columns, "reason").distinct()


def clean_flights(records: DataFrame) -> DataFrame:
    """One row per flight, from its latest record that can be right.

    Times are local. The scheduled arrival is the moment with the scheduled
    clock time that lies nearest to departure plus flying time, which settles
    flights over midnight and across time zones. Moments are NULL where a
    value they need is missing. Of records delivered at the same moment, the
    one with the smallest departure airport as delivered counts.

    Returns ``day, carrier, flight_num, src, dst, scheduled_departure,
    departure, scheduled_arrival, arrival, cancelled, diverted``.
    """
    key = ["day", "UniqueCarrier", "FlightNum", "src"]
    used = ["dst", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "ArrDelay", "Cancelled", "Diverted"]
    age = F.lit("9999-01-01").cast("timestamp_ntz") - F.col("load_ts")
    latest = (_checked(records).where("reason IS NULL").groupBy(*key)
              .agg(F.min_by(F.struct(*used), F.struct(age.alias("age"), "Origin", *used)).alias("record"))
              .select(*key, "record.*"))

    def moment(after_midnight: Column) -> Column:
        zero = F.lit(0)
        return F.col("day").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, after_midnight)

    leaves, clock = minutes("CRSDepTime"), minutes("CRSArrTime") % DAY_MINUTES
    days_on = F.floor((leaves + F.col("CRSElapsedTime") - clock + (DAY_MINUTES // 2 - 1)) / DAY_MINUTES).cast("int")
    lands = clock + days_on * DAY_MINUTES
    return latest.select(
        "day", F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"), "src", "dst",
        moment(leaves).alias("scheduled_departure"), moment(leaves + F.col("DepDelay")).alias("departure"),
        moment(lands).alias("scheduled_arrival"), moment(lands + F.col("ArrDelay")).alias("arrival"),
        F.col("Cancelled").eqNullSafe(1).alias("cancelled"), F.col("Diverted").eqNullSafe(1).alias("diverted"))


def flight_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the flights of a data folder; ``flights`` and ``set_aside`` are written beside the session's checkpoints."""
    folder = f"{ensure_checkpoint_dir(spark)}/clean-flights/{uuid.uuid4().hex}"
    records = flights(spark, data_dir)
    set_aside(records).write.parquet(f"{folder}/set_aside")
    clean_flights(records).write.parquet(f"{folder}/flights")
    return spark.read.parquet(f"{folder}/flights")


FLIGHT_CLEANING_SQL = r"""
WITH tidied AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS day,
         upper(trim(Origin, ' ')) AS src, upper(trim(Dest, ' ')) AS dst
  FROM flights),
latest AS (
  SELECT *, day + to_minutes(CRSDepTime // 100 * 60 + CRSDepTime % 100) AS leaves,
         (CRSArrTime // 100 * 60 + CRSArrTime % 100) % 1440 AS clock
  FROM tidied
  WHERE day IS NOT NULL AND regexp_full_match(src, '[A-Z]{3}') AND regexp_full_match(dst, '[A-Z]{3}')
  QUALIFY row_number() OVER (PARTITION BY day, UniqueCarrier, FlightNum, src ORDER BY load_ts DESC, Origin) = 1),
candidates AS (
  SELECT l.*, day + to_days(CAST(d AS INTEGER)) + to_minutes(clock) AS lands, leaves + to_minutes(CRSElapsedTime) AS expected
  FROM latest l, range(-2, 4) days(d)),
flown AS (
  SELECT *, CASE WHEN expected IS NOT NULL THEN lands END AS arrives FROM candidates
  QUALIFY row_number() OVER (PARTITION BY day, UniqueCarrier, FlightNum, src
                             ORDER BY abs(date_diff('minute', expected, lands)), lands) = 1)
SELECT day, UniqueCarrier AS carrier, FlightNum AS flight_num, src, dst,
       leaves AS scheduled_departure, leaves + to_minutes(DepDelay) AS departure,
       arrives AS scheduled_arrival, arrives + to_minutes(ArrDelay) AS arrival,
       Cancelled = 1 AS cancelled, coalesce(Diverted = 1, false) AS diverted
FROM flown
"""
