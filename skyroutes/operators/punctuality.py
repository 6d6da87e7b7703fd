"""Carriers, delays and what later deliveries changed.

Like the operators of ``traffic``, these are grouped aggregations with a
partial step, so a carrier or airport with a large share of all flights
reaches the shuffle as a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.functions.columns import FLIGHT_KEY

#: Minutes of arrival delay from which a flight is late.
LATE_FROM = 15
#: Delay causes and the columns with their minutes.
CAUSES = {"carrier": "CarrierDelay", "weather": "WeatherDelay", "nas": "NASDelay", "security": "SecurityDelay",
          "late_aircraft": "LateAircraftDelay"}
#: Columns that ``punctuality`` reads.
PUNCTUALITY_COLUMNS = ("UniqueCarrier", "Origin", "Dest", "DayOfWeek", "CRSDepTime", "Cancelled", "Diverted",
                       "ArrDelay", *CAUSES.values())


def carrier_monthly_traffic(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flights per carrier, year and month, with the name that ``carriers`` (code, description) gives.

    A carrier without a name there keeps its flights and gets a NULL name.
    """
    counts = (df.groupBy(F.col("UniqueCarrier").alias("carrier"), F.col("Year").alias("year"),
                         F.col("Month").alias("month")).agg(F.count("*").alias("flights")))
    names = carriers.select(F.col("code").alias("carrier"), F.col("description").alias("carrier_name"))
    return counts.join(names, "carrier", "left").select("carrier", "year", "month", "carrier_name", "flights")


def revised_arrivals(df: DataFrame, delivered_at: str = "load_ts") -> DataFrame:
    """Flights whose latest record has another arrival delay or taxi-in time than their first one.

    A value that appears or disappears is a change. Records in between do not matter.
    """
    record = F.struct(delivered_at, "ArrDelay", "TaxiIn")
    both = df.groupBy(*FLIGHT_KEY).agg(F.min(record).alias("first"), F.max(record).alias("current"))
    same = (F.col("first.ArrDelay").eqNullSafe(F.col("current.ArrDelay"))
            & F.col("first.TaxiIn").eqNullSafe(F.col("current.TaxiIn")))
    return both.where(~same).select(
        F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("DayofMonth").alias("day"),
        F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"),
        F.col("Origin").alias("airport"),
        F.col("first.ArrDelay").alias("first_arr_delay"), F.col("current.ArrDelay").alias("current_arr_delay"),
        F.col("first.TaxiIn").alias("first_taxi_in"), F.col("current.TaxiIn").alias("current_taxi_in"))


def route_distance_conflicts(df: DataFrame) -> DataFrame:
    """Directed routes whose flights report at least two distances, with the spread in miles."""
    return (df.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst"))
            .agg(F.countDistinct("Distance").alias("distances"), F.min("Distance").alias("min_distance"),
                 F.max("Distance").alias("max_distance"))
            .where("distances >= 2").withColumn("spread", F.col("max_distance") - F.col("min_distance")))


def punctuality(df: DataFrame) -> DataFrame:
    """Cancellations, delays and their causes by carrier, airport, weekday and hour of scheduled departure.

    One row per ``dimension`` and ``value`` with flights. ``late`` counts
    arrivals at least ``LATE_FROM`` minutes behind schedule, ``mean_delay``
    averages the known arrival delays (early ones are negative), and the
    ``*_minutes`` add up each cause. Flights are first counted per combination
    of all dimensions, so the five views share one pass over them.
    """
    dimensions = {"carrier": F.col("UniqueCarrier"), "departure": F.col("Origin"), "arrival": F.col("Dest"),
                  "weekday": F.col("DayOfWeek").cast("string"),
                  "hour": F.expr("CRSDepTime div 100").cast("string")}
    measures = {"flights": F.lit(1), "cancelled": (F.col("Cancelled") == 1).cast("int"),
                "diverted": (F.col("Diverted") == 1).cast("int"),
                "late": (F.col("ArrDelay") >= LATE_FROM).cast("int"),
                "delay": F.col("ArrDelay"), "known": F.col("ArrDelay").isNotNull().cast("int"),
                **{f"{cause}_minutes": F.col(column) for cause, column in CAUSES.items()}}
    combined = (df.groupBy(*[value.alias(name) for name, value in dimensions.items()])
                .agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
                       for name, value in measures.items()]))
    views = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value"))
                                for name in dimensions])).alias("view")
    return (combined.select(views, *measures).where("view.value IS NOT NULL")
            .groupBy("view.dimension", "view.value")
            .agg(*[F.sum(name).alias(name) for name in measures])
            .select("dimension", "value", "flights", "cancelled", "diverted", "late",
                    F.try_divide("delay", "known").alias("mean_delay"), *[f"{cause}_minutes" for cause in CAUSES]))
