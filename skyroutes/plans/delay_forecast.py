"""Forecasting arrival delays at departure.

A linear model learns from earlier years what the delay at departure, the
carrier, the distance and the time of day and year say about the delay at
arrival. It is saved with its preparation steps, so another session can load
it and forecast.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.functions.columns import FLIGHT_KEY
from skyroutes.operators.lineage import ensure_checkpoint_dir
from skyroutes.plans.tables import flights
from skyroutes.sources.flights import latest_deliveries

#: Numbers known when a flight leaves; a missing one counts as 0.
KNOWN_AT_DEPARTURE = """
SELECT *, double(DepDelay) AS late, double(greatest(DepDelay, 0)) AS only_late, coalesce(double(Distance), 0D) AS miles,
       coalesce(sin(radians(CRSDepTime * 0.15)), 0D) AS clock_sin, coalesce(cos(radians(CRSDepTime * 0.15)), 0D) AS clock_cos,
       coalesce(sin(radians(Month * 30)), 0D) AS season_sin, coalesce(cos(radians(Month * 30)), 0D) AS season_cos,
       coalesce(UniqueCarrier, '') AS airline
FROM __THIS__
"""


def learn_delays(known: DataFrame) -> PipelineModel:
    """Fit the model to flights with known ``DepDelay`` and ``ArrDelay``; a carrier not seen here has no effect of its own."""
    numbers = ["late", "only_late", "miles", "clock_sin", "clock_cos", "season_sin", "season_cos"]
    steps = [SQLTransformer(statement=KNOWN_AT_DEPARTURE),
             StringIndexer(inputCol="airline", outputCol="airline_number", handleInvalid="keep"),
             OneHotEncoder(inputCol="airline_number", outputCol="airline_flags", handleInvalid="keep"),
             VectorAssembler(inputCols=[*numbers, "airline_flags"], outputCol="features"),
             LinearRegression(labelCol="ArrDelay", featuresCol="features", predictionCol="forecast_delay", regParam=1e-3)]
    return Pipeline(stages=steps).fit(known)


def forecast_error(forecasts: DataFrame, usual: float) -> DataFrame:
    """One row: root mean squared error of the forecasts and of always saying ``usual``, and the flights compared."""
    def error(of: F.Column) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col("ArrDelay") - of, 2)))

    return forecasts.where("ArrDelay IS NOT NULL").agg(
        error(F.col("forecast_delay")).alias("error"), error(F.lit(usual)).alias("error_of_mean"), F.count("*").alias("flights"))


def forecast_latest_year(records: DataFrame, folder: str) -> DataFrame:
    """Learn from all years but the latest and forecast that one.

    ``records`` is a flight table with ``load_ts``; each flight's latest record
    counts. The model is saved to ``folder/model`` and loaded again, forecasts
    are written to ``folder/forecasts`` and their error to ``folder/error``.
    Returns the flights of the latest year with a known delay at departure and
    their ``forecast_delay``. Without an earlier year there is nothing to
    learn from, which is an error.
    """
    spark = records.sparkSession
    current = latest_deliveries(records.select(*FLIGHT_KEY, "load_ts", "DepDelay", "ArrDelay", "CRSDepTime", "Distance"), "load_ts")
    latest = records.agg(F.max("Year")).first()[0]
    known = current.where((F.col("Year") < latest) & F.col("ArrDelay").isNotNull())
    usual = known.agg(F.avg("ArrDelay")).first()[0]
    if usual is None:
        raise ValueError("no earlier year with known arrival delays to learn from")
    learn_delays(known.where("DepDelay IS NOT NULL")).write().save(f"{folder}/model")
    asked = current.where((F.col("Year") == latest) & F.col("DepDelay").isNotNull())
    told = PipelineModel.load(f"{folder}/model").transform(asked)
    told.select(*FLIGHT_KEY, "ArrDelay", "forecast_delay").write.parquet(f"{folder}/forecasts")
    forecasts = spark.read.parquet(f"{folder}/forecasts")
    forecast_error(forecasts, usual).write.parquet(f"{folder}/error")
    return forecasts


def delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the delays of the latest year in a data folder; model and error lie beside the session's checkpoints."""
    folder = f"{ensure_checkpoint_dir(spark)}/forecasts/{uuid.uuid4().hex}"
    return forecast_latest_year(flights(spark, data_dir), folder).select(
        F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("DayofMonth").alias("day"),
        F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"), F.col("Origin").alias("airport"),
        F.col("ArrDelay").alias("actual_delay"), "forecast_delay")
