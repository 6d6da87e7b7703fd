"""The forecast of arrival delays: its accuracy, and that it never looks at what it forecasts."""

import os

import pytest
from pyspark.sql import functions as F

from skyroutes.functions.columns import FLIGHT_KEY
from skyroutes.plans.delay_forecast import forecast_latest_year
from tests.conftest import data_root


def test_forecasts_are_accurate_and_do_not_depend_on_the_outcome(spark, sf001, tmp_path):
    flights = spark.read.parquet(os.path.join(sf001, "flights.parquet"))
    first = forecast_latest_year(flights, f"{tmp_path}/a")
    error = spark.read.parquet(f"{tmp_path}/a/error").first()
    assert error.flights > 1000 and error.error <= 0.6 * error.error_of_mean
    assert first.where("forecast_delay IS NULL").count() == 0
    latest = flights.agg(F.max("Year")).first()[0]
    changed = flights.withColumn("ArrDelay", F.when(F.col("Year") < latest, F.col("ArrDelay")).otherwise(999))
    second = forecast_latest_year(changed, f"{tmp_path}/b").withColumnRenamed("forecast_delay", "other")
    both = first.join(second, list(FLIGHT_KEY))
    assert both.count() > 1000 and both.where("abs(forecast_delay - other) > 1e-6").count() == 0


def test_odd_rows_get_a_forecast_and_one_year_is_not_enough(spark, tmp_path):
    flights = spark.read.parquet(os.path.join(data_root(), "odd", "flights.parquet"))
    assert forecast_latest_year(flights, f"{tmp_path}/a").where("forecast_delay IS NULL").count() == 0
    with pytest.raises(ValueError, match="no earlier year"):
        forecast_latest_year(flights.where("Year = 2006"), f"{tmp_path}/b")
