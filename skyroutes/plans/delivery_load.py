"""Loading delivered flight files into the flight table.

Each load merges the lines of delivered files with the table as it is and
writes a new version of it, with the rejected lines beside it. A record keeps
the file and line it came from, and of a flight's records always the same one
wins, so neither the order of loads nor loading a file twice changes the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.functions.columns import FLIGHT_COLUMNS, FLIGHT_KEY
from skyroutes.operators.lineage import ensure_checkpoint_dir
from skyroutes.plans.tables import flights, raw_flight_lines
from skyroutes.sources.flights import parse_flight_lines, rejected_flight_lines

#: Where and when a line was delivered.
DELIVERY = ("file_name", "line_no", "received_at")


def merge_deliveries(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The flight table after a load: one row per flight, from its latest record.

    ``lines`` has ``line`` and the columns of DELIVERY; ``stored`` has the
    flight columns, ``load_ts`` and, if it was written by a load before,
    ``file_name`` and ``line_no``. Of records delivered at the same moment,
    one that never came from a file wins, then the greatest file name, then the
    greatest line number.
    """
    for name, kind in (("file_name", "string"), ("line_no", "bigint")):
        if name not in stored.columns:
            stored = stored.withColumn(name, F.lit(None).cast(kind))
    columns = [*FLIGHT_COLUMNS, "load_ts", "file_name", "line_no"]
    loaded = parse_flight_lines(lines, keep=DELIVERY, file_col="file_name").dropna(subset=[*FLIGHT_KEY, "Dest"])
    records = stored.select(*columns).unionByName(loaded.withColumnRenamed("received_at", "load_ts").select(*columns))
    others = [c for c in columns if c not in FLIGHT_KEY]
    order = F.struct("load_ts", F.col("file_name").isNull().alias("original"), "file_name", "line_no",
                     *(c for c in others if c not in ("load_ts", "file_name", "line_no")))
    latest = records.groupBy(*FLIGHT_KEY).agg(F.max(order).alias("record"))
    return latest.select(*(F.col(c) if c in FLIGHT_KEY else F.col("record")[c].alias(c) for c in columns))


def load_deliveries(lines: DataFrame, stored: DataFrame, folder: str) -> DataFrame:
    """Write the merged table to ``folder/flights`` and rejected lines, with reasons, to ``folder/rejects``.

    The folder must be a new one: the table that is read is never overwritten,
    so a load that fails leaves it as it was. Returns the written table.
    """
    rejected_flight_lines(lines, keep=DELIVERY, file_col="file_name").write.parquet(f"{folder}/rejects")
    merge_deliveries(lines, stored).write.parquet(f"{folder}/flights")
    return stored.sparkSession.read.parquet(f"{folder}/flights")


def flight_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered lines of a data folder into its flights; the new table lies beside the session's checkpoints."""
    folder = f"{ensure_checkpoint_dir(spark)}/loads/{uuid.uuid4().hex}"
    table = load_deliveries(raw_flight_lines(spark, data_dir), flights(spark, data_dir), folder)
    return table.select(
        F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("DayofMonth").alias("day"),
        F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"), F.col("Origin").alias("airport"),
        F.col("Dest").alias("dst"), F.col("ArrDelay").alias("arr_delay"), F.col("load_ts").alias("delivered_at"))
