"""State partitioning of streaming aggregations.

A streaming query fixes the number of partitions of its state when it first
starts (from ``spark.sql.shuffle.partitions``) and keeps it for the life of
its checkpoint. ``state_partitions`` sets that number for one query start
only and puts the session setting back afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    if n is None:
        yield
        return
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
