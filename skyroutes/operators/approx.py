"""Approximate flight aggregates: distinct counts and quantiles.

Both use mergeable sketches (HyperLogLog, Greenwald-Khanna summaries) that
Spark combines partially on the map side, so a hub airport or a busy month
is reduced to one small sketch per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_destinations(df: DataFrame, origin: str = "Origin", dest: str = "Dest",
                                 lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct destinations per departure airport.

    ``airport, est_destinations``. The HLL sketch keeps exact coupons while
    it is small, so airports with few destinations get their exact count;
    large counts have a relative standard error of about
    ``1.04 / sqrt(2 ** lg_config_k)``.
    """
    return (df.where(F.col(origin).isNotNull() & F.col(dest).isNotNull())
            .groupBy(F.col(origin).alias("airport"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(dest), lg_config_k)).cast("double")
                 .alias("est_destinations")))


def approx_distance_quantiles(df: DataFrame, month: str = "Month", distance: str = "Distance",
                              probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate distance quantiles per month number: ``month, p50, p90, p99``.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most ``1 / accuracy`` of the month's rows. NULL distances are
    ignored.
    """
    names = [f"p{round(p * 100):d}" for p in probabilities]
    q = F.percentile_approx(F.col(distance), list(probabilities), accuracy)
    out = (df.where(F.col(distance).isNotNull())
           .groupBy(F.col(month).alias("month")).agg(q.alias("_q")))
    return out.select("month", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
