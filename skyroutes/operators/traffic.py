"""Route, monthly and weekly flight statistics.

Every operator takes a flight DataFrame and returns a lazy DataFrame; column
names are keyword arguments so any origin-destination table fits. Counting
is always a grouped aggregation with a partial (map-side) step, so a hub
airport that carries a large share of all rows reaches the shuffle as one
partial row per task. "Pick the best airport per month" is an aggregation
too (``min`` of a struct), never a sort of a whole month.

Monthly operators group on the month number alone, so the same month of
different years merges; callers filter to one year when they want to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroutes.functions.columns import flight_date


def endpoints(df: DataFrame, *keep: str, origin: str = "Origin", dest: str = "Dest",
              with_role: bool = False) -> DataFrame:
    """Two rows per flight, one for each end: ``airport`` plus the ``keep`` columns.

    A flight with the same origin and destination therefore counts twice for
    that airport. With ``with_role`` the rows carry ``is_departure``.
    """
    ends = [F.struct(F.col(origin).alias("airport"), F.lit(True).alias("is_departure")),
            F.struct(F.col(dest).alias("airport"), F.lit(False).alias("is_departure"))]
    out = df.select(*[F.col(k) for k in keep], F.explode(F.array(*ends)).alias("_e"))
    cols = [F.col(k) for k in keep] + [F.col("_e.airport").alias("airport")]
    if with_role:
        cols.append(F.col("_e.is_departure").alias("is_departure"))
    return out.select(*cols)


def _flights(weight: str | None) -> Column:
    """Flights of a group: its rows, or the sum of ``weight`` if a row stands for several flights."""
    return (F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("flights")


def daily_routes(df: DataFrame) -> DataFrame:
    """One row per route and day, with its ``flights`` and their miles as ``Distance``.

    Every operator here that takes ``weight="flights"`` gives the same result
    on these rows as on the flights themselves. Unknown ends and impossible
    dates are kept, since some statistics count them.
    """
    return (df.groupBy("Year", "Month", "DayofMonth", "Origin", "Dest")
            .agg(_flights(None), F.sum(F.col("Distance").cast("bigint")).alias("Distance")))


def _pick(order: Column, value: Column) -> Column:
    """Aggregate that keeps ``value`` from the row with the smallest ``order``."""
    return F.min(F.struct(order.alias("o"), value.alias("v"))).getField("v")


def top_routes(df: DataFrame, n: int = 5, origin: str = "Origin", dest: str = "Dest",
               weight: str | None = None) -> DataFrame:
    """The ``n`` directed routes with most flights: ``origin, dest, flights``.

    Ties are broken by route name, so the result is reproducible. Flights with
    an unknown end have no route and are left out.
    """
    return (df.where(F.col(origin).isNotNull() & F.col(dest).isNotNull())
            .groupBy(F.col(origin).alias("origin"), F.col(dest).alias("dest"))
            .agg(_flights(weight))
            .orderBy(F.desc("flights"), "origin", "dest")
            .limit(n))


def monthly_airport_leader(df: DataFrame, airport_col: str = "Origin", maximum: bool = True,
                           metric: str = "inverse_share", month: str = "Month",
                           weight: str | None = None) -> DataFrame:
    """Per month, the airport with the largest or smallest value of ``metric``.

    ``metric="share"``: the airport's flights in the month divided by all
    flights of the month. ``metric="inverse_share"``: the month's flights
    divided by the airport's, in integer division, as a double. The inverse
    share is largest for the quietest airport, so ``maximum=True`` with it
    picks a quiet airport and ``maximum=False`` a busy one.

    Rows with a NULL airport count towards the month only. Ties go to the smallest code.
    Result columns: ``month, airport`` and the metric.
    """
    if metric not in ("share", "inverse_share"):
        raise ValueError(f"unknown metric {metric!r}")
    counts = (df.groupBy(F.col(month).alias("month"), F.col(airport_col).alias("airport"))
              .agg(_flights(weight).alias("n")))
    totals = counts.groupBy("month").agg(F.sum("n").alias("total"))
    counts = counts.where(F.col("airport").isNotNull())
    value = (F.col("n") / F.col("total")) if metric == "share" else \
        F.expr("total div n").cast("double")
    scored = counts.join(totals, "month").select("month", "airport", value.alias(metric))
    order = -F.col(metric) if maximum else F.col(metric)
    return (scored.groupBy("month")
            .agg(_pick(F.struct(order, F.col("airport")), F.col("airport")).alias("airport"),
                 _pick(F.struct(order, F.col("airport")), F.col(metric)).alias(metric))
            .orderBy("month"))


def monthly_min_distance(df: DataFrame, month: str = "Month", distance: str = "Distance",
                         origin: str = "Origin", dest: str = "Dest") -> DataFrame:
    """Per month, the airport with the fewest total miles over its departures and arrivals.

    Each flight gives its distance to both ends (twice to one airport for a
    self-loop); a NULL distance counts as 0. Ties go to the smallest code.
    Columns: ``month, airport, miles``.
    """
    miles = (endpoints(df.select(F.col(month).alias("month"),
                                 F.coalesce(F.col(distance).cast("bigint"), F.lit(0)).alias("d"),
                                 origin, dest),
                       "month", "d", origin=origin, dest=dest)
             .where(F.col("airport").isNotNull())
             .groupBy("month", "airport").agg(F.sum("d").alias("miles")))
    key = F.struct(F.col("miles"), F.col("airport"))
    return (miles.groupBy("month")
            .agg(_pick(key, F.col("airport")).alias("airport"), _pick(key, F.col("miles")).alias("miles"))
            .orderBy("month"))


def monthly_progression(df: DataFrame, month: str = "Month", origin: str = "Origin",
                        dest: str = "Dest", weight: str | None = None) -> DataFrame:
    """Per airport, the month-by-month count of arrivals plus departures.

    One row per airport and month with flights (``airport, month, flights,
    pos``); ``pos`` is the month's 1-based position among that airport's
    months. The window runs over already aggregated rows, at most twelve per
    airport.
    """
    keep = [] if weight is None else [weight]
    counts = (endpoints(df.select(F.col(month).alias("month"), *keep, origin, dest), "month", *keep,
                        origin=origin, dest=dest)
              .where(F.col("airport").isNotNull())
              .groupBy("airport", "month").agg(_flights(weight)))
    w = Window.partitionBy("airport").orderBy("month")
    return counts.select("airport", "month", "flights", F.row_number().over(w).alias("pos"))


def monthly_progression_lists(df: DataFrame, **kw) -> DataFrame:
    """The same series as one row per airport: ``airport, series`` of ``(month, flights)``."""
    rows = monthly_progression(df, **kw)
    return rows.groupBy("airport").agg(
        F.sort_array(F.collect_list(F.struct("month", "flights"))).alias("series"))


def flights_by_month(df: DataFrame, month: str = "Month", weight: str | None = None) -> DataFrame:
    """Flights per month number, years merged: ``month, flights``."""
    return df.groupBy(F.col(month).alias("month")).agg(_flights(weight)).orderBy("month")


def flights_by_year_month(df: DataFrame, year: str = "Year", month: str = "Month") -> DataFrame:
    """Flights per year and month: ``year, month, flights``."""
    return (df.groupBy(F.col(year).alias("year"), F.col(month).alias("month"))
            .agg(F.count(F.lit(1)).alias("flights")).orderBy("year", "month"))


def airport_monthly_traffic(df: DataFrame, year: str = "Year", month: str = "Month",
                            origin: str = "Origin", dest: str = "Dest") -> DataFrame:
    """Departures, arrivals and movements per airport, year and month.

    One pass over the flights: each row becomes its two ends, and one
    aggregation counts both roles.
    """
    ends = endpoints(df.select(F.col(year).alias("year"), F.col(month).alias("month"), origin, dest),
                     "year", "month", origin=origin, dest=dest, with_role=True)
    dep = F.sum(F.when(F.col("is_departure"), 1).otherwise(0)).cast("bigint")
    arr = F.sum(F.when(F.col("is_departure"), 0).otherwise(1)).cast("bigint")
    return (ends.where(F.col("airport").isNotNull())
            .groupBy("airport", "year", "month")
            .agg(dep.alias("departures"), arr.alias("arrivals"))
            .withColumn("movements", F.col("departures") + F.col("arrivals")))


def busiest_airport_by_year_month(df: DataFrame, year: str = "Year", month: str = "Month",
                                  origin: str = "Origin", dest: str = "Dest") -> DataFrame:
    """Per year and month, the airport with most movements and its share of all movements.

    ``share = movements / (2 * flights of the month)``. Ties go to the
    smallest code.
    """
    per_airport = (endpoints(df.select(F.col(year).alias("year"), F.col(month).alias("month"), origin, dest),
                             "year", "month", origin=origin, dest=dest)
                   .groupBy("year", "month", "airport").agg(F.count(F.lit(1)).alias("movements")))
    # min over (-movements, airport) gives the busiest airport, ties to the smallest code.
    best = F.min(F.when(F.col("airport").isNotNull(),
                        F.struct((-F.col("movements")).alias("o"), F.col("airport").alias("a"),
                                 F.col("movements").alias("m"))))
    out = (per_airport.groupBy("year", "month")
           .agg(best.alias("_b"), F.sum("movements").alias("_all")))
    return out.where(F.col("_b").isNotNull()).select(
        "year", "month", F.col("_b.a").alias("airport"), F.col("_b.m").alias("movements"),
        (F.col("_b.m") / F.col("_all")).alias("share"))


def route_reciprocity(df: DataFrame, origin: str = "Origin", dest: str = "Dest") -> DataFrame:
    """Flights in each direction for every unordered airport pair with flights.

    ``airport_a < airport_b``; ``a_to_b`` and ``b_to_a`` count the flights each
    way. Self-loops and rows with a NULL end are left out.
    """
    o, d = F.col(origin), F.col(dest)
    a, b = F.least(o, d), F.greatest(o, d)
    forward = F.sum(F.when(o == a, 1).otherwise(0)).cast("bigint")
    backward = F.sum(F.when(o == a, 0).otherwise(1)).cast("bigint")
    return (df.where(o.isNotNull() & d.isNotNull() & (o != d))
            .groupBy(a.alias("airport_a"), b.alias("airport_b"))
            .agg(forward.alias("a_to_b"), backward.alias("b_to_a")))


def unknown_airports(df: DataFrame, airports: DataFrame, code_col: str = "iata",
                     origin: str = "Origin", dest: str = "Dest") -> DataFrame:
    """Codes flown to or from that the airport table lacks, with their traffic.

    Codes are compared exactly, so padded or lower-case forms of a listed
    code are unknown. Flights are reduced to one row per code before the
    anti-join, so the join is between two small tables.
    """
    traffic = airport_code_traffic(df, origin=origin, dest=dest)
    known = airports.select(F.col(code_col).alias("code"))
    return traffic.join(known, "code", "left_anti")


def airport_code_traffic(df: DataFrame, origin: str = "Origin", dest: str = "Dest") -> DataFrame:
    """Departures and arrivals per airport code: ``code, departures, arrivals``."""
    ends = endpoints(df.select(origin, dest), origin=origin, dest=dest, with_role=True)
    dep = F.sum(F.when(F.col("is_departure"), 1).otherwise(0)).cast("bigint")
    arr = F.sum(F.when(F.col("is_departure"), 0).otherwise(1)).cast("bigint")
    return (ends.where(F.col("airport").isNotNull())
            .groupBy(F.col("airport").alias("code"))
            .agg(dep.alias("departures"), arr.alias("arrivals")))


def isolated_airports(df: DataFrame, airports: DataFrame, code_col: str = "iata", name_col: str = "airport",
                      origin: str = "Origin", dest: str = "Dest") -> DataFrame:
    """Listed airports that no flight leaves from or arrives at: ``iata, airport``."""
    used = (endpoints(df.select(origin, dest), origin=origin, dest=dest)
            .where(F.col("airport").isNotNull())
            .select(F.col("airport").alias(code_col)).distinct())
    return airports.select(code_col, name_col).join(used, code_col, "left_anti")


def weekly_route_weeks(df: DataFrame, n: int, by_year: bool = False, year: str = "Year",
                       month: str = "Month", day: str = "DayofMonth", origin: str = "Origin",
                       dest: str = "Dest", weight: str | None = None) -> DataFrame:
    """Per route, the number of ISO weeks in which it has exactly ``n`` flights.

    The week key is the ISO week number alone, so weeks of different years
    merge and 31 December can share week 1 with January; ``by_year=True``
    keys weeks by their ISO week-numbering year as well. Rows whose date
    parts form no real date, or with an unknown end, are left out. Columns: ``origin, dest, weeks``;
    routes with no such week have no row.
    """
    date = flight_date(year, month, day)
    keys = [F.col(origin).alias("origin"), F.col(dest).alias("dest"), F.weekofyear(date).alias("week")]
    if by_year:
        keys.append(F.expr(f"extract(YEAROFWEEK FROM {_sql_date(year, month, day)})").alias("week_year"))
    per_week = (df.where(date.isNotNull() & F.col(origin).isNotNull() & F.col(dest).isNotNull())
                .groupBy(*keys).agg(_flights(weight))
                .where(F.col("flights") == F.lit(n)))
    return per_week.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("weeks"))


def _sql_date(year: str, month: str, day: str) -> str:
    return f"CAST(try_make_timestamp_ntz(`{year}`, `{month}`, `{day}`, 0, 0, 0) AS DATE)"


def weekly_route(df: DataFrame, n: int, maximum: bool = True, rank_by: str = "route", **kw) -> DataFrame:
    """One route from ``weekly_route_weeks``: at most one row ``origin, dest, weeks``.

    ``rank_by="route"`` takes the alphabetically last route (``maximum``) or
    first one, whatever its week count. ``rank_by="weeks"`` takes the route
    with most (or fewest) such weeks, ties by route name. No qualifying
    route gives an empty result.
    """
    weeks = weekly_route_weeks(df, n, **kw)
    if rank_by == "route":
        order = [F.desc("origin"), F.desc("dest")] if maximum else [F.asc("origin"), F.asc("dest")]
    elif rank_by == "weeks":
        order = [F.desc("weeks") if maximum else F.asc("weeks"), F.asc("origin"), F.asc("dest")]
    else:
        raise ValueError(f"unknown rank_by {rank_by!r}")
    return weeks.orderBy(*order).limit(1)
