"""Named flight-statistics queries over a data folder.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns a lazy result. The ``*_SQL``
constants state the same results in plain SQL over views named like the
tables; the tests run them on DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyroutes.functions.columns import FLIGHT_KEY
from skyroutes.operators import approx, punctuality, schedules, traffic, trips
from skyroutes.operators.lineage import tasks_for
from skyroutes.plans.tables import airports, carriers, flights, raw_flight_lines
from skyroutes.sources.flights import current_deliveries, latest_deliveries, parse_flight_lines


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five directed routes with most flights."""
    return traffic.top_routes(flights(spark, data_dir), n=5)


TOP_ROUTES_SQL = """
SELECT Origin AS origin, Dest AS dest, count(*) AS flights
FROM flights GROUP BY Origin, Dest
ORDER BY flights DESC, origin, dest LIMIT 5
"""


def flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights in each calendar month, years merged."""
    return traffic.flights_by_month(flights(spark, data_dir))


FLIGHTS_BY_MONTH_SQL = """
SELECT Month AS month, count(*) AS flights FROM flights GROUP BY Month
"""


def yearly_flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per year and month."""
    return traffic.flights_by_year_month(flights(spark, data_dir))


YEAR_MONTH_FLIGHTS_SQL = """
SELECT Year AS year, Month AS month, count(*) AS flights FROM flights GROUP BY Year, Month
"""


def airport_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and movements per airport, year and month."""
    return traffic.airport_monthly_traffic(flights(spark, data_dir))


AIRPORT_MONTHLY_TRAFFIC_SQL = """
WITH ends AS (
  SELECT Origin AS airport, Year, Month, 1 AS dep, 0 AS arr FROM flights
  UNION ALL
  SELECT Dest AS airport, Year, Month, 0 AS dep, 1 AS arr FROM flights)
SELECT airport, Year AS year, Month AS month,
       CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(count(*) AS BIGINT) AS movements
FROM ends WHERE airport IS NOT NULL GROUP BY airport, Year, Month
"""


def busiest_airport_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and month, the airport with most movements and its share of all movements."""
    return traffic.busiest_airport_by_year_month(flights(spark, data_dir))


BUSIEST_AIRPORT_BY_YEAR_MONTH_SQL = """
WITH ends AS (
  SELECT Year, Month, Origin AS airport FROM flights
  UNION ALL SELECT Year, Month, Dest AS airport FROM flights),
per AS (SELECT Year, Month, airport, count(*) AS movements FROM ends GROUP BY ALL),
tot AS (SELECT Year, Month, count(*) AS rows_ FROM flights GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Year, Month ORDER BY movements DESC, airport) AS rn
  FROM per WHERE airport IS NOT NULL)
SELECT r.Year AS year, r.Month AS month, r.airport, r.movements,
       r.movements / (2.0 * t.rows_) AS share
FROM ranked r JOIN tot t USING (Year, Month) WHERE rn = 1
"""


def monthly_share_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the departure airport with the largest share of the month's flights."""
    return traffic.monthly_airport_leader(flights(spark, data_dir), "Origin", maximum=True, metric="share")


MONTHLY_SHARE_LEADER_SQL = """
WITH per AS (SELECT Month, Origin AS airport, count(*) AS n FROM flights WHERE Origin IS NOT NULL GROUP BY ALL),
tot AS (SELECT Month, sum(n) AS total FROM per GROUP BY Month),
scored AS (SELECT p.Month, p.airport, p.n / t.total AS share FROM per p JOIN tot t USING (Month))
SELECT Month AS month, airport, share FROM (
  SELECT *, row_number() OVER (PARTITION BY Month ORDER BY share DESC, airport) AS rn FROM scored)
WHERE rn = 1
"""


def _inverse_share_sql(column: str, descending: bool) -> str:
    order = "DESC" if descending else "ASC"
    return f"""
WITH per AS (SELECT Month, {column} AS airport, count(*) AS n FROM flights
             WHERE {column} IS NOT NULL GROUP BY ALL),
tot AS (SELECT Month, sum(n) AS total FROM per GROUP BY Month),
scored AS (SELECT p.Month, p.airport, CAST(CAST(t.total AS BIGINT) // p.n AS DOUBLE) AS inverse_share
           FROM per p JOIN tot t USING (Month))
SELECT Month AS month, airport, inverse_share FROM (
  SELECT *, row_number() OVER (PARTITION BY Month ORDER BY inverse_share {order}, airport) AS rn FROM scored)
WHERE rn = 1
"""


def monthly_max_inverse_share_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the arrival airport with the largest inverse share (a quiet airport)."""
    return traffic.monthly_airport_leader(flights(spark, data_dir), "Dest", maximum=True)


MONTHLY_MAX_INVERSE_SHARE_DEST_SQL = _inverse_share_sql("Dest", True)


def monthly_min_inverse_share_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the arrival airport with the smallest inverse share (a busy airport)."""
    return traffic.monthly_airport_leader(flights(spark, data_dir), "Dest", maximum=False)


MONTHLY_MIN_INVERSE_SHARE_DEST_SQL = _inverse_share_sql("Dest", False)


def monthly_max_inverse_share_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the departure airport with the largest inverse share (a quiet airport)."""
    return traffic.monthly_airport_leader(flights(spark, data_dir), "Origin", maximum=True)


MONTHLY_MAX_INVERSE_SHARE_ORIGIN_SQL = _inverse_share_sql("Origin", True)


def monthly_min_inverse_share_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the departure airport with the smallest inverse share (a busy airport)."""
    return traffic.monthly_airport_leader(flights(spark, data_dir), "Origin", maximum=False)


MONTHLY_MIN_INVERSE_SHARE_ORIGIN_SQL = _inverse_share_sql("Origin", False)


def monthly_min_distance_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the airport with the fewest total miles over its departures and arrivals."""
    return traffic.monthly_min_distance(flights(spark, data_dir))


MONTHLY_MIN_DISTANCE_AIRPORT_SQL = """
WITH ends AS (
  SELECT Month, Origin AS airport, coalesce(Distance, 0) AS d FROM flights
  UNION ALL SELECT Month, Dest AS airport, coalesce(Distance, 0) AS d FROM flights),
per AS (SELECT Month, airport, CAST(sum(d) AS BIGINT) AS miles FROM ends WHERE airport IS NOT NULL GROUP BY ALL)
SELECT Month AS month, airport, miles FROM (
  SELECT *, row_number() OVER (PARTITION BY Month ORDER BY miles, airport) AS rn FROM per)
WHERE rn = 1
"""


def monthly_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport, its month-by-month count of arrivals plus departures, in month order."""
    return traffic.monthly_progression(flights(spark, data_dir))


MONTHLY_PROGRESSION_SQL = """
WITH ends AS (SELECT Month, Origin AS airport FROM flights UNION ALL SELECT Month, Dest FROM flights),
per AS (SELECT airport, Month AS month, count(*) AS flights FROM ends WHERE airport IS NOT NULL GROUP BY ALL)
SELECT airport, month, flights, CAST(row_number() OVER (PARTITION BY airport ORDER BY month) AS INTEGER) AS pos
FROM per
"""


def route_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights each way for every unordered airport pair linked by flights."""
    return traffic.route_reciprocity(flights(spark, data_dir))


ROUTE_RECIPROCITY_SQL = """
SELECT least(Origin, Dest) AS airport_a, greatest(Origin, Dest) AS airport_b,
       CAST(sum(CASE WHEN Origin < Dest THEN 1 ELSE 0 END) AS BIGINT) AS a_to_b,
       CAST(sum(CASE WHEN Origin < Dest THEN 0 ELSE 1 END) AS BIGINT) AS b_to_a
FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND Origin <> Dest
GROUP BY ALL
"""


def unknown_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes flown to or from that the airport table lacks, with their traffic."""
    return traffic.unknown_airports(flights(spark, data_dir), airports(spark, data_dir))


UNKNOWN_AIRPORTS_SQL = """
WITH ends AS (SELECT Origin AS code, 1 AS dep, 0 AS arr FROM flights
              UNION ALL SELECT Dest, 0, 1 FROM flights)
SELECT code, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM ends WHERE code IS NOT NULL AND code NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
GROUP BY code
"""


def isolated_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed airports that no flight departs from or arrives at."""
    return traffic.isolated_airports(flights(spark, data_dir), airports(spark, data_dir))


ISOLATED_AIRPORTS_SQL = """
SELECT iata, airport FROM airports a
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.Origin = a.iata OR f.Dest = a.iata)
"""


def approx_distinct_routes_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct destinations per departure airport."""
    return approx.approx_distinct_destinations(flights(spark, data_dir))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distance per calendar month."""
    return approx.approx_distance_quantiles(flights(spark, data_dir))


def _weekly(spark: SparkSession, data_dir: str, n: int, maximum: bool, rank_by: str) -> DataFrame:
    return traffic.weekly_route(flights(spark, data_dir), n, maximum=maximum, rank_by=rank_by)


def weekly_exact_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the number of ISO weeks (years merged) with exactly three flights."""
    return traffic.weekly_route_weeks(flights(spark, data_dir), 3)


WEEK_KEYED_FLIGHTS = """
WITH dated AS (
  SELECT Origin AS origin, Dest AS dest,
         TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS d FROM flights),
per_week AS (SELECT origin, dest, weekofyear(d) AS week, count(*) AS n FROM dated WHERE d IS NOT NULL GROUP BY ALL)
"""

WEEKLY_EXACT_ROUTES_SQL = WEEK_KEYED_FLIGHTS + """
SELECT origin, dest, count(*) AS weeks FROM per_week WHERE n = 3 GROUP BY origin, dest
"""


def weekly_exact_routes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the number of ISO weeks with exactly three flights, weeks kept apart by their ISO year."""
    return traffic.weekly_route_weeks(flights(spark, data_dir), 3, by_year=True)


WEEKLY_EXACT_ROUTES_BY_YEAR_SQL = """
WITH dated AS (
  SELECT Origin AS origin, Dest AS dest,
         TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS d FROM flights),
per_week AS (SELECT origin, dest, isoyear(d) AS week_year, weekofyear(d) AS week, count(*) AS n
             FROM dated WHERE d IS NOT NULL GROUP BY ALL)
SELECT origin, dest, count(*) AS weeks FROM per_week WHERE n = 3 GROUP BY origin, dest
"""


def weekly_last_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alphabetically last route that has weeks with exactly three flights."""
    return _weekly(spark, data_dir, 3, True, "route")


WEEKLY_LAST_ROUTE_SQL = WEEK_KEYED_FLIGHTS + """
SELECT origin, dest, count(*) AS weeks FROM per_week WHERE n = 3 GROUP BY origin, dest
ORDER BY origin DESC, dest DESC LIMIT 1
"""


def weekly_first_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alphabetically first route that has weeks with exactly two flights."""
    return _weekly(spark, data_dir, 2, False, "route")


WEEKLY_FIRST_ROUTE_SQL = WEEK_KEYED_FLIGHTS + """
SELECT origin, dest, count(*) AS weeks FROM per_week WHERE n = 2 GROUP BY origin, dest
ORDER BY origin, dest LIMIT 1
"""


def weekly_most_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route with most weeks of exactly three flights."""
    return _weekly(spark, data_dir, 3, True, "weeks")


WEEKLY_MOST_WEEKS_SQL = WEEK_KEYED_FLIGHTS + """
SELECT origin, dest, count(*) AS weeks FROM per_week WHERE n = 3 GROUP BY origin, dest
ORDER BY weeks DESC, origin, dest LIMIT 1
"""


def weekly_fewest_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route with fewest weeks of exactly two flights."""
    return _weekly(spark, data_dir, 2, False, "weeks")


WEEKLY_FEWEST_WEEKS_SQL = WEEK_KEYED_FLIGHTS + """
SELECT origin, dest, count(*) AS weeks FROM per_week WHERE n = 2 GROUP BY origin, dest
ORDER BY weeks, origin, dest LIMIT 1
"""


def delivered_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flight records from the raw CSV deliveries.

    Lines are parsed into typed records; a flight delivered again (next
    month's file, a correction file) keeps the record of the latest file.
    """
    parsed = parse_flight_lines(raw_flight_lines(spark, data_dir), keep=("received_at",),
                                file_col="file_name")
    return current_deliveries(parsed, "received_at")


def raw_flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per year and month in the raw deliveries, each flight once in its latest version."""
    return traffic.flights_by_year_month(delivered_flights(spark, data_dir))


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per flight from the flight table, latest ``load_ts`` first."""
    return latest_deliveries(flights(spark, data_dir), "load_ts")


def current_flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per year and month after repeated and revised deliveries are reduced to one."""
    return traffic.flights_by_year_month(current_flights(spark, data_dir))


CURRENT_FLIGHTS_BY_MONTH_SQL = """
SELECT Year AS year, Month AS month, count(*) AS flights FROM (
  SELECT DISTINCT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin FROM flights)
GROUP BY Year, Month
"""


def carrier_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier, year and month, with the carrier's name."""
    return punctuality.carrier_monthly_traffic(flights(spark, data_dir), carriers(spark, data_dir))


CARRIER_MONTHLY_TRAFFIC_SQL = """
SELECT UniqueCarrier AS carrier, Year AS year, Month AS month, any_value(description) AS carrier_name,
       count(*) AS flights
FROM flights LEFT JOIN carriers ON code = UniqueCarrier GROUP BY UniqueCarrier, Year, Month
"""


def revised_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose later delivery changed the arrival delay or taxi-in time, with the first and current values."""
    return punctuality.revised_arrivals(flights(spark, data_dir))


REVISED_ARRIVALS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (flight ORDER BY load_ts) AS early, row_number() OVER (flight ORDER BY load_ts DESC) AS late
  FROM flights
  WINDOW flight AS (PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin))
SELECT f.Year AS year, f.Month AS month, f.DayofMonth AS day, f.UniqueCarrier AS carrier, f.FlightNum AS flight_num,
       f.Origin AS airport, f.ArrDelay AS first_arr_delay, c.ArrDelay AS current_arr_delay,
       f.TaxiIn AS first_taxi_in, c.TaxiIn AS current_taxi_in
FROM numbered f JOIN numbered c USING (Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin)
WHERE f.early = 1 AND c.late = 1
  AND (f.ArrDelay IS DISTINCT FROM c.ArrDelay OR f.TaxiIn IS DISTINCT FROM c.TaxiIn)
"""


def route_distance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose flights report different distances, with the spread."""
    return punctuality.route_distance_conflicts(flights(spark, data_dir))


ROUTE_DISTANCE_CONFLICTS_SQL = """
SELECT Origin AS src, Dest AS dst, count(DISTINCT Distance) AS distances, min(Distance) AS min_distance,
       max(Distance) AS max_distance, max(Distance) - min(Distance) AS spread
FROM flights GROUP BY Origin, Dest HAVING count(DISTINCT Distance) >= 2
"""


def punctuality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations, delays and their causes by carrier, airport, weekday and hour, each flight in its latest version."""
    columns = dict.fromkeys((*FLIGHT_KEY, *punctuality.PUNCTUALITY_COLUMNS, "load_ts"))
    return punctuality.punctuality(latest_deliveries(flights(spark, data_dir).select(*columns), "load_ts"))


PUNCTUALITY_REPORT_SQL = """
WITH latest AS (
  SELECT * FROM flights QUALIFY row_number() OVER (
    PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin ORDER BY load_ts DESC) = 1),
views AS (
  SELECT 'carrier' AS dimension, UniqueCarrier AS value, * FROM latest
  UNION ALL SELECT 'departure', Origin, * FROM latest
  UNION ALL SELECT 'arrival', Dest, * FROM latest
  UNION ALL SELECT 'weekday', CAST(DayOfWeek AS VARCHAR), * FROM latest
  UNION ALL SELECT 'hour', CAST(CRSDepTime // 100 AS VARCHAR), * FROM latest)
SELECT dimension, value, count(*) AS flights, count(*) FILTER (Cancelled = 1) AS cancelled,
       count(*) FILTER (Diverted = 1) AS diverted, count(*) FILTER (ArrDelay >= 15) AS late,
       avg(ArrDelay) AS mean_delay,
       CAST(coalesce(sum(CarrierDelay), 0) AS BIGINT) AS carrier_minutes,
       CAST(coalesce(sum(WeatherDelay), 0) AS BIGINT) AS weather_minutes,
       CAST(coalesce(sum(NASDelay), 0) AS BIGINT) AS nas_minutes,
       CAST(coalesce(sum(SecurityDelay), 0) AS BIGINT) AS security_minutes,
       CAST(coalesce(sum(LateAircraftDelay), 0) AS BIGINT) AS late_aircraft_minutes
FROM views WHERE value IS NOT NULL GROUP BY dimension, value
"""


def _scheduled(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current flights with only the columns that a question needs."""
    return latest_deliveries(flights(spark, data_dir).select(*FLIGHT_KEY, "load_ts", *columns), "load_ts")


def one_stop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day connections of 45 to 180 minutes between airports without a direct flight."""
    return schedules.one_stop_connections(_scheduled(spark, data_dir, "Dest", "CRSDepTime", "CRSArrTime"))


# One record per flight in SQL, the one with the latest delivery.
CURRENT_FLIGHTS_CTE = """
WITH cur AS (
  SELECT * FROM flights QUALIFY row_number() OVER (
    PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin ORDER BY load_ts DESC NULLS LAST) = 1)"""

ONE_STOP_CONNECTIONS_SQL = CURRENT_FLIGHTS_CTE + """,
timed AS (SELECT *, CRSDepTime // 100 * 60 + CRSDepTime % 100 AS dep, CRSArrTime // 100 * 60 + CRSArrTime % 100 AS arr FROM cur)
SELECT a.Origin AS src, a.Dest AS via, b.Dest AS dst, count(*) AS connections, CAST(min(b.dep - a.arr) AS INTEGER) AS min_wait
FROM timed a JOIN timed b ON a.Year = b.Year AND a.Month = b.Month AND a.DayofMonth = b.DayofMonth AND a.Dest = b.Origin
WHERE a.CRSArrTime >= a.CRSDepTime AND b.dep - a.arr BETWEEN 45 AND 180
  AND a.Origin <> a.Dest AND b.Origin <> b.Dest AND a.Origin <> b.Dest
  AND NOT EXISTS (SELECT 1 FROM cur d WHERE d.Origin = a.Origin AND d.Dest = b.Dest)
GROUP BY ALL
"""


def aircraft_rotation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that leave from another airport than the one their aircraft last reached."""
    return schedules.rotation_breaks(_scheduled(spark, data_dir, "Dest", "CRSDepTime", "TailNum", "Cancelled", "Diverted"))


AIRCRAFT_ROTATION_BREAKS_SQL = CURRENT_FLIGHTS_CTE + """,
flown AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS day FROM cur
  WHERE TailNum NOT IN ('0', 'UNKNOW') AND CRSDepTime IS NOT NULL AND coalesce(Cancelled, 0) <> 1),
sequences AS (
  SELECT *, lag(Dest) OVER w AS last_airport, lag(day) OVER w AS last_day, lag(Diverted) OVER w AS last_diverted
  FROM flown WHERE day IS NOT NULL
  WINDOW w AS (PARTITION BY TailNum ORDER BY day, CRSDepTime, UniqueCarrier NULLS FIRST, FlightNum NULLS FIRST, Origin NULLS FIRST))
SELECT TailNum AS tail_num, day, UniqueCarrier AS carrier, FlightNum AS flight_num, Origin AS airport, last_airport, last_day
FROM sequences WHERE coalesce(last_diverted, 0) <> 1 AND upper(trim(Origin)) <> upper(trim(last_airport))
"""


def earliest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and pair of airports the earliest scheduled arrival of a trip with any number of changes."""
    with tasks_for(spark, flights(spark, data_dir).count()):
        return trips.earliest_arrivals(_scheduled(spark, data_dir, "Dest", "CRSDepTime", "CRSArrTime"))


EARLIEST_TRIPS_SQL = """
WITH RECURSIVE legs AS (
  SELECT DISTINCT TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE) AS day, Origin AS a, Dest AS b,
         CRSDepTime // 100 * 60 + CRSDepTime % 100 AS leaves, CRSArrTime // 100 * 60 + CRSArrTime % 100 AS lands
  FROM (SELECT * FROM flights QUALIFY row_number() OVER (
          PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin ORDER BY load_ts DESC) = 1)
  WHERE CRSArrTime >= CRSDepTime),
trips AS (
  SELECT day, a AS src, b AS dst, lands, 1 AS flights FROM legs WHERE day IS NOT NULL
  UNION
  SELECT t.day, t.src, l.b, l.lands, t.flights + 1
  FROM trips t JOIN legs l ON l.day = t.day AND l.a = t.dst AND l.leaves >= t.lands + 45)
SELECT day, src, dst, min(lands) // 60 * 100 + min(lands) % 60 AS arrival, arg_min(flights, (lands, flights)) AS flights
FROM trips WHERE src <> dst GROUP BY day, src, dst
"""
