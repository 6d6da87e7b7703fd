"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 columns of a flight record, in the order of the delivered CSV files.
FLIGHT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Flight columns that hold text; every other flight column is an integer.
FLIGHT_STRING_COLUMNS = frozenset({"UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode"})

# Columns that identify one flight: legs of one flight number on one day leave
# from different airports.
FLIGHT_KEY = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_date(year: str | Column = "Year", month: str | Column = "Month",
                day: str | Column = "DayofMonth") -> Column:
    """The calendar date of a flight, or NULL when the parts form no real date.

    ``try_make_timestamp_ntz`` returns NULL for 30 February or month 13 instead
    of failing the task as ``make_date`` does under ANSI mode.
    """
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(col_of(year), col_of(month), col_of(day), zero, zero, zero).cast("date")


def tokens(line: str | Column) -> Column:
    """Split a line at single spaces the way ``java.lang.String.split(" ")`` does.

    An empty line gives one empty token, a line of only spaces gives none, and
    otherwise trailing spaces are dropped and every single space splits, so
    leading and inner empty tokens are kept. Tabs and other characters never
    split.
    """
    line = col_of(line)
    trimmed = F.rtrim(line)
    only_spaces = (trimmed == F.lit("")) & (line != F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def normalise_word(token: str | Column) -> Column:
    """Lower-case a token character by character and drop every non-letter.

    Spark's ``lower`` follows Java and turns a word-final capital sigma into
    the final form; mapping capital sigma to the medial form first keeps the
    mapping one character at a time. Accents are kept.
    """
    return F.regexp_replace(F.lower(F.translate(col_of(token), "Σ", "σ")), r"\P{L}", "")


def normalise_key(word: str) -> Column:
    """The search key of a word count: lower-cased the same way, not stripped."""
    return F.lower(F.translate(F.lit(word), "Σ", "σ"))
