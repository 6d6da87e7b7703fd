"""Column-level building blocks: flight dates, tokens and word normalisation."""

from skyroutes.functions.columns import (
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_STRING_COLUMNS,
    flight_date,
    normalise_key,
    normalise_word,
    tokens,
)

__all__ = [
    "FLIGHT_COLUMNS",
    "FLIGHT_KEY",
    "FLIGHT_STRING_COLUMNS",
    "flight_date",
    "normalise_key",
    "normalise_word",
    "tokens",
]
