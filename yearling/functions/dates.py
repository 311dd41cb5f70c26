"""Date and time bucketing. Timestamps are bucketed in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    pmod,
    timestamp_micros,
    try_subtract,
    unix_micros,
)

from yearling.functions import ColumnOrName

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
FIRST_DECADE, LAST_DECADE = 1920, 2010


def _floor_to_multiple(value: Column, multiple: int) -> Column:
    return try_subtract(value, pmod(value, lit(multiple)))


def periods_since_epoch(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return call_function(
        "div",
        _floor_to_multiple(unix_micros(timestamp), period_micros),
        lit(period_micros),
    )


def day_number(timestamp: ColumnOrName) -> Column:
    return periods_since_epoch(timestamp, DAY_MICROS).cast("int")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    return timestamp_micros(_floor_to_multiple(unix_micros(timestamp), HOUR_MICROS))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date. Day 0 (1970-01-01) was a Thursday."""
    return date_from_unix_date(_floor_to_multiple(day_number(timestamp) + 3, 7) - 3)


def floor_to_decade(year: ColumnOrName) -> Column:
    """Round a fractional year down to a multiple of ten."""
    return _floor_to_multiple(floor(year), 10)


def clamped_decade(year: ColumnOrName) -> Column:
    """Return the year's decade, clamped to the first and last decades of the catalogue."""
    return floor_to_decade(
        least(greatest(year, lit(FIRST_DECADE)), lit(LAST_DECADE))
    ).cast("int")
