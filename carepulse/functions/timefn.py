"""Calendar and duration expressions, evaluated in the session time zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month as a date."""
    return F.trunc(F.to_date(ts), "month")


def calendar_year(ts: Column) -> Column:
    return F.year(ts)


def elapsed_micros(start: Column, stop: Column) -> Column:
    return F.unix_micros(stop) - F.unix_micros(start)


def duration_hours(start: Column, stop: Column) -> Column:
    """Exact signed hours between two timestamps, fractions of a second kept."""
    return (elapsed_micros(start, stop).cast("decimal(20,0)") / F.lit(3600000000)).cast(
        "decimal(31,11)"
    )


def duration_hours_double(start: Column, stop: Column) -> Column:
    return elapsed_micros(start, stop).cast("double") / F.lit(3600000000.0)


def age_years(birthdate: Column, ts: Column) -> Column:
    """Completed years from birth to the timestamp's date, truncated toward zero.

    A 29 February birthday is reached on 1 March in common years.
    """
    return F.timestamp_diff("YEAR", birthdate, F.to_date(ts)).cast("int")
