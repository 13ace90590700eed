"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400 * MICROS)).cast("int"))
