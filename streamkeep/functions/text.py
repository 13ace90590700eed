"""Text helpers: keys, labels and status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key is a UUID: 8-4-4-4-12 hexadecimal digits in any case, nothing else.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def is_uuid(key: Column) -> Column:
    """True when ``key`` is a well-formed UUID; NULL keys give false."""
    return F.coalesce(key.rlike(UUID_PATTERN), F.lit(False))


def user_key(key: Column) -> Column:
    """Key form of a UUID: lower case."""
    return F.lower(key)


def series_label(job: Column, instance: Column) -> Column:
    """Legend label ``job (instance)`` of a scraped target."""
    return F.concat(job, F.lit(" ("), instance, F.lit(")"))


def health_status(value: Column) -> Column:
    """'green' when at least one target is up, 'red' below that, 'no_data' without a value."""
    return F.when(value.isNull(), "no_data").when(value >= 1, "green").otherwise("red")
