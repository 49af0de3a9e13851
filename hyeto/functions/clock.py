"""UTC date and hour expressions computed from epoch seconds."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

HOUR = 3600
DAY = 24 * HOUR

# 9999-12-31 23:59:59 UTC. Larger values are invalid, e.g. milliseconds sent instead of seconds.
LAST_EPOCH_SECOND = 253_402_300_799


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds fall within the years 1970 to 9999."""
    return seconds.between(0, LAST_EPOCH_SECOND)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Invalid values become null instead of overflowing."""
    return timestamp_seconds(when(is_valid_epoch(seconds), seconds))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods elapsed since the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    return timestamp_seconds(period_index * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on a date. Filters on it can be pushed down to file statistics."""
    return datetime.combine(day, time(), UTC)


def start_of_hour(timestamp: Column | str) -> Column:
    return period_start(period_number(timestamp, HOUR), HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def ingest_keys(timestamp: Column | str) -> dict[str, Column]:
    """Return the bronze partition values (``YYYY-MM-DD`` and ``HH``) for a timestamp."""
    return {
        "ingest_date": utc_date(timestamp).cast("string"),
        "ingest_hour": lpad(utc_hour(timestamp).cast("string"), 2, "0"),
    }


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return unix_seconds(end) - unix_seconds(start)
