"""UTC calendar buckets that do not depend on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
    return trunc(day, "week")


def in_utc_week(column: str, week_start: date) -> Column:
    """Match the UTC week from ``week_start`` (a Monday), using a range predicate so scans can skip files."""
    start, end = (
        f"TIMESTAMP '{day}T00:00:00Z'"
        for day in (week_start, week_start + timedelta(weeks=1))
    )
    return expr(f"{column} >= {start} AND {column} < {end}")
