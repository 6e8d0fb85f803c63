"""Date and wall-clock timestamp expressions, independent of the session time zone and locale."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    get,
    lit,
    make_dt_interval,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    weekday,
)

from parcelshift.functions.columns import Expression, as_column

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
FIRST_WEEKEND_DAY = DAY_NAMES.index("Friday")
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def local_time(utc_time: Expression, timezone: str) -> Column:
    return convert_timezone(lit("UTC"), lit(timezone), as_column(utc_time))


def local_date(utc_time: Expression, timezone: str) -> Column:
    return local_time(utc_time, timezone).cast("date")


def business_date(utc_time: Expression, timezone: str, start_hour: int) -> Column:
    """Return the business date, which rolls over at ``start_hour`` local time."""
    return (
        local_time(utc_time, timezone) - make_dt_interval(hours=lit(start_hour))
    ).cast("date")


def day_name(day: Expression) -> Column:
    return get(lit(list(DAY_NAMES)), weekday(as_column(day)))


def is_weekend(day: Expression) -> Column:
    """Check whether the date falls on a weekend, defined for orders as Friday to Sunday."""
    return weekday(as_column(day)) >= FIRST_WEEKEND_DAY


def is_at_or_after_cutover(
    day: Expression, hour: Expression, cutover_date: date, cutover_hour: int
) -> Column:
    """Check whether a local date and hour are at or after the cutover."""
    day, hour = as_column(day), as_column(hour)
    return (day > cutover_date) | ((day == cutover_date) & (hour >= cutover_hour))


def utc_midnight(day: Expression) -> Column:
    """Return the timestamp of midnight UTC at the start of the date."""
    return timestamp_seconds(unix_date(as_column(day)).cast("long") * SECONDS_PER_DAY)


def to_utc_timestamp_ntz(timestamp: Expression) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(as_column(timestamp)),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )
