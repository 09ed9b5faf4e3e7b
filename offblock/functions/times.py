"""Column expressions for dates, local timestamps and UTC timestamps.

Local timestamps are ``timestamp_ntz`` and UTC timestamps are ``timestamp``. Spark's ``to_date``,
``date_trunc`` and ``timestampdiff`` depend on the session's time zone, so the functions here
work on epoch seconds instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_dt_interval,
    substring,
    timestamp_seconds,
    to_utc_timestamp,
    try_reflect,
    unix_seconds,
    when,
)

HOUR = 3600
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def strict_date(text: Column) -> Column:
    """Parse a date formatted exactly as YYYY-MM-DD; null for any other input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text).try_cast("date")


def parse_local_timestamp(text: Column) -> Column:
    """Parse a local timestamp formatted exactly as YYYY-MM-DDTHH:MM:SS; null for any other input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"), text).try_cast(
        "timestamp_ntz"
    )


def extract_year_prefix(text: Column) -> Column:
    """Parse the first four characters as a year, whether or not the string is a valid date."""
    return when(text.rlike(r"\A[0-9]{4}"), substring(text, 1, 4)).cast("int")


def make_local_timestamp(local_date: Column, hhmm: Column) -> Column:
    """Combine a date and an unpadded HHMM time: 5 is 00:05, 2400 is the next midnight, 1275 is null."""
    valid_hhmm = when(hhmm.between(0, 2400) & (hhmm % 100 < 60), hhmm)
    since_midnight = make_dt_interval(
        hours=(valid_hhmm / 100).cast("int"), mins=valid_hhmm % 100
    )
    return local_date.cast("timestamp_ntz") + since_midnight


def valid_timezone_or_null(name: Column) -> Column:
    """Return the time zone name if it is in the time zone database, else null.

    This uses reflection, so apply it to a location lookup table rather than to every event.
    """
    return try_reflect(lit("java.time.ZoneId"), lit("of"), name)


def to_utc(local_timestamp: Column, timezone: Column) -> Column:
    """Convert a local timestamp to UTC, given a time zone from ``valid_timezone_or_null``.

    Nonexistent or ambiguous local times use the offset in effect before the transition.
    """
    seconds = (local_timestamp - expr("timestamp_ntz '1970-01-01 00:00:00'")).cast(
        "long"
    )
    return to_utc_timestamp(timestamp_seconds(seconds), timezone)


def utc_hour(timestamp: Column, shift_hours: int = 0) -> Column:
    """Truncate a timestamp to its UTC hour and shift it by ``shift_hours``."""
    return timestamp_seconds(
        (floor(unix_seconds(timestamp) / HOUR) + shift_hours) * HOUR
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))
