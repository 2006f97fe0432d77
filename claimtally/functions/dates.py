"""Date and timestamp expressions. Days, months and years are always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    month,
    substring,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# The only accepted formats are YYYY-MM-DD and YYYY-MM-DDTHH:MM:SSZ.
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PATTERN = rf"\A{_DAY}\z"
TIMESTAMP_PATTERN = rf"\A{_DAY}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z\z"


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` as a timestamp. Return null for other formats or invalid timestamps."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a date. Return null for other formats or invalid dates."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def service_year(start: Column) -> Column:
    """Return a visit's year label: the first four characters of ``start``, without validation."""
    return substring(start.cast("string"), 1, 4)


def period_number(timestamp: Column, days: int) -> Column:
    """Return the index of the ``days``-day period containing ``timestamp``, counted from 1970-01-01."""
    return floor(unix_seconds(timestamp) / (days * SECONDS_PER_DAY)).cast("int")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, days=1))


def utc_year(timestamp: Column) -> Column:
    """Return the UTC year of a timestamp as an integer."""
    return year(utc_day(timestamp)).cast("bigint")


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return substring(utc_day(timestamp).cast("string"), 1, 7)


def month_number(date: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` value as ``YYYY-MM``."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)
