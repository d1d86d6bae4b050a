"""Report date parsing and UTC calendar periods, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    raise_error,
    trunc,
    unix_micros,
    weekday,
    when,
)

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_MICROS_PER_DAY = 86_400_000_000


def try_parse_date(text: Column) -> Column:
    """Parse a year-month-day string (leading zeros optional) as a date, or return null if invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_date_strict(text: Column) -> Column:
    """Like ``try_parse_date``, but fail the job on an invalid date. Null input returns null."""
    parse_error = raise_error(concat(lit("Not a valid year-month-day date: "), text))
    return when(text.isNotNull(), coalesce(try_parse_date(text), parse_error))


def utc_day(timestamp: Column | str) -> Column:
    micros = unix_micros(timestamp)
    day_start = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((day_start / _MICROS_PER_DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_day(timestamp)
    return date_sub(day, weekday(day))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def epoch_seconds(timestamp: Column) -> Column:
    return unix_micros(timestamp.cast("timestamp")) / 1e6
