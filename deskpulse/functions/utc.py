"""UTC date and time helpers that use epoch arithmetic to stay independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS = 1_000_000

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def floor_to(seconds: Column, step: int) -> Column:
    """Round `seconds` down to a multiple of `step`."""
    return seconds - F.pmod(seconds, F.lit(step))


def epoch_seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))


def to_utc_date(timestamp: Column | str) -> Column:
    return epoch_seconds_to_date(F.unix_seconds(timestamp))


def to_epoch_day(timestamp: Column | str) -> Column:
    """Return days since the Unix epoch. Unlike a date, this is a safe partition value for any year."""
    return F.floor(F.unix_seconds(timestamp) / DAY)


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return F.trunc(to_utc_date(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    return F.trunc(to_utc_date(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(timestamp), HOUR))


def hour_of_day(timestamp: Column | str) -> Column:
    return F.floor(F.pmod(F.unix_seconds(timestamp), F.lit(DAY)) / HOUR).cast("int")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(to_utc_date(timestamp)) + 1


def midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time(), dt.UTC))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS
    )


def is_within_seconds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether `end` is at most `seconds` after `start`, to the microsecond. False if either is null."""
    return F.coalesce(
        F.unix_micros(end) - F.unix_micros(start) <= seconds * MICROS, F.lit(False)
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO date or datetime as a timestamp, assuming UTC if it has no offset. Other input yields null."""
    with_zone = (
        F.when(text.rlike(rf"\A{_DATE}{_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"\A{_DATE}{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp_ltz")
