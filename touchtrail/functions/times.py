"""Arithmetic on timestamps without a zone. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def column(value: Column | str) -> Column:
    """A column given by name or as an expression."""
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(when: date) -> Column:
    """A timestamp literal; a plain date stands for its midnight."""
    return F.lit(when.isoformat()).cast("timestamp_ntz")


def shift_timestamp(time: Column | str, by: timedelta) -> Column:
    """`time` moved by a fixed duration."""
    return column(time) + F.lit(by)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed seconds from `start` to `end`, microseconds kept."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional periods of 24 hours from `start` to `end`."""
    return seconds_between(start, end) / DAY.total_seconds()


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """The number of the half-open slot that holds `time`; `width` is a whole number of seconds."""
    return F.floor(
        (column(time) - timestamp_literal(date.min)).cast("long")
        / width.total_seconds()
    )


def calendar_date(time: Column | str) -> Column:
    """The calendar date of `time`."""
    return column(time).cast("date")


def start_of_week(time: Column | str) -> Column:
    """The Monday on or before `time`."""
    return F.trunc(calendar_date(time), "week")
