"""Time helpers that do not depend on the session time zone.

Observation instants are cut into UTC days, months and hours with integer
arithmetic on epoch seconds, so a job gives the same answer in any session.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a
# SQL timestamp can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def day_start(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def on_utc_days(ts: Column, days) -> Column:
    """Predicate: the instant falls on one of ``days`` (UTC).

    The range from the first to the last day lets Parquet statistics skip row
    groups; any number of days adds one set lookup.  ``days=None`` accepts
    every row.
    """
    if days is None:
        return F.lit(True)
    if isinstance(days, date):
        days = [days]
    days = sorted(set(days))
    if not days:
        return F.lit(False)
    within = (ts >= F.lit(day_start(days[0]))) & (ts < F.lit(day_start(days[-1]) + timedelta(days=1)))
    if (days[-1] - days[0]).days == len(days) - 1:
        return within
    return within & utc_date(ts).isin(days)


def epoch_in_range(seconds: Column) -> Column:
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to an instant; NULL outside years 1-9999."""
    return F.when(epoch_in_range(seconds), F.timestamp_seconds(seconds))


def utc_stamp(ts: Column) -> Column:
    """'yyyyMMdd_HHmmss' of an instant in UTC."""
    secs = F.pmod(F.unix_seconds(ts), F.lit(86400))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("_"),
                    two(F.floor(secs / 3600)), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
                    two(F.pmod(secs, F.lit(60))))
