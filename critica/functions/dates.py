"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(unix_seconds: Column | str) -> Column:
    """UTC calendar date of a Unix-seconds value."""
    days = F.floor(_col(unix_seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_day_number(unix_seconds: Column | str) -> Column:
    """Days since 1970-01-01 (UTC) of a Unix-seconds value."""
    return F.floor(_col(unix_seconds) / SECONDS_PER_DAY).cast("long")


def utc_month(unix_seconds: Column | str) -> Column:
    """First day of the UTC month of a Unix-seconds value."""
    return F.trunc(utc_day(unix_seconds), "month")


def timestamp_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / (SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def timestamp_month(ts: Column | str) -> Column:
    return F.trunc(timestamp_day(ts), "month")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch of a timestamp, as a double (microseconds kept)."""
    return F.unix_micros(_col(ts)) / 1_000_000.0


def iso_date(text: Column | str) -> Column:
    """The date a ``YYYY-MM-DD`` text names, or null when it is not a real day."""
    c = _col(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
