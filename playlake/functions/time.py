"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch (floor), as BIGINT."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")


def _epoch_day(ts: Column | str) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY * 1_000_000)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(_epoch_day(ts))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * 3600)


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def utc_week_start(ts: Column | str) -> Column:
    """Monday that starts the UTC week (1970-01-01 was a Thursday)."""
    day = _epoch_day(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def format_process_time(epoch: Column | str) -> Column:
    """Load time as `dd/MM/yyyy HH:mm:ss` text (UTC), the legacy partition form."""
    e = _col(epoch)
    day = F.date_from_unix_date(F.floor(e / F.lit(_DAY)).cast("int"))
    sec = F.pmod(e, F.lit(_DAY))
    clock = F.format_string("%02d:%02d:%02d", (sec / 3600).cast("int"), (sec % 3600 / 60).cast("int"), sec % 60)
    return F.concat_ws(" ", F.date_format(day, "dd/MM/yyyy"), clock)


def parse_process_time(text: Column | str) -> Column:
    """Legacy `dd/MM/yyyy HH:mm:ss` load-time text back to epoch seconds (UTC)."""
    ts = F.try_to_timestamp(F.concat(_col(text), F.lit(" Z")), F.lit("dd/MM/yyyy HH:mm:ss X"))
    return F.unix_seconds(ts)
