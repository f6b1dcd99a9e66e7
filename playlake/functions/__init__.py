"""Column expressions shared by every job."""

from playlake.functions.fields import (
    is_missing,
    parse_event_time,
    parse_flag,
    parse_integral,
    strip_key_prefix,
    text_value,
    trim_ws,
)
from playlake.functions.time import (
    epoch_seconds,
    format_process_time,
    parse_process_time,
    utc_date,
    utc_hour,
    utc_month_start,
    utc_week_start,
)

__all__ = [
    "epoch_seconds",
    "format_process_time",
    "is_missing",
    "parse_event_time",
    "parse_flag",
    "parse_integral",
    "parse_process_time",
    "strip_key_prefix",
    "text_value",
    "trim_ws",
    "utc_date",
    "utc_hour",
    "utc_month_start",
    "utc_week_start",
]
