"""Typing of raw play fields and lookup keys.

Every rule is a native Spark expression, so it runs inside whole-stage code
generation on batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text forms of a boolean flag.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# Accepted play-time layouts: day-first and year-first, optional milliseconds,
# every part zero-padded.
_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})(\.\d{3})?$"
_YEAR_FIRST = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?$"

_INTEGRAL = r"^[+-]?[0-9]+$"
_KEY = r"^[A-Za-z]*([0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed by trimming: space, tab, line feed, vertical tab, form
# feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_missing(c: Column | str) -> Column:
    """True when a raw field is NULL, blank, or the text `null`."""
    t = trim_ws(c)
    return _col(c).isNull() | (t == "") | (t == "null")


def text_value(c: Column | str) -> Column:
    """Trimmed text, or NULL when the field is missing."""
    return F.when(~is_missing(c), trim_ws(c))


def parse_integral(c: Column | str, data_type: T.DataType = T.LongType()) -> Column:
    """Optional sign and digits that fit `data_type`; anything else is NULL.

    `12.7`, `U100` and `Invalid` are NULL; an out-of-range value is NULL.
    """
    t = trim_ws(c)
    return F.when(t.rlike(_INTEGRAL), t.try_cast(data_type))


def parse_flag(c: Column | str) -> Column:
    """Boolean from text, case and surrounding space ignored; else NULL."""
    t = F.lower(trim_ws(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def parse_event_time(c: Column | str) -> Column:
    """Play time as a UTC timestamp.

    Accepts `dd/MM/yyyy HH:mm:ss` and `yyyy-MM-dd HH:mm:ss`, each with optional
    `.SSS`. The text is rewritten to year-first and parsed with an explicit
    UTC offset, so the result does not depend on the session time zone.
    Impossible dates and other layouts give NULL.
    """
    t = trim_ws(c)
    year_first = F.when(t.rlike(_YEAR_FIRST), t).when(
        t.rlike(_DAY_FIRST), F.regexp_replace(t, _DAY_FIRST, "$3-$2-$1 $4$5")
    )
    return F.try_to_timestamp(F.concat(year_first, F.lit(" Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSS] X"))


def strip_key_prefix(c: Column | str) -> Column:
    """Numeric id of a lookup key: `CH7012` -> 7012, `u1000123` -> 1000123.

    White space is trimmed and leading letters (any case) removed; if the rest
    is not all digits, or does not fit a BIGINT, the key is NULL.
    """
    digits = F.regexp_extract(trim_ws(c), _KEY, 1)
    return F.when(digits != "", digits.try_cast(T.LongType()))
