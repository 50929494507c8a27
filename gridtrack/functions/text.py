"""Parsing of numbers, dates and wall-clock times from landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after the first comma became a dot: optional sign, digits
# with at most one dot (digits on at least one side), optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Year-month-day with one separator used twice, or eight digits.
_SEPARATED_DATE = r"^([0-9]{4})([-/.])([0-9]{1,2})\2([0-9]{1,2})$"
_COMPACT_DATE = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
# Day-first date and hour:minute of a grid value row.
_DAY_FIRST_DATE = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"
_HOUR_MINUTE = r"^([0-9]{1,2}):([0-9]{2})$"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space, carriage returns included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _group(c: Column, pattern: str, idx: int) -> Column:
    """Group ``idx`` of ``pattern`` in ``c`` as an int, NULL when it does not match."""
    return F.nullif(F.regexp_extract(c, pattern, idx), F.lit("")).try_cast("int")


def parse_number(c: Column) -> Column:
    """Text to DOUBLE, accepting a decimal comma.

    The cell is trimmed and its first comma becomes a dot; the result must then
    be a plain signed decimal with an optional exponent, otherwise NULL. So
    ``'1,5'`` is 1.5 and ``'1e3'`` is 1000, while ``'1.234,5'``, ``'-'``,
    ``'NaN'`` and the empty cell are NULL.
    """
    s = F.regexp_replace(trim_space(c), r"^([^,]*),", "$1.")
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def parse_date(c: Column) -> Column:
    """Year-month-day text to DATE: ``yyyy-M-d``, ``yyyy/M/d``, ``yyyy.M.d`` or ``yyyyMMdd``.

    Impossible dates such as 2020-02-30 and any other text give NULL.
    """
    s = trim_space(c)
    year = F.coalesce(_group(s, _SEPARATED_DATE, 1), _group(s, _COMPACT_DATE, 1))
    month = F.coalesce(_group(s, _SEPARATED_DATE, 3), _group(s, _COMPACT_DATE, 2))
    day = F.coalesce(_group(s, _SEPARATED_DATE, 4), _group(s, _COMPACT_DATE, 3))
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def parse_day_time(day_text: Column, time_text: Column) -> Column:
    """Day-first date (``d.m.yyyy``) and ``H:mm`` to a TIMESTAMP_NTZ wall-clock label.

    No time zone is involved, so clock-change hours keep their label. Hours
    outside 0-23 (``24:00``), minutes outside 0-59 and unparseable text give NULL.
    """
    hour = _group(time_text, _HOUR_MINUTE, 1)
    minute = _group(time_text, _HOUR_MINUTE, 2)
    return F.try_make_timestamp_ntz(
        _group(day_text, _DAY_FIRST_DATE, 3),
        _group(day_text, _DAY_FIRST_DATE, 2),
        _group(day_text, _DAY_FIRST_DATE, 1),
        F.when(hour <= 23, hour),
        F.when(minute <= 59, minute),
        F.lit(0),
    )
