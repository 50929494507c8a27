"""Period arithmetic and the strings that name periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtrack import config


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(ts.cast("date"), "month")


def year_start(d: Column) -> Column:
    """1 January of the year of ``d``."""
    return F.make_date(F.year(d), F.lit(1), F.lit(1))


def year_end(d: Column) -> Column:
    """31 December of the year of ``d``."""
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def days_in_month(month: Column) -> Column:
    """Number of days of the month starting at ``month``."""
    return F.dayofmonth(F.last_day(month))


def to_twh(mwh: Column) -> Column:
    """MWh to TWh."""
    return mwh / F.lit(config.MWH_PER_TWH)


def window_from(day: Column) -> Column:
    """Start of a daily request window, ``yyyy-MM-ddT000000``."""
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(config.WINDOW_FROM_SUFFIX))


def window_to(day: Column) -> Column:
    """End of a daily request window, ``yyyy-MM-ddT230000``."""
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(config.WINDOW_TO_SUFFIX))


def cache_file_name(day: Column, feed: Column) -> Column:
    """Name of the yearly hourly cache file of a feed, ``<year>-<feed>-data-apg.csv``."""
    return F.concat_ws("-", F.year(day).cast("string"), feed, F.lit("data-apg.csv"))
