"""Lists of expected periods and the ones that have not landed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.periods import window_from, window_to


def expected_days(
    zones: DataFrame, start: dt.date, end: dt.date, feeds: Sequence[str] = config.FEEDS
) -> DataFrame:
    """Every (zone, feed, day) from ``start`` to ``end`` inclusive, with request window strings.

    ``zones`` holds one row per zone; feeds and days are generated per row.
    """
    per_feed = zones.select("zone", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"))
    days = per_feed.select("zone", "feed", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return days.select("zone", "feed", "day", window_from(F.col("day")).alias("window_from"),
                       window_to(F.col("day")).alias("window_to"))


def expected_months(
    spark: SparkSession, years: tuple[int, int], months: tuple[int, int], suffix: str = config.UNIT_FILE_SUFFIX
) -> DataFrame:
    """The product of a year range and a month range: one expected monthly file each."""
    y0, y1 = years
    m0, m1 = months
    grid = spark.range(y0, y1 + 1).select(
        F.col("id").cast("int").alias("year"), F.explode(F.sequence(F.lit(m0), F.lit(m1))).alias("month")
    )
    return grid.select(
        "year", "month",
        F.make_date("year", "month", F.lit(1)).alias("month_start"),
        F.concat(F.format_string("%04d_%02d", "year", "month"), F.lit(suffix)).alias("file_name"),
    )


def missing(expected: DataFrame, landed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expected periods with no landed row on ``keys``."""
    return expected.join(landed.select(*keys).distinct(), list(keys), "left_anti")
