"""The target path: a straight line from a baseline-year total to baseline plus increment.

The line is drawn per series (``keys``) and technology over a monthly span.
Row i of the span (0 for the first month) has the value
``baseline + increment * i / (months - 1)``: interpolation by position between
two anchors, evaluated in closed form so no window or calendar join is needed.
The pieces (anchors, dense calendar) are exposed too, and agree with it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.operators.aggregate import lenient_sum


def months_between(start: dt.date, end: dt.date) -> int:
    """Number of month steps from ``start`` to ``end``."""
    return (end.year - start.year) * 12 + (end.month - start.month)


def month_sequence(start: dt.date, end: dt.date) -> Column:
    """Array of first days of month from ``start`` to ``end``, both included."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """Half-open date range of a calendar year, for filters that reach the scan."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def with_technologies(series: DataFrame, targets: DataFrame) -> DataFrame:
    """Each row of ``series`` once per technology of ``targets``, with ``increment_twh``.

    Every pair is wanted, so this is a join without a key; ``series`` has one
    row per series, and Spark broadcasts the target table if it is small.
    """
    return series.join(targets.select("technology", "increment_twh"))


def join_series(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys``, where null equals null: a series without a name is a series too."""
    other = right.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    joined = left.join(other, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), how)
    return joined.withColumns({k: F.coalesce(k, f"_{k}") for k in keys}).drop(*[f"_{k}" for k in keys])


def calendar_grid(targets: DataFrame, start: dt.date = config.TARGET_START, end: dt.date = config.TARGET_END) -> DataFrame:
    """Every month of the span for every technology of ``targets``."""
    return targets.select(F.explode(month_sequence(start, end)).alias("month"), "technology")


def baseline_totals(
    monthly: DataFrame,
    keys: Sequence[str],
    year: int = config.BASELINE_YEAR,
    scale: float | None = config.MWH_PER_TWH,
) -> DataFrame:
    """Lenient total of each series' baseline year, divided by ``scale``.

    Only series with a row in that year appear; all-NULL values give 0.
    """
    lo, hi = year_range(year)
    total = lenient_sum("value")
    if scale is not None:
        total = total / F.lit(scale)
    return (
        monthly.where((F.col("month") >= F.lit(lo)) & (F.col("month") < F.lit(hi)))
        .groupBy(*keys, "technology")
        .agg(total.alias("baseline_twh"))
    )


def join_baseline_targets(
    monthly: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    year: int = config.BASELINE_YEAR,
    scale: float | None = config.MWH_PER_TWH,
) -> DataFrame:
    """Per series: baseline totals full-outer-joined with the increments on technology.

    One row per technology on either side: ``baseline_twh`` (NULL without a
    baseline-year row), ``increment_twh`` (NULL if not a target technology) and
    ``target_twh = baseline_twh + increment_twh``.
    """
    grid = with_technologies(monthly.select(*keys).distinct(), targets)
    base = baseline_totals(monthly, keys, year, scale)
    joined = join_series(grid, base, [*keys, "technology"], "full")
    return joined.select(
        *keys, "technology", "baseline_twh", "increment_twh",
        (F.col("baseline_twh") + F.col("increment_twh")).alias("target_twh"),
    )


def target_anchors(
    joined: DataFrame, keys: Sequence[str], start: dt.date = config.TARGET_START, end: dt.date = config.TARGET_END
) -> DataFrame:
    """Two rows per series and technology: baseline at ``start``, target at ``end``."""
    anchors = F.array(
        F.struct(F.lit(start).alias("month"), F.col("baseline_twh").alias("value")),
        F.struct(F.lit(end).alias("month"), F.col("target_twh").alias("value")),
    )
    return joined.select(*keys, "technology", F.inline(anchors))


def densify_calendar(
    joined: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    start: dt.date = config.TARGET_START,
    end: dt.date = config.TARGET_END,
) -> DataFrame:
    """Anchors placed on the full monthly grid of each series and target technology.

    Every month of the span gets a row; only the first and last carry a value.
    The anchors are attached with one equi-join per (series, technology) before
    the months are expanded, so no month-level join is needed.
    """
    series = with_technologies(joined.select(*keys).distinct(), targets).drop("increment_twh")
    anchored = join_series(series, joined.select(*keys, "technology", "baseline_twh", "target_twh"), [*keys, "technology"], "left")
    months = anchored.select("*", F.explode(month_sequence(start, end)).alias("month"))
    value = F.when(F.col("month") == F.lit(start), F.col("baseline_twh")).when(
        F.col("month") == F.lit(end), F.col("target_twh")
    )
    return months.select(*keys, "month", "technology", value.alias("value"))


def target_path(
    monthly: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    year: int = config.BASELINE_YEAR,
    start: dt.date = config.TARGET_START,
    end: dt.date = config.TARGET_END,
    scale: float | None = config.MWH_PER_TWH,
    label: str = config.TARGET_LABEL,
) -> DataFrame:
    """Monthly straight-line target per series and technology of ``targets``.

    ``value = B + increment * i / (months - 1)`` for month i of the span, where
    B is the baseline-year total; a series without a baseline-year row gets
    NULL in every month. Columns: ``*keys, month, technology, series_type, value``.
    """
    steps = months_between(start, end)
    series = with_technologies(monthly.select(*keys).distinct(), targets)
    base = baseline_totals(monthly, keys, year, scale)
    lines = join_series(series, base, [*keys, "technology"], "left")
    months = lines.select("*", F.posexplode(month_sequence(start, end)).alias("i", "month"))
    value = F.col("baseline_twh") + F.col("increment_twh") * F.col("i") / F.lit(float(steps))
    return months.select(*keys, "month", "technology", F.lit(label).alias("series_type"), value.alias("value"))
