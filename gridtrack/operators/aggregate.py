"""The two sums the trackers use, and the power-to-energy conversion.

Spark's ``sum`` skips NULLs and gives NULL for an all-NULL group. The trackers
need two other rules: a *strict* sum, where one missing addend makes the total
missing (a month with a missing reading is not a complete month), and a
*lenient* sum, where missing addends are skipped and an all-missing group is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.periods import month_start


def strict_sum(c: Column | str) -> Column:
    """Aggregate: sum of ``c``, NULL when any input is NULL (or there is none)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def lenient_sum(c: Column | str) -> Column:
    """Aggregate: sum of the non-NULL values of ``c``; 0 when all are NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0.0))


def power_to_energy(
    readings: DataFrame,
    keys: Sequence[str] = ("area_name", "production_type"),
    samples_per_hour: int | Column = config.SAMPLES_PER_HOUR,
    value: str = "actual_generation_output",
    time: str = "date_time",
) -> DataFrame:
    """Power readings (MW) to monthly energy (MWh) per ``keys``: strict sum / samples per hour.

    ``samples_per_hour`` may be a column where areas or units report at different
    rates; a reading whose rate is NULL then makes its month missing.
    Partial aggregation runs before the shuffle, so a hot area costs one
    partial row per task, not a hot partition.
    """
    if isinstance(samples_per_hour, Column):
        energy = strict_sum(F.col(value) / samples_per_hour)
    else:
        energy = strict_sum(value) / F.lit(float(samples_per_hour))
    return readings.groupBy(month_start(F.col(time)).alias("month"), *keys).agg(energy.alias("energy_mwh"))
