"""Row-based windows over monthly series: trailing sums, interpolation, ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.sources.store import materialize


def trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    order: str = "month",
    size: int = config.TRAILING_ROWS,
) -> DataFrame:
    """Replace ``value`` by the sum of this and the ``size - 1`` preceding rows of its series.

    The window counts rows, not calendar months, so an absent month stretches
    it. The result is NULL until ``size`` rows are in the window and whenever
    one of them is NULL: a NULL blanks exactly the ``size`` windows holding it.
    (The mean of ``size`` times the value over ``size`` rows is this sum.)
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(size - 1), Window.currentRow)
    return df.withColumn(value, F.when(F.count(value).over(w) == size, F.sum(value).over(w)))


def interpolate(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    order: str = "month",
    max_gap: int = config.MAX_GAP,
) -> DataFrame:
    """Fill interior NULL gaps of each series linearly by row position.

    A NULL at position i between known values v0 at i0 and v1 at i1 becomes
    ``v0 + (v1 - v0) * (i - i0) / (i1 - i0)`` when the gap ``i1 - i0 - 1`` is
    at most ``max_gap``; longer gaps and NULLs at either end stay NULL. The
    next known value comes from a running frame in descending order, so no
    frame reaches to the end of the partition.
    """
    by = Window.partitionBy(*keys)
    up = by.orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = by.orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    known_i = F.when(v.isNotNull(), F.col("_i"))
    out = (
        df.withColumn("_i", F.row_number().over(by.orderBy(F.col(order).asc())))
        .withColumn("_i0", F.last(known_i, ignorenulls=True).over(up))
        .withColumn("_v0", F.last(v, ignorenulls=True).over(up))
        .withColumn("_i1", F.last(known_i, ignorenulls=True).over(down))
        .withColumn("_v1", F.last(v, ignorenulls=True).over(down))
    )
    i, i0, i1, v0, v1 = (F.col(c) for c in ("_i", "_i0", "_i1", "_v0", "_v1"))
    filled = F.when(v.isNotNull(), v).when(
        (i1 - i0 - 1) <= max_gap, v0 + (v1 - v0) * (i - i0) / (i1 - i0)
    )
    return out.withColumn(value, filled).drop("_i", "_i0", "_i1", "_v0", "_v1")


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based rank of each row in a total ``order``, without a single-partition window.

    The rows are range-partitioned, sorted and stored once; each row's position
    is the number of rows in earlier partitions plus its index in its own. Both
    come from the stored copy: a second sort could cut the partitions elsewhere.
    Only one row per partition goes through the small offset computation.
    ``order`` must be total (no ties), so recomputation gives the same ranks.
    """
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftright(F.col("_id"), 33)).withColumn(
        "_idx", F.col("_id") - F.shiftleft(F.col("_part"), 33)
    )
    ids = materialize(ids)
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    joined = ids.join(offsets, "_part")
    return joined.select(
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("bigint").alias(name),
        *df.columns,
    )


def technology_rank(technology: Column) -> Column:
    """Display rank of a technology: Biomasse, Wasserkraft, PV, Wind, then others."""
    expr = F.lit(len(config.TECHNOLOGIES))
    for i, tech in reversed(list(enumerate(config.TECHNOLOGIES))):
        expr = F.when(technology == tech, F.lit(i)).otherwise(expr)
    return expr


def series_type_rank(series_type: Column) -> Column:
    """Display rank of a series type: target before actuals."""
    return F.when(series_type == config.TARGET_LABEL, F.lit(0)).otherwise(F.lit(1))
