"""Blending and comparing the sources' trackers.

The flagship tracker takes PV from the grid feeds and the other technologies
from the latest statistics release of one region. Each side is narrowed to its
file or zone before any parsing, so its cost does not grow with other regions
or zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.periods import to_twh
from gridtrack.operators.targets import target_path
from gridtrack.operators.timeseries import trailing_sum
from gridtrack.plans import grid, statistics, units
from gridtrack.sources.statistics import file_parts
from gridtrack.sources.store import materialize

_FROM_STATISTICS = tuple(t for t, s in config.BLEND_SOURCE_BY_TECHNOLOGY if s == config.STATISTICS_SOURCE)
_FROM_GRID = tuple(t for t, s in config.BLEND_SOURCE_BY_TECHNOLOGY if s == config.GRID_SOURCE)

TRACKER_COLUMNS = ("month", "technology", "series_type", "value", "source")


def blend(statistics_rows: DataFrame, grid_rows: DataFrame) -> DataFrame:
    """One source per technology; a gap in the chosen source stays a gap."""
    left = statistics_rows.where(F.col("technology").isin(*_FROM_STATISTICS)).withColumn(
        "source", F.lit(config.STATISTICS_SOURCE)
    )
    right = grid_rows.where(F.col("technology").isin(*_FROM_GRID)).withColumn("source", F.lit(config.GRID_SOURCE))
    return left.unionByName(right)


def blended_tracker_from(
    lines: DataFrame, apg_monthly: DataFrame, targets: DataFrame, zone: str = config.DEFAULT_ZONE,
    region: str = config.DEFAULT_REGION,
) -> DataFrame:
    """Blended tracker from statistics lines and an already computed grid monthly table."""
    file_lines = statistics.latest_release_lines(lines, region)
    stat = statistics.econtrol_tracker(statistics.econtrol_monthly(file_lines), targets).drop("file_name")
    zone_monthly = apg_monthly.where(F.col("zone") == zone)
    apg = grid.apg_tracker(zone_monthly, targets).drop("zone")
    return blend(stat, apg).select(*TRACKER_COLUMNS)


def blended_tracker(
    lines: DataFrame, responses: DataFrame, targets: DataFrame, zone: str = config.DEFAULT_ZONE,
    region: str = config.DEFAULT_REGION,
) -> DataFrame:
    """The flagship tracker: PV from the grid feeds, the others from the statistics file.

    Both series types (target and actuals) are taken from the chosen source
    and tagged ``econtrol`` or ``APG``.
    """
    monthly = grid.apg_monthly(responses.where(F.col("zone") == zone))
    return blended_tracker_from(lines, monthly, targets, zone, region)


def blend_sources(
    lines: DataFrame, responses: DataFrame, zone: str = config.DEFAULT_ZONE, region: str = config.DEFAULT_REGION
) -> DataFrame:
    """Monthly actuals in TWh, one source per technology, with no fallback."""
    file_lines = statistics.latest_release_lines(lines, region)
    stat = statistics.econtrol_monthly(file_lines).select(
        "month", "technology", (F.col("value") / F.lit(config.MWH_PER_TWH)).alias("value")
    )
    apg = grid.apg_monthly(responses.where(F.col("zone") == zone)).select("month", "technology", "value")
    return blend(stat, apg).select("month", "technology", "value", "source")


def source_comparison(
    lines: DataFrame, targets: DataFrame, readings: DataFrame, region: str = config.DEFAULT_REGION,
    area: str = config.DEFAULT_AREA,
) -> DataFrame:
    """Target, statistics actuals and per-unit actuals stacked as three labelled series."""
    file_lines = statistics.latest_release_lines(lines, region)
    stat = statistics.econtrol_tracker(statistics.econtrol_monthly(file_lines), targets).drop("file_name")
    return stat.unionByName(units.entsoe_rolling(readings, area))


def union_series(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Monthly MWh series of the statistics files and of the per-unit readings, by source."""
    stat = statistics.econtrol_monthly(lines).select(
        F.lit(config.STATISTICS_SOURCE).alias("source"), F.col("file_name").alias("series"), "month", "technology", "value"
    )
    per_tech = units.technology_energy(units.monthly_energy(readings)).where(F.col("technology").isin(*config.TECHNOLOGIES))
    unit = per_tech.select(
        F.lit(config.UNIT_SOURCE).alias("source"), F.col("area_name").alias("series"), "month", "technology",
        F.col("energy_mwh").alias("value"),
    )
    return stat.unionByName(unit)


def tag_series(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Monthly actuals in TWh of both sources, labelled with series type and source."""
    stat = statistics.econtrol_monthly(lines).select(
        F.col("file_name").alias("series"), "month", "technology",
        (F.col("value") / F.lit(config.MWH_PER_TWH)).alias("value"),
        F.lit(config.ACTUAL_LABEL).alias("series_type"), F.lit(config.STATISTICS_SOURCE).alias("source"),
    )
    apg = grid.apg_monthly(responses).select(
        F.col("zone").alias("series"), "month", "technology", "value",
        F.lit(config.ACTUAL_LABEL).alias("series_type"), F.lit(config.GRID_SOURCE).alias("source"),
    )
    return stat.unionByName(apg)


def gap_to_target(tracker: DataFrame) -> DataFrame:
    """Target against actuals per month and technology of a tracker.

    One row per (month, technology, source) carrying both series types:
    ``target_twh``, ``actual_twh`` (trailing annual actuals, NULL while the
    window is incomplete), ``gap_twh = target_twh - actual_twh`` and
    ``share = actual_twh / target_twh`` (NULL without a positive target).
    """
    is_target = F.col("series_type") == config.TARGET_LABEL
    is_actual = F.col("series_type") == config.ACTUAL_LABEL
    paired = tracker.groupBy("month", "technology", "source").agg(
        F.max(F.when(is_target, F.col("value"))).alias("target_twh"),
        F.max(F.when(is_actual, F.col("value"))).alias("actual_twh"),
        F.count(F.when(is_target, 1)).alias("_t"),
        F.count(F.when(is_actual, 1)).alias("_a"),
    ).where((F.col("_t") > 0) & (F.col("_a") > 0))
    return paired.select(
        "month", "technology", "source", "target_twh", "actual_twh",
        (F.col("target_twh") - F.col("actual_twh")).alias("gap_twh"),
        F.when(F.col("target_twh") > 0, F.col("actual_twh") / F.col("target_twh")).alias("share"),
    )


def tracker_status(gaps: DataFrame) -> DataFrame:
    """The latest state of each technology: how far its data reaches and where it stands.

    From the rows of :func:`gap_to_target`, per (technology, source) the last
    month with known trailing actuals: ``as_of`` (that month, the data cutoff a
    status report states), ``actual_twh``, ``target_twh``, ``gap_twh`` and
    ``share``. Sources publish with different delays, so ``as_of`` differs by
    technology. A technology without a complete twelve-month window has no row.
    ``max`` over a struct led by the month is a partial aggregate, so it needs
    no sort or window over the series.
    """
    latest = gaps.where(F.col("actual_twh").isNotNull()).groupBy("technology", "source").agg(
        F.max(F.struct("month", "actual_twh", "target_twh", "gap_twh", "share")).alias("s")
    )
    return latest.select(
        "technology", "source", F.col("s.month").alias("as_of"), F.col("s.actual_twh").alias("actual_twh"),
        F.col("s.target_twh").alias("target_twh"), F.col("s.gap_twh").alias("gap_twh"), F.col("s.share").alias("share"),
    )


def _region_of_file() -> Column:
    return file_parts(F.col("file_name"))[0].alias("region")


def blended_tracker_per_zone(zones: DataFrame, lines: DataFrame, responses: DataFrame, targets: DataFrame) -> DataFrame:
    """The blended tracker of every control zone, each with its region's latest statistics release.

    ``zones`` pairs each ``zone`` with its ``region``. All regions and all zones
    are computed in one pass each, however many there are; a zone without data
    in one source has the other's rows only.
    """
    places = zones.select("zone", "region")
    latest = statistics.latest_release_per_region(lines).join(places, "region", "left_semi").drop("region")
    stat = statistics.econtrol_tracker(statistics.econtrol_monthly(latest), targets).withColumn("region", _region_of_file())
    apg = grid.apg_tracker(grid.apg_monthly(responses.join(places, "zone", "left_semi")), targets)
    columns = ("zone", "region", *TRACKER_COLUMNS)
    return blend(stat.drop("file_name").join(places, "region"), apg.join(places, "zone")).select(*columns)


def nowcast_tracker(zones: DataFrame, lines: DataFrame, responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Each zone's monthly and trailing generation up to now, with late statistics estimated from the grid feed.

    Rows (zone, month, technology, twh, estimated, trailing_twh, target_twh) for
    the technologies whose tracker follows the statistics. A month that the latest
    release of the zone's region lacks is the grid feed's, scaled by the ratio of
    both sources over the months they share. Every zone is judged by its own rows.
    """
    places = zones.select("zone", "region")
    latest = statistics.latest_release_per_region(lines).join(places, "region", "left_semi").drop("region")
    monthly = materialize(statistics.econtrol_monthly(latest))
    stat = monthly.where(F.col("technology").isin(*_FROM_STATISTICS)).select(_region_of_file(), "month", "technology", to_twh(F.col("value")).alias("s"))
    apg = grid.realized_full_months(responses.join(places, "zone", "left_semi"), _FROM_STATISTICS).withColumnRenamed("value", "g")
    keys = ["zone", "month", "technology"]
    both = materialize(stat.join(places, "region").select(*keys, "s").join(apg, keys, "full"))
    shared = both.where("s is not null and g is not null").groupBy("zone", "technology").agg(
        (F.sum("s") / F.nullif(F.sum("g"), F.lit(0.0))).alias("factor")
    )
    twh = F.coalesce("s", F.col("g") * F.col("factor"))
    filled = both.join(shared, ["zone", "technology"], "left").select(*keys, twh.alias("twh"), F.col("s").isNull().alias("estimated"))
    trailing = trailing_sum(filled.withColumn("trailing_twh", F.col("twh")), ["zone", "technology"], value="trailing_twh")
    path = target_path(monthly, targets, ["file_name"]).select(_region_of_file(), "month", "technology", F.col("value").alias("target_twh"))
    return trailing.join(path.join(places, "region").drop("region"), keys, "left").select(*keys, "twh", "estimated", "trailing_twh", "target_twh")


def target_outlook(tracker: DataFrame) -> DataFrame:
    """Where each zone's technologies will stand in the target month if their trend goes on, against the target.

    ``tracker`` has the rows of :func:`blended_tracker_per_zone`. The trend is
    the least-squares line through the known trailing actuals, by month; with
    fewer than two there is none. All sums are plain aggregates of the monthly rows.
    """
    base, last = config.TARGET_START, config.TARGET_END
    months = (F.year("month") - base.year) * 12 + F.month("month") - base.month
    actual, target = F.col("series_type") == config.ACTUAL_LABEL, F.col("series_type") == config.TARGET_LABEL
    x, y = F.when(actual, months.cast("double")), F.when(actual, F.col("value"))
    fitted = tracker.groupBy("zone", "technology").agg(
        F.count(y).alias("points"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("start"),
        F.max(F.when(target & (F.col("month") == F.lit(last)), F.col("value"))).alias("target_twh"),
    )
    span = (last.year - base.year) * 12 + last.month - base.month
    projected = F.col("start") + F.col("slope") * span
    return fitted.select(
        "zone", "technology", "points", (F.col("slope") * 12).alias("trend_twh_per_year"), projected.alias("projected_twh"),
        "target_twh", (F.col("target_twh") - projected).alias("shortfall_twh"),
    )


def reconcile_sources(zones: DataFrame, lines: DataFrame, responses: DataFrame, readings: DataFrame) -> DataFrame:
    """Monthly TWh of each control zone and technology from all three sources side by side.

    ``zones`` pairs each ``zone`` with its statistics ``region`` and the
    ``area_name`` of its unit readings. Each source is aggregated to months
    before it meets the zones, so only small tables are joined. The deviations
    are relative to the statistics; a source without a value gives NULL.
    """
    def column(monthly: DataFrame, name: str) -> DataFrame:
        values = [(F.col("value") if n == name else F.lit(None).cast("double")).alias(n) for n in ("grid_twh", "statistics_twh", "readings_twh")]
        return monthly.select("zone", "month", "technology", *values)

    apg = grid.apg_monthly(responses).join(zones.select("zone"), "zone")
    latest = statistics.latest_release_per_region(lines).drop("region")
    stat = statistics.econtrol_monthly(latest).select(
        _region_of_file(), "month", "technology", (F.col("value") / F.lit(config.MWH_PER_TWH)).alias("value")
    ).join(zones.select("zone", "region"), "region")
    unit = units.technology_energy(units.monthly_energy(readings)).where(F.col("technology").isin(*config.TECHNOLOGIES)).select(
        "area_name", "month", "technology", to_twh(F.col("energy_mwh")).alias("value")
    ).join(zones.select("zone", "area_name"), "area_name")
    stacked = column(apg, "grid_twh").unionByName(column(stat, "statistics_twh")).unionByName(column(unit, "readings_twh"))
    side_by_side = stacked.groupBy("zone", "month", "technology").agg(
        *[F.max(name).alias(name) for name in ("grid_twh", "statistics_twh", "readings_twh")]
    )
    known = F.nullif(F.col("statistics_twh"), F.lit(0.0))
    return side_by_side.select(
        "*", ((F.col("grid_twh") - known) / known).alias("grid_deviation"), ((F.col("readings_twh") - known) / known).alias("readings_deviation")
    )
