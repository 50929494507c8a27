"""Jobs over the per-unit generation readings.

Readings are power in MW per unit and interval. Monthly energy is the strict
sum of the readings divided by the samples per hour. All aggregations are
partial before their shuffle, and every window runs on the aggregated monthly
rows, partitioned by area and technology.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.periods import days_in_month, month_start, to_twh
from gridtrack.functions.recode import recode_production_type
from gridtrack.operators.aggregate import lenient_sum, power_to_energy, strict_sum
from gridtrack.operators.periods import expected_months
from gridtrack.operators.timeseries import trailing_sum

READING_COLUMNS = ("date_time", "area_name", "unit_code", "production_type", "actual_generation_output", "update_time")


def filter_period(readings: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """Readings of one calendar year, or of one month of it.

    A half-open range on ``date_time`` is used, so the filter reaches the
    Parquet scan as a pushed predicate.
    """
    import datetime as dt

    if month is None:
        lo, hi = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    else:
        lo = dt.datetime(year, month, 1)
        hi = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    ts = F.col("date_time")
    # Zone-free bounds: a string cast to TIMESTAMP_NTZ never passes through the session zone.
    lo_ts = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_ts = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    return readings.where((ts >= lo_ts) & (ts < hi_ts)).select(
        *READING_COLUMNS, "source_file"
    )


def filter_members(readings: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Readings of the listed areas (exact names)."""
    return readings.where(F.col("area_name").isin(*areas)).select(*READING_COLUMNS)


def monthly_energy(readings: DataFrame) -> DataFrame:
    """Monthly MWh per (month, area_name, production_type); NULL if any reading is NULL."""
    return power_to_energy(readings, ["area_name", "production_type"]).select(
        "month", "area_name", "production_type", "energy_mwh"
    )


def technology_energy(energy: DataFrame) -> DataFrame:
    """Monthly MWh per (month, area_name, technology): strict sum over recoded production types."""
    return energy.groupBy("month", "area_name", recode_production_type(F.col("production_type")).alias("technology")).agg(
        strict_sum("energy_mwh").alias("energy_mwh")
    )


def recode_entsoe(readings: DataFrame) -> DataFrame:
    """Each production type, the technology it maps to, and its number of rows."""
    counts = readings.groupBy("production_type").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("production_type", recode_production_type(F.col("production_type")).alias("technology"), "rows")


def rolling_by_area(readings: DataFrame, technologies: Sequence[str] = config.TECHNOLOGIES) -> DataFrame:
    """Trailing annual TWh per (area_name, technology) for the tracked technologies.

    Monthly energy per production type is recoded and strictly summed per
    technology, scaled to TWh, then summed over 12 rows of each series.
    """
    per_tech = technology_energy(monthly_energy(readings)).where(F.col("technology").isin(*technologies))
    monthly = per_tech.select("area_name", "month", "technology", to_twh(F.col("energy_mwh")).alias("value"))
    rolled = trailing_sum(monthly, ["area_name", "technology"])
    return rolled.select("area_name", "month", "technology", F.lit(config.UNIT_ACTUAL_LABEL).alias("series_type"), "value")


def entsoe_rolling(readings: DataFrame, area: str = config.DEFAULT_AREA) -> DataFrame:
    """Trailing annual TWh per technology for one area, with no target rows."""
    one = readings.where(F.col("area_name") == area)
    return rolling_by_area(one).select("month", "technology", "series_type", "value")


def period_row_counts(readings: DataFrame) -> DataFrame:
    """Stored rows per calendar month."""
    return readings.groupBy(month_start(F.col("date_time")).alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def reading_coverage(readings: DataFrame) -> DataFrame:
    """Per (unit_code, month): rows, distinct intervals, intervals expected and their share.

    The expected count is days times 96 for a unit reporting only quarter-hours,
    days times 24 for one reporting only hours, NULL when it mixes both.
    The resolution is judged from counts (rows with a code, rows with each
    code) rather than the smallest and largest code: counters are fixed-width,
    so the aggregation stays a hash aggregate instead of sorting every row.

    Readings are first counted per unit and six hours, with a column for each
    quarter-hour that says whether it was reported. So tasks hold and send one row
    for up to 24 intervals. Times between quarter-hours get a row each.
    """
    time, code = F.col("date_time"), F.col("resolution_code")
    quarter = F.hour(time) % 6 * 4 + (F.minute(time) / 15).cast("int")
    between = (F.minute(time) % 15 != 0) | (F.extract(F.lit("SECOND"), time) != 0)
    reported = [f"_reported{i}" for i in range(24)]
    parts = readings.groupBy(
        "unit_code", time.cast("date").alias("day"), (F.hour(time) / 6).cast("int").alias("part"), F.when(between, time).alias("between")
    ).agg(
        *[F.bool_or(quarter == i).alias(c) for i, c in enumerate(reported)],
        F.count(F.lit(1)).alias("rows"),
        F.count(code).alias("_coded"),
        F.count(F.when(code == "PT15M", 1)).alias("_quarter_hours"),
        F.count(F.when(code == "PT60M", 1)).alias("_hours"),
        F.count(F.when(F.col("actual_generation_output").isNull(), 1)).alias("null_outputs"),
    )
    agg = parts.groupBy("unit_code", month_start(F.col("day")).alias("month")).agg(
        F.coalesce(F.sum(sum(F.col(c).cast("int") for c in reported)), F.lit(0)).alias("intervals"),
        *[F.sum(c).alias(c) for c in ("rows", "_coded", "_quarter_hours", "_hours", "null_outputs")],
    )
    coded = F.col("_coded")
    per_day = (
        F.when((coded > 0) & (F.col("_quarter_hours") == coded), F.lit(96))
        .when((coded > 0) & (F.col("_hours") == coded), F.lit(24))
    )
    expected = (days_in_month(F.col("month")) * per_day).cast("bigint")
    return agg.select(
        "unit_code", "month", "rows", "intervals", expected.alias("expected"), "null_outputs",
        (F.col("intervals") / expected).alias("share"),
    )


def approx_output_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of unit output per area and production type.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot group is
    combined from partial sketches rather than sorted in one task.
    """
    known = readings.where(F.col("actual_generation_output").isNotNull())
    agg = known.groupBy("area_name", "production_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("actual_generation_output", [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("area_name", "production_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_distinct_units(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting units per area and month (HyperLogLog++)."""
    return readings.groupBy("area_name", month_start(F.col("date_time")).alias("month")).agg(
        F.approx_count_distinct("unit_code", rsd).alias("units")
    )


def expected_unit_files(readings: DataFrame, years: tuple[int, int], months: tuple[int, int]) -> DataFrame:
    """Monthly files expected for a product of years and months, and whether each has landed."""
    expected = expected_months(readings.sparkSession, years, months)
    landed = readings.select(F.col("source_file").alias("file_name")).distinct().withColumn("landed", F.lit(True))
    out = expected.join(landed, "file_name", "left")
    return out.select("year", "month", "month_start", "file_name", F.coalesce("landed", F.lit(False)).alias("landed"))


def latest_readings(readings: DataFrame, extra: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame:
    """One row per (unit_code, date_time): the latest publication.

    Among rows with the same ``update_time`` the largest output wins, NULL
    last; exact repeats collapse. ``max`` over a struct is associative and
    commutative, so merging batches in any split or order gives the same rows.
    ``by`` names further grouping columns that are functions of the key (such
    as the month of ``date_time``); they are kept in the output.
    """
    best = readings.groupBy("unit_code", "date_time", *by).agg(
        F.max(F.struct(
            "update_time",
            F.col("actual_generation_output").isNotNull().alias("known"),
            "actual_generation_output",
            "area_name",
            "production_type",
            *extra,
        )).alias("b")
    )
    return best.select(
        "unit_code", "date_time", *by, F.col("b.area_name").alias("area_name"),
        F.col("b.production_type").alias("production_type"),
        F.col("b.actual_generation_output").alias("actual_generation_output"),
        F.col("b.update_time").alias("update_time"),
        *[F.col(f"b.{c}").alias(c) for c in extra],
    )


def unit_capacity_factor(readings: DataFrame) -> DataFrame:
    """Monthly energy of each unit against what its installed capacity could give.

    Each interval counts once, in its latest publication (restatements replace
    earlier values, repeats collapse). ``energy_mwh`` sums the known outputs
    times the interval length (a quarter-hour for ``PT15M``, an hour for
    ``PT60M``); ``capacity_mw`` is the largest installed capacity reported in
    the month; ``capacity_factor = energy_mwh / (capacity_mw * hours of the
    month)``, NULL without a positive capacity.
    """
    current = latest_readings(readings, extra=("resolution_code", "installed_gen_capacity"))
    interval_hours = (
        F.when(F.col("resolution_code") == "PT15M", F.lit(0.25)).when(F.col("resolution_code") == "PT60M", F.lit(1.0))
    )
    agg = current.groupBy("unit_code", month_start(F.col("date_time")).alias("month")).agg(
        F.sum(F.col("actual_generation_output") * interval_hours).alias("energy_mwh"),
        F.max("installed_gen_capacity").alias("capacity_mw"),
    )
    hours = (days_in_month(F.col("month")) * 24).cast("double")
    return agg.select(
        "unit_code", "month", "energy_mwh", "capacity_mw", hours.alias("hours"),
        F.when(F.col("capacity_mw") > 0, F.col("energy_mwh") / (F.col("capacity_mw") * hours)).alias("capacity_factor"),
    )


def publications(readings: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Every row with ``replaced_at``: when a later one for the same (unit_code, date_time) was published, NULL for the last.

    Of rows published together the one with the largest output counts, NULL last,
    then that with the smallest area, production type and resolution. The others,
    and all but one of exact repeats, are replaced at the time they appear.

    ``by`` are functions of the key (such as the month of ``date_time``): readings
    partitioned by them and ``unit_code`` are not shuffled again.
    """
    reading = Window.partitionBy("unit_code", *by, "date_time").orderBy(
        F.col("update_time").asc(), F.col("actual_generation_output").asc_nulls_first(),
        F.col("area_name").desc(), F.col("production_type").desc(), F.col("resolution_code").desc(),
    )
    return readings.withColumn("replaced_at", F.lead("update_time").over(reading))


def reading_energy() -> Column:
    """A reading's MWh: its output times its interval's length; NULL without an output or a known resolution."""
    code = F.col("resolution_code")
    return F.col("actual_generation_output") * F.when(code == "PT15M", F.lit(0.25)).when(code == "PT60M", F.lit(1.0))


def energy_as_published(readings: DataFrame, most_months: int = 12) -> DataFrame:
    """Each month's energy as it was known 0 to ``most_months`` months after its end, against what is known now.

    Rows (area_name, production_type, month, months_waited, readings, energy_mwh,
    final_mwh, share). A publication counts from the first cut-off after it to the
    last one before its replacement, so every row is read once and summed into the
    cut-offs it counts for, before the shuffle by month.

    Readings are dealt out by unit and month. Those of a unit repeat its names and
    lie close in time, so they compress well, and few sums are left to shuffle. All
    of the session's shuffle partitions are used: merged by their compressed size,
    they would give a task more rows to sort.
    """
    month = month_start(F.col("date_time"))

    def waited(published: Column) -> Column:
        """Months to wait after ``month`` until ``published`` lies before the cut-off."""
        return (F.year(published) - F.year("date_time")) * 12 + F.month(published) - F.month("date_time")

    never = F.lit(most_months + 1)
    # Times and outputs first, then the names: text that repeats from row to row compresses better in the shuffle when it stands together.
    columns = ("date_time", "update_time", "actual_generation_output", "unit_code", "area_name", "production_type", "resolution_code")
    parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = publications(readings.select(*columns).repartition(parts, "unit_code", month), by=[month]).select(
        "area_name", "production_type", month.alias("month"), reading_energy().alias("energy"), F.col("replaced_at").isNull().alias("final"),
        F.greatest(F.lit(0), waited(F.col("update_time"))).alias("start"),
        F.when(F.col("replaced_at").isNull(), never).otherwise(F.greatest(F.lit(0), waited(F.col("replaced_at")))).alias("after"),
    )
    known = []
    for wait in range(most_months + 1):
        counts = (F.col("start") <= wait) & (F.col("after") > wait)
        known += [F.count(F.when(counts, 1)).alias(f"n{wait}"), lenient_sum(F.when(counts, F.col("energy"))).alias(f"e{wait}")]
    sums = rows.groupBy("area_name", "production_type", "month").agg(*known, lenient_sum(F.when(F.col("final"), F.col("energy"))).alias("final_mwh"))
    waits = F.array(*[
        F.struct(F.lit(w).alias("months_waited"), F.col(f"n{w}").alias("readings"), F.col(f"e{w}").alias("energy_mwh")) for w in range(most_months + 1)
    ])
    return sums.select("area_name", "production_type", "month", F.inline(waits), "final_mwh").withColumn(
        "share", F.when(F.col("final_mwh") != 0, F.col("energy_mwh") / F.col("final_mwh"))
    )


def current_energy(readings: DataFrame) -> DataFrame:
    """Monthly energy per area and production type, each reading counted once, in its latest publication.

    Rows (month, area_name, production_type, readings, missing, energy_mwh,
    known_mwh): ``missing`` readings have no energy and make ``energy_mwh`` NULL;
    ``known_mwh`` sums the others.
    """
    latest = publications(readings).where(F.col("replaced_at").isNull()).withColumn("energy", reading_energy())
    return latest.groupBy(month_start(F.col("date_time")).alias("month"), "area_name", "production_type").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("energy").isNull(), 1)).alias("missing"),
        strict_sum("energy").alias("energy_mwh"), lenient_sum("energy").alias("known_mwh"),
    )


def capacity_expansion(readings: DataFrame, technologies: Sequence[str] = config.TECHNOLOGIES) -> DataFrame:
    """Installed capacity per area, technology and month, and what was new in it.

    Rows (area_name, technology, month, units, capacity_mw, new_units, new_mw). A
    unit has the capacity, area and type of its latest row that states a capacity,
    from that row's month on, with or without readings. Readings are reduced to
    one row per unit and month before anything else, and only those are spread
    over the months they hold for.
    """
    far = F.lit("9999-01-01 00:00:00").cast("timestamp_ntz")
    # The least of these is the latest row; times are turned round so that names can stay in order.
    latest = F.struct(
        (far - F.col("date_time")).alias("date_time"), (far - F.col("update_time")).alias("update_time"),
        (-F.col("installed_gen_capacity")).alias("capacity"), "area_name", "production_type",
    )
    stated = readings.where(F.col("installed_gen_capacity").isNotNull())
    monthly = stated.groupBy("unit_code", month_start(F.col("date_time")).alias("month")).agg(F.min(latest).alias("x"))
    last = readings.agg(month_start(F.max("date_time"))).head()[0]
    unit = Window.partitionBy("unit_code").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(unit), -1), F.lit(last).cast("date"))
    step = F.expr("INTERVAL 1 MONTH")
    held = monthly.select(
        "month", until.alias("until"), F.min("month").over(unit).alias("first"), F.col("x.area_name").alias("area_name"),
        recode_production_type(F.col("x.production_type")).alias("technology"), (-F.col("x.capacity")).alias("capacity"),
    ).where(F.col("technology").isin(*technologies))
    months = held.select("area_name", "technology", "capacity", "first", F.explode(F.sequence("month", "until", step)).alias("month"))
    new = F.col("month") == F.col("first")
    counted = months.groupBy("area_name", "technology", "month").agg(
        F.count(F.lit(1)).alias("units"), F.sum("capacity").alias("capacity_mw"),
        F.count(F.when(new, 1)).alias("new_units"), lenient_sum(F.when(new, F.col("capacity"))).alias("new_mw"),
    )
    # Months in which all units of an area had moved to another area or type still get a row.
    series = Window.partitionBy("area_name", "technology").orderBy("month")
    gap = F.coalesce(F.add_months(F.lead("month").over(series), -1), F.lit(last).cast("date"))
    spread = counted.withColumn("gap", gap).withColumn("at", F.explode(F.sequence("month", "gap", step)))
    own = F.col("at") == F.col("month")
    none = F.lit(0).cast("bigint")
    return spread.select(
        "area_name", "technology", F.col("at").alias("month"), F.when(own, F.col("units")).otherwise(none).alias("units"),
        F.when(own, F.col("capacity_mw")).otherwise(0.0).alias("capacity_mw"),
        F.when(own, F.col("new_units")).otherwise(none).alias("new_units"), F.when(own, F.col("new_mw")).otherwise(0.0).alias("new_mw"),
    )
