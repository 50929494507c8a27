"""Jobs over the monthly statistics files (one row per landed text line)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.recode import recode_statistics_column
from gridtrack.functions.text import parse_date, parse_number
from gridtrack.operators.aggregate import lenient_sum, strict_sum
from gridtrack.operators.targets import join_baseline_targets, target_path, year_range
from gridtrack.operators.timeseries import trailing_sum
from gridtrack.sources.store import materialize
from gridtrack.sources.statistics import (
    file_parts, scan_statistics_cells, statistics_columns, statistics_header,
)

KEYS = ("file_name",)


def latest_release_lines(lines: DataFrame, region: str = config.DEFAULT_REGION) -> DataFrame:
    """Lines of the region's file with the latest release ``yyyymm`` in its name.

    The prefix filter reaches the Parquet scan; the latest release is a scalar
    subquery over that region's file names, so no window spans the table.
    """
    region_col, release_col = file_parts(F.col("file_name"))
    mine = lines.where(F.col("file_name").startswith(f"el_dataset_mn_{region}_") & (region_col == region))
    latest = mine.select(F.max(release_col)).scalar()
    return mine.where(release_col == latest)


def latest_release_per_region(lines: DataFrame) -> DataFrame:
    """Lines of every region's latest release file, with the file's ``region``.

    The latest file of each region comes from one aggregate over the distinct
    file names (``max`` over (release, file name), a partial aggregate), then
    a semi-join keeps those files' lines; adaptive execution broadcasts the
    one-row-per-region side once it has measured it. Files whose name does not
    follow the release pattern belong to no region and are left out.
    """
    region, release = file_parts(F.col("file_name"))
    files = lines.select("file_name").distinct().select(
        "file_name", region.alias("region"), release.alias("release")
    ).where(F.col("region").isNotNull() & F.col("release").isNotNull())
    latest = files.groupBy("region").agg(F.max(F.struct("release", "file_name")).alias("b")).select(
        "region", F.col("b.file_name").alias("file_name")
    )
    return lines.join(latest, "file_name", "inner")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a valid month: ``file_name, line_no, month`` and one DOUBLE per used column."""
    wide = statistics_columns(lines, [config.STATISTICS_MONTH_COLUMN, *config.STATISTICS_VALUE_COLUMNS])
    return wide.select(
        "file_name", "line_no",
        parse_date(F.col(config.STATISTICS_MONTH_COLUMN)).alias("month"),
        *[parse_number(F.col(c)).alias(c) for c in config.STATISTICS_VALUE_COLUMNS],
    ).where(F.col("month").isNotNull())


def _technology_value(columns: Sequence[str]) -> Column:
    # Strict within a line: '+' gives NULL when an addend is NULL.
    expr = F.col(columns[0])
    for c in columns[1:]:
        expr = expr + F.col(c)
    return expr


def econtrol_monthly(lines: DataFrame) -> DataFrame:
    """Monthly generation in MWh per (file_name, month, technology).

    Per data line: Biomasse = KalBioFe + KalBioG, Wasserkraft = Hydr_, PV = PV_,
    Wind = WindWind. Repeated month lines of a file add up. Sums are strict: a
    missing cell makes the month missing. Lines without a valid month (footers,
    blanks) are left out.
    """
    per_line = parsed_lines(lines).select(
        "file_name", "month",
        F.inline(F.array(*[
            F.struct(F.lit(tech).alias("technology"), _technology_value(cols).alias("value"))
            for tech, cols in config.STATISTICS_TECHNOLOGY_COLUMNS
        ])),
    )
    return per_line.groupBy("file_name", "month", "technology").agg(strict_sum("value").alias("value"))


def recode_econtrol(lines: DataFrame) -> DataFrame:
    """Cells of the used value columns with the technology each one adds to."""
    cells = scan_statistics_cells(lines).where(F.col("column_name").isin(*config.STATISTICS_VALUE_COLUMNS))
    return cells.select(
        "file_name", "line_no", "column_name",
        recode_statistics_column(F.col("column_name")).alias("technology"), "cell",
    )


def parse_number_cells(lines: DataFrame) -> DataFrame:
    """Every value cell with its parsed number (the month column excluded)."""
    cells = scan_statistics_cells(lines).where(F.col("column_name") != config.STATISTICS_MONTH_COLUMN)
    return cells.select("file_name", "line_no", "column_name", "cell", parse_number(F.col("cell")).alias("number"))


def parse_date_cells(lines: DataFrame) -> DataFrame:
    """The month cell of every data line with its parsed date."""
    cells = statistics_columns(lines, [config.STATISTICS_MONTH_COLUMN])
    cell = F.col(config.STATISTICS_MONTH_COLUMN)
    return cells.select("file_name", "line_no", cell.alias("cell"), parse_date(cell).alias("month"))


def to_twh_rows(monthly: DataFrame) -> DataFrame:
    """Monthly values in TWh."""
    return monthly.select("file_name", "month", "technology", (F.col("value") / F.lit(config.MWH_PER_TWH)).alias("value_twh"))


def annual_totals(monthly: DataFrame) -> DataFrame:
    """Lenient yearly total per (file_name, year, technology); partial years are not flagged."""
    return monthly.groupBy("file_name", F.year("month").cast("int").alias("year"), "technology").agg(
        lenient_sum("value").alias("value")
    )


def baseline_year(monthly: DataFrame, year: int = config.BASELINE_YEAR) -> DataFrame:
    """The baseline year's annual total in TWh per file and technology."""
    lo, hi = year_range(year)
    in_year = monthly.where((F.col("month") >= F.lit(lo)) & (F.col("month") < F.lit(hi)))
    return annual_totals(in_year).select(
        "file_name", "year", "technology", (F.col("value") / F.lit(config.MWH_PER_TWH)).alias("value")
    )


def econtrol_targets(monthly: DataFrame, targets: DataFrame) -> DataFrame:
    """Baseline, increment and 2030 target per file and technology.

    The monthly table feeds both the series list and the baseline totals, so
    it is checkpointed once (it is small) and the raw lines are parsed once.
    """
    return join_baseline_targets(materialize(monthly), targets, KEYS)


def econtrol_target_path(monthly: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly target path per file and technology, from one pass over the raw lines."""
    return target_path(materialize(monthly), targets, KEYS)


def econtrol_tracker(monthly: DataFrame, targets: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Target path plus trailing twelve-month actuals in TWh per year.

    Columns: ``*keys, month, technology, series_type, value``. The monthly
    table feeds three branches (series, baseline, trailing window); it is
    small, so it is checkpointed once instead of re-parsing the raw lines three
    times.
    """
    monthly = materialize(monthly)
    target = target_path(monthly, targets, keys)
    actual = trailing_sum(monthly, [*keys, "technology"]).select(
        *keys, "month", "technology", F.lit(config.ACTUAL_LABEL).alias("series_type"),
        (F.col("value") / F.lit(config.MWH_PER_TWH)).alias("value"),
    )
    return target.unionByName(actual)


def validate_statistics_files(lines: DataFrame) -> DataFrame:
    """Per file: whether the header has the used names, and what parses and what not.

    ``data_lines`` counts non-blank lines from the first data line on,
    ``bad_month_lines`` those without a valid month, ``bad_cells`` non-empty
    cells of the used value columns on valid-month lines that are not numbers,
    and ``repeated_months`` the valid months found on more than one line.
    """
    needed = [config.STATISTICS_MONTH_COLUMN, *config.STATISTICS_VALUE_COLUMNS]
    header = statistics_header(lines).select(
        "file_name",
        F.forall(F.array(*[F.lit(n) for n in needed]), lambda n: F.map_contains_key(F.col("names"), n)).alias("header_ok"),
    )
    wide = statistics_columns(lines, needed, headerless=True).withColumn(
        "_month", parse_date(F.col(config.STATISTICS_MONTH_COLUMN))
    )
    bad = sum(
        (F.when((F.col(c) != "") & parse_number(F.col(c)).isNull(), 1).otherwise(0) for c in config.STATISTICS_VALUE_COLUMNS), F.lit(0)
    )
    # First per month, so that repeated months can be counted, then per file.
    per_month = wide.groupBy("file_name", "_month").agg(F.count(F.lit(1)).alias("n"), F.sum(bad).alias("bad"))
    valid = F.col("_month").isNotNull()
    per_file = per_month.groupBy("file_name").agg(
        F.sum("n").alias("data_lines"),
        F.sum(F.when(~valid, F.col("n"))).alias("bad_month_lines"),
        F.sum(F.when(valid, F.col("bad"))).alias("bad_cells"),
        F.count(F.when(valid & (F.col("n") > 1), 1)).alias("repeated_months"),
    )
    files = lines.select("file_name").distinct()
    out = files.join(header, "file_name", "left").join(per_file, "file_name", "left")
    counts = ("data_lines", "bad_month_lines", "bad_cells", "repeated_months")
    return out.select(
        "file_name",
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def release_revisions(lines: DataFrame, monthly: DataFrame | None = None) -> DataFrame:
    """How each release revised the months of the region's previous release.

    Releases of a region are ordered by ``yyyymm``; each (month, technology)
    present in a release and its nearest earlier release gives one row with
    both values and ``change = value - previous_value``.

    The monthly values are parsed once: a window over each (region, month,
    technology), ordered by release, brings the value of the latest earlier
    release that has the month, and the row is kept only when that release is
    the region's previous one (found from the distinct file names alone). A
    window partition holds one row per release, so none grows with the data.
    """
    monthly = econtrol_monthly(lines) if monthly is None else monthly
    region, release = file_parts(F.col("file_name"))
    releases = lines.select(region.alias("region"), release.alias("release")).distinct().where(
        F.col("region").isNotNull()
    )
    ordered = releases.withColumn(
        "previous_release", F.lag("release").over(Window.partitionBy("region").orderBy("release"))
    ).where(F.col("previous_release").isNotNull())
    tagged = monthly.select(region.alias("region"), release.alias("release"), "month", "technology", "value")
    w = Window.partitionBy("region", "month", "technology").orderBy("release")
    with_earlier = tagged.select(
        "*", F.lag("release").over(w).alias("_earlier"), F.lag("value").over(w).alias("previous_value")
    )
    joined = with_earlier.join(ordered, ["region", "release"]).where(F.col("_earlier") == F.col("previous_release"))
    return joined.select(
        "region", "release", "month", "technology", "previous_value", "value",
        (F.col("value") - F.col("previous_value")).alias("change"),
    )
