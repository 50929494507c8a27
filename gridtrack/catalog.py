"""Every job as a function of ``(spark, folder)``, with the default parameters.

``folder`` holds the landed tables as ``<name>.parquet``. Jobs that keep state
write it under the session's ``spark.checkpoint.dir`` (a shared folder on a
cluster), each call in a fresh sub-folder, and return what they stored read
back from there.

A job whose result can be stated in SQL has its reference SQL for DuckDB just
above it, as ``<JOB>_SQL``, over the same tables registered as views under
their names; the tests run both and compare rows. Stateful and streaming jobs
that must return the rows of a stateless job share its SQL.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.periods import cache_file_name, month_start, window_from, window_to, year_end, year_start
from gridtrack.operators.targets import calendar_grid as _calendar_grid
from gridtrack.operators.targets import densify_calendar as _densify
from gridtrack.operators.targets import target_anchors as _anchors
from gridtrack.operators.timeseries import interpolate, series_type_rank, technology_rank, trailing_sum, with_position
from gridtrack.plans import grid, incremental, statistics, trackers, units
from gridtrack.plans.shared_sql import (
    APG_TARGET_CTE,
    AREA_UNIT_ENERGY_CTE,
    CACHED_ROWS_TEMPLATE,
    CLASSIFIED_WITH,
    ECONTROL_MONTHLY_CTE,
    ECONTROL_TARGET_CTE,
    FILE_TARGET_CTE,
    JOIN_TARGETS_WITH,
    LATEST_FILE_CTE,
    LONG_FUELS_CTE,
    READING_COLUMNS,
    REALIZED_FUEL_LIST,
    RECODE_TYPE_CASE,
    STATISTICS_CELLS_CTE,
    TARGET_CTE,
    UNIT_ENERGY_CTE,
    VALUE_ROWS_CTE,
    WIDE_ROWS_CTE,
    date_sql,
    number_sql,
)
from gridtrack.sources import grid as grid_source
from gridtrack.sources.statistics import file_parts, scan_statistics_cells
from gridtrack.sources.store import ensure_checkpoint_root, materialize
from gridtrack.sources.tables import read_table
from gridtrack.sources.units import unit_readings
from gridtrack import streaming

HISTORY_YEARS = (2019, 2021)
FRESH_START, FRESH_END = dt.date(2022, 1, 1), dt.date(2022, 2, 1)
ALL_DAYS = (dt.date(2019, 1, 1), dt.date(2022, 2, 1))


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a stateful job under the session's checkpoint folder."""
    return f"{ensure_checkpoint_root(spark).rstrip('/')}/gridtrack/{name}-{uuid.uuid4().hex}"


def _lines(spark, folder):
    return read_table(spark, folder, "statistics_lines")


def _responses(spark, folder):
    return read_table(spark, folder, "grid_responses")


def _readings(spark, folder):
    return read_table(spark, folder, "unit_generation")


def _targets(spark, folder):
    return read_table(spark, folder, "technology_targets")


def _monthly(spark, folder):
    return statistics.econtrol_monthly(_lines(spark, folder))


# Statistics files ---------------------------------------------------------

SCAN_MULTIHEADER_CSV_SQL = f"WITH {STATISTICS_CELLS_CTE} SELECT file_name, line_no, column_name, cell FROM statistics_cells"


def scan_multiheader_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of every statistics file: one row per data line and named column, with the raw trimmed cell."""
    return scan_statistics_cells(_lines(spark, folder))


PARSE_NUMBER_SQL = (
    f"WITH {STATISTICS_CELLS_CTE} SELECT file_name, line_no, column_name, cell, {number_sql('cell')} AS number "
    "FROM statistics_cells WHERE column_name <> 'Gliederung1Gliederung2'"
)


def parse_number(spark: SparkSession, folder: str) -> DataFrame:
    """Every value cell of the statistics files with its number (decimal comma or point); text that is no number gives
    NULL.
    """
    return statistics.parse_number_cells(_lines(spark, folder))


PARSE_DATE_SQL = (
    f"WITH {STATISTICS_CELLS_CTE} SELECT file_name, line_no, cell, {date_sql('cell')} AS month "
    "FROM statistics_cells WHERE column_name = 'Gliederung1Gliederung2'"
)


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """The month cell of every statistics data line with its parsed date; text that is no date gives NULL."""
    return statistics.parse_date_cells(_lines(spark, folder))


RECODE_ECONTROL_SQL = (
    f"WITH {STATISTICS_CELLS_CTE} SELECT file_name, line_no, column_name, "
    "CASE WHEN starts_with(column_name, 'Kal') THEN 'Biomasse' WHEN column_name = 'Hydr_' THEN 'Wasserkraft' "
    "WHEN column_name = 'PV_' THEN 'PV' ELSE 'Wind' END AS technology, cell FROM statistics_cells "
    "WHERE column_name IN ('Hydr_', 'KalBioFe', 'KalBioG', 'WindWind', 'PV_')"
)


def recode_econtrol(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the used statistics columns with the tracked technology each one adds to."""
    return statistics.recode_econtrol(_lines(spark, folder))


ECONTROL_MONTHLY_SQL = f"WITH {ECONTROL_MONTHLY_CTE} SELECT * FROM econtrol_monthly"


def econtrol_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MWh per statistics file and technology (strict: a missing cell makes the month missing)."""
    return _monthly(spark, folder).select("file_name", "month", "technology", "value")


MWH_TO_TWH_SQL = (
    f"WITH {ECONTROL_MONTHLY_CTE} SELECT file_name, month, technology, value / 1000000.0 AS value_twh "
    "FROM econtrol_monthly"
)


def mwh_to_twh(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly statistics values in TWh."""
    return statistics.to_twh_rows(_monthly(spark, folder))


ANNUAL_TOTALS_SQL = (
    f"WITH {ECONTROL_MONTHLY_CTE} SELECT file_name, CAST(year(month) AS INT) AS year, technology, "
    "coalesce(sum(value), 0) AS value FROM econtrol_monthly GROUP BY ALL"
)


def annual_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient yearly total per statistics file and technology, in MWh."""
    return statistics.annual_totals(_monthly(spark, folder))


BASELINE_YEAR_SQL = (
    f"WITH {ECONTROL_MONTHLY_CTE} SELECT file_name, CAST(year(month) AS INT) AS year, technology, "
    "coalesce(sum(value), 0) / 1000000.0 AS value FROM econtrol_monthly WHERE year(month) = 2020 GROUP BY ALL"
)


def baseline_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total of the baseline year per statistics file and technology, in TWh."""
    return statistics.baseline_year(_monthly(spark, folder))


JOIN_BASELINE_TARGETS_SQL = JOIN_TARGETS_WITH + " SELECT * FROM joined"


def join_baseline_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline, increment and target (baseline plus increment) per statistics file and technology."""
    return statistics.econtrol_targets(_monthly(spark, folder), _targets(spark, folder))


TARGET_ANCHORS_SQL = (
    JOIN_TARGETS_WITH + " SELECT file_name, technology, DATE '2020-01-01' AS month, baseline_twh AS value FROM joined"
    " UNION ALL SELECT file_name, technology, DATE '2030-12-01', target_twh FROM joined"
)


def target_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """The two anchors of each target line: the baseline at the first month, the target at the last."""
    return _anchors(join_baseline_targets(spark, folder), statistics.KEYS)


DENSIFY_CALENDAR_SQL = (
    JOIN_TARGETS_WITH + """,
span AS (SELECT CAST(DATE '2020-01-01' + to_months(CAST(i AS INT)) AS DATE) AS month FROM range(0, 132) r(i))
SELECT g.file_name, span.month, g.technology,
  CASE WHEN span.month = DATE '2020-01-01' THEN j.baseline_twh WHEN span.month = DATE '2030-12-01' THEN j.target_twh END AS value
FROM grid g CROSS JOIN span LEFT JOIN joined j ON j.file_name = g.file_name AND j.technology = g.technology"""
)


def densify_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The anchors placed on the full monthly calendar of the target span; other months are empty."""
    joined = materialize(join_baseline_targets(spark, folder))
    return _densify(joined, _targets(spark, folder), statistics.KEYS)


TARGET_PATH_SQL = f"WITH {ECONTROL_TARGET_CTE} SELECT * FROM target_rows"


def target_path(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly straight-line target per statistics file and technology."""
    return statistics.econtrol_target_path(_monthly(spark, folder), _targets(spark, folder))


ECONTROL_TRACKER_SQL = f"WITH {ECONTROL_TARGET_CTE} SELECT * FROM target_rows UNION ALL SELECT * FROM actual_rows"


def econtrol_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Target path plus trailing annual actuals per statistics file and technology, TWh per year."""
    return statistics.econtrol_tracker(_monthly(spark, folder), _targets(spark, folder))


TRAILING_ANNUAL_SUM_SQL = f"""WITH {ECONTROL_MONTHLY_CTE}
SELECT file_name, month, technology, CASE WHEN count(value) OVER w = 12 THEN sum(value) OVER w END AS value
FROM econtrol_monthly
WINDOW w AS (PARTITION BY file_name, technology ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""


def trailing_annual_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-row sum of each statistics series; missing until twelve complete values are in the window."""
    return trailing_sum(_monthly(spark, folder), ["file_name", "technology"]).select(
        "file_name", "month", "technology", "value"
    )


INTERPOLATE_LINEAR_SQL = f"""WITH {ECONTROL_MONTHLY_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, technology ORDER BY month) AS i FROM econtrol_monthly
),
bounds AS (
  SELECT *,
    max(CASE WHEN value IS NOT NULL THEN i END) OVER (PARTITION BY file_name, technology ORDER BY i
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
    min(CASE WHEN value IS NOT NULL THEN i END) OVER (PARTITION BY file_name, technology ORDER BY i
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1
  FROM numbered
)
SELECT b.file_name, b.month, b.technology,
  CASE WHEN b.value IS NOT NULL THEN b.value
       WHEN b.i1 - b.i0 - 1 <= 132 THEN p.value + (n.value - p.value) * (b.i - b.i0) / (b.i1 - b.i0) END AS value
FROM bounds b
LEFT JOIN numbered p ON p.file_name = b.file_name AND p.technology = b.technology AND p.i = b.i0
LEFT JOIN numbered n ON n.file_name = b.file_name AND n.technology = b.technology AND n.i = b.i1"""


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Each statistics series with interior gaps filled linearly by row position, up to the longest gap allowed."""
    return interpolate(_monthly(spark, folder), ["file_name", "technology"], max_gap=config.MAX_GAP).select(
        "file_name", "month", "technology", "value"
    )


SORT_BY_MONTH_SQL = (
    f"WITH {ECONTROL_MONTHLY_CTE} SELECT row_number() OVER (ORDER BY month ASC NULLS LAST, file_name, technology) "
    "AS position, file_name, month, technology, value FROM econtrol_monthly"
)


def sort_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly statistics rows in month order (missing months last) with their 1-based position."""
    m = _monthly(spark, folder).select("file_name", "month", "technology", "value")
    return with_position(m, [F.col("month").asc_nulls_last(), F.col("file_name").asc(), F.col("technology").asc()])


TAIL_ROWS_SQL = f"""WITH {FILE_TARGET_CTE},
tracker AS (SELECT * FROM target_rows UNION ALL SELECT * FROM actual_rows)
SELECT month, technology, series_type, value FROM tracker WHERE year(month) = 2020
ORDER BY CASE WHEN series_type = 'Ziel' THEN 0 ELSE 1 END DESC, month DESC,
  CASE technology WHEN 'Biomasse' THEN 0 WHEN 'Wasserkraft' THEN 1 WHEN 'PV' THEN 2 WHEN 'Wind' THEN 3 ELSE 4 END DESC
LIMIT 6"""


def tail_rows(spark: SparkSession, folder: str, region: str = config.DEFAULT_REGION, n: int = 6) -> DataFrame:
    """The last rows of the baseline year of the default region's latest tracker, for a visual check."""
    file_lines = statistics.latest_release_lines(_lines(spark, folder), region)
    tracker = statistics.econtrol_tracker(statistics.econtrol_monthly(file_lines), _targets(spark, folder))
    in_year = tracker.where(F.col("month").between(F.lit(dt.date(2020, 1, 1)), F.lit(dt.date(2020, 12, 31))))
    last = in_year.orderBy(
        series_type_rank(F.col("series_type")).desc(), F.col("month").desc(), technology_rank(F.col("technology")).desc()
    ).limit(n)
    return last.select("month", "technology", "series_type", "value")


REGION_TRACKERS_SQL = f"""WITH {ECONTROL_TARGET_CTE},
release_files AS (
  SELECT DISTINCT file_name, regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{{6}})\\.csv$', 1) AS region,
    regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{{6}})\\.csv$', 2) AS release
  FROM statistics_lines
),
latest AS (SELECT region, arg_max(file_name, release) AS file_name FROM release_files WHERE region <> '' GROUP BY region)
SELECT l.region, t.file_name, t.month, t.technology, t.series_type, t.value
FROM (SELECT * FROM target_rows UNION ALL SELECT * FROM actual_rows) t JOIN latest l USING (file_name)"""


def region_trackers(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's statistics tracker, from that region's latest release."""
    file_lines = statistics.latest_release_per_region(_lines(spark, folder)).drop("region")
    tracker = statistics.econtrol_tracker(statistics.econtrol_monthly(file_lines), _targets(spark, folder))
    region, _release = file_parts(F.col("file_name"))
    return tracker.select(region.alias("region"), "file_name", "month", "technology", "series_type", "value")


VALIDATE_STATISTICS_FILES_SQL = f"""WITH {ECONTROL_MONTHLY_CTE},
names AS (SELECT file_name, list(column_name) AS names FROM header GROUP BY file_name),
lines AS (
  SELECT w.file_name, p.month,
    (CASE WHEN p.month IS NOT NULL AND w.hydr <> '' AND p.hydr IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN p.month IS NOT NULL AND w.biofe <> '' AND p.biofe IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN p.month IS NOT NULL AND w.biog <> '' AND p.biog IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN p.month IS NOT NULL AND w.wind <> '' AND p.wind IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN p.month IS NOT NULL AND w.pv <> '' AND p.pv IS NULL THEN 1 ELSE 0 END) AS bad
  FROM statistics_wide w JOIN statistics_parsed p USING (file_name, line_no)
),
per_file AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE month IS NULL) AS bad_month_lines,
    sum(bad) AS bad_cells FROM lines GROUP BY file_name
),
repeated AS (
  SELECT file_name, count(*) AS repeated_months FROM
    (SELECT file_name, month FROM lines WHERE month IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY file_name
)
SELECT f.file_name,
  coalesce(list_has_all(n.names, ['Gliederung1Gliederung2', 'Hydr_', 'KalBioFe', 'KalBioG', 'WindWind', 'PV_']), false)
    AS header_ok,
  CAST(coalesce(p.data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(p.bad_month_lines, 0) AS BIGINT) AS bad_month_lines,
  CAST(coalesce(p.bad_cells, 0) AS BIGINT) AS bad_cells, CAST(coalesce(r.repeated_months, 0) AS BIGINT) AS repeated_months
FROM (SELECT DISTINCT file_name FROM statistics_lines) f
LEFT JOIN names n USING (file_name) LEFT JOIN per_file p USING (file_name) LEFT JOIN repeated r USING (file_name)"""


def validate_statistics_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report per statistics file (header found, lines, bad months and cells, repeated months), stored and
    read back.
    """
    report = statistics.validate_statistics_files(_lines(spark, folder))
    return incremental.write_report(spark, report, work_folder(spark, "validation"))


RELEASE_REVISIONS_SQL = f"""WITH {ECONTROL_MONTHLY_CTE},
releases AS (
  SELECT region, release, lag(release) OVER (PARTITION BY region ORDER BY release) AS previous_release FROM (
    SELECT DISTINCT regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{{6}})\\.csv$', 1) AS region,
      regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{{6}})\\.csv$', 2) AS release
    FROM statistics_lines) WHERE region <> ''
),
tagged AS (
  SELECT regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{{6}})\\.csv$', 1) AS region,
    regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{{6}})\\.csv$', 2) AS release, month, technology, value
  FROM econtrol_monthly
)
SELECT c.region, c.release, c.month, c.technology, p.value AS previous_value, c.value, c.value - p.value AS change
FROM tagged c JOIN releases r ON r.region = c.region AND r.release = c.release
JOIN tagged p ON p.region = c.region AND p.release = r.previous_release AND p.month = c.month AND p.technology = c.technology"""


def release_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each statistics release changed the months of its region's previous release."""
    return statistics.release_revisions(_lines(spark, folder))


TARGET_INCREMENTS_SQL = "SELECT technology, increment_twh FROM technology_targets"


def target_increments(spark: SparkSession, folder: str) -> DataFrame:
    """The generation each technology must add by the target month, TWh per year."""
    return _targets(spark, folder).select("technology", "increment_twh")


CALENDAR_GRID_SQL = (
    "SELECT CAST(DATE '2020-01-01' + to_months(CAST(i AS INT)) AS DATE) AS month, technology "
    "FROM range(0, 132) r(i) CROSS JOIN technology_targets"
)


def calendar_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every month of the target span for every technology."""
    return _calendar_grid(_targets(spark, folder))


# Grid responses -----------------------------------------------------------

SCAN_JSON_PAYLOADS_SQL = f"WITH {VALUE_ROWS_CTE} SELECT response_id, row_no, zone, feed, day, df, tf, n_values FROM value_rows"


def scan_json_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per value row of every parseable grid response, with its date and time text and vector length."""
    return grid_source.value_rows(_responses(spark, folder)).select(
        "response_id", "row_no", "zone", "feed", "day", "df", "tf", "n_values"
    )


PARSE_DAY_TIME_SQL = f"WITH {VALUE_ROWS_CTE} SELECT response_id, row_no, df, tf, datetime FROM value_rows"


def parse_day_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each value row's day-first date and hour joined into a wall-clock timestamp (NULL when either does not parse)."""
    return grid_source.value_rows(_responses(spark, folder)).select("response_id", "row_no", "df", "tf", "datetime")


FIRST_FIELD_SQL = f"WITH {VALUE_ROWS_CTE} SELECT response_id, row_no, vals AS \"values\" FROM value_rows"


def first_field(spark: SparkSession, folder: str) -> DataFrame:
    """The value vector of each value row, each object's first field taken by position as a number."""
    return grid_source.value_rows(_responses(spark, folder)).select("response_id", "row_no", "values")


VECTOR_TO_COLUMNS_SQL = (
    f"WITH {WIDE_ROWS_CTE} SELECT response_id, row_no, datetime, {REALIZED_FUEL_LIST} FROM wide_rows "
    "WHERE feed = 'realized'"
)


def vector_to_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Realized value vectors of full length as named fuel columns, with their hour."""
    return grid.vector_to_columns(_responses(spark, folder))


UNION_RAGGED_SQL = f"WITH {WIDE_ROWS_CTE} SELECT response_id, row_no, zone, feed, datetime, gesamt, {REALIZED_FUEL_LIST} FROM wide_rows"


def union_ragged(spark: SparkSession, folder: str) -> DataFrame:
    """Realized and forecast hourly rows stacked, each feed's absent fuel columns NULL."""
    return grid.union_ragged_rows(_responses(spark, folder))


UNPIVOT_FUELS_SQL = f"WITH {LONG_FUELS_CTE} SELECT response_id, row_no, feed, datetime, fuel, value FROM long_fuels"


def unpivot_fuels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hourly row and fuel of its feed, missing values kept."""
    return grid.long_fuels(_responses(spark, folder))


RECODE_APG_SQL = (
    f"WITH {LONG_FUELS_CTE} SELECT response_id, row_no, feed, datetime, fuel, technology, value "
    "FROM long_technologies"
)


def recode_apg(spark: SparkSession, folder: str) -> DataFrame:
    """The unpivoted fuels with the tracked technology each one is folded into."""
    return grid.long_technologies(_responses(spark, folder))


SELECT_RENAME_DROP_SQL = (
    f"WITH {WIDE_ROWS_CTE} SELECT response_id, row_no, zone, datetime, wind AS wind_forecast_mw, "
    "pv AS pv_forecast_mw FROM wide_rows WHERE feed = 'forecast'"
)


def select_rename_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows with wind and PV under their own names and the total dropped."""
    return grid.forecast_wind_pv(_responses(spark, folder))


SUM_LENIENT_SQL = f"WITH {LONG_FUELS_CTE} SELECT * FROM hourly_lenient"


def sum_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly technology totals per zone and feed, skipping missing values (all missing gives 0)."""
    return grid.sum_lenient(_responses(spark, folder))


SELECT_FEED_SQL = (
    f"WITH {LONG_FUELS_CTE} SELECT * FROM hourly_lenient WHERE (feed = 'realized' AND technology IN "
    "('Biomasse', 'Wasserkraft', 'Wind')) OR (feed = 'forecast' AND technology = 'PV')"
)


def select_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly technology totals, each technology from its own feed (PV from the forecast)."""
    return grid.select_feed(grid.sum_lenient(_responses(spark, folder)))


MONTHLY_ROLLUP_SQL = f"WITH {LONG_FUELS_CTE} SELECT * FROM monthly_rollup"


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly technology totals rolled up to calendar months per zone and feed."""
    return grid.monthly_rollup(_responses(spark, folder))


ZERO_TO_NULL_SQL = (
    f"WITH {LONG_FUELS_CTE} SELECT zone, feed, month, technology, NULLIF(value, 0) AS value "
    "FROM monthly_rollup"
)


def zero_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly rollup with totals of exactly zero marked missing."""
    return grid.zero_to_null(grid.monthly_rollup(_responses(spark, folder)))


APG_HOURLY_SQL = (
    f"WITH {WIDE_ROWS_CTE} SELECT response_id, row_no, zone, datetime, {REALIZED_FUEL_LIST} FROM wide_rows "
    "WHERE feed = 'realized' AND day BETWEEN DATE '2019-01-01' AND DATE '2022-02-01'"
)


def apg_hourly(spark: SparkSession, folder: str, feed: str = config.REALIZED) -> DataFrame:
    """A feed's wide hourly table for the landed day range, stored with bad responses set apart, read back."""
    return incremental.write_hourly(spark, _responses(spark, folder), work_folder(spark, "hourly"), feed, *ALL_DAYS)


APG_MONTHLY_SQL = f"WITH {LONG_FUELS_CTE} SELECT * FROM apg_monthly"


def apg_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly TWh per zone and technology from both grid feeds, PV from the forecast."""
    return grid.apg_monthly(_responses(spark, folder))


APG_TRACKER_SQL = f"WITH {APG_TARGET_CTE} SELECT * FROM target_rows UNION ALL SELECT * FROM actual_rows"


def apg_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Target path plus trailing annual actuals per grid zone and technology, TWh per year."""
    return grid.apg_tracker(grid.apg_monthly(_responses(spark, folder)), _targets(spark, folder))


FORECAST_VS_REALIZED_SQL = f"""WITH {LONG_FUELS_CTE}
SELECT r.zone, r.month, r.technology, r.value AS realized_mwh, f.value AS forecast_mwh,
  CASE WHEN r.value <> 0 THEN f.value / r.value END AS ratio
FROM monthly_rollup r JOIN monthly_rollup f ON f.zone = r.zone AND f.month = r.month AND f.technology = r.technology
WHERE r.feed = 'realized' AND f.feed = 'forecast' AND r.technology IN ('Wind', 'PV')"""


def forecast_vs_realized(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast against realized wind and PV energy per zone and month, with their ratio."""
    return grid.forecast_vs_realized(_responses(spark, folder))


QUARANTINE_BAD_RESPONSES_SQL = CLASSIFIED_WITH + " SELECT * FROM classified WHERE reason IS NOT NULL"


def quarantine_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that cannot be used in full, with the first reason found, stored and read back."""
    return incremental.write_response_outcomes(spark, _responses(spark, folder), work_folder(spark, "outcomes"))


LATEST_RESPONSE_PER_DAY_SQL = """SELECT zone, feed, day, response_id, fetched_at FROM grid_responses
QUALIFY row_number() OVER (PARTITION BY zone, feed, day ORDER BY fetched_at DESC, response_id DESC) = 1"""


def latest_response_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently fetched response of each zone, feed and day."""
    return grid.latest_response_per_day(_responses(spark, folder))


RESPONSE_HOUR_COVERAGE_SQL = f"""WITH {VALUE_ROWS_CTE}
SELECT zone, feed, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS value_rows,
  count(DISTINCT datetime) AS distinct_hours,
  CAST(day(last_day(date_trunc('month', datetime))) * 24 AS BIGINT) AS expected_hours,
  count(*) - count(DISTINCT datetime) AS repeated_rows
FROM value_rows WHERE datetime IS NOT NULL GROUP BY zone, feed, date_trunc('month', datetime)"""


def response_hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone, feed and month: value rows landed, distinct hours, hours expected and repeats."""
    return grid.response_hour_coverage(_responses(spark, folder))


FORMAT_PERIOD_SQL = """SELECT response_id, CAST(year(day) AS VARCHAR) || '-' || feed || '-data-apg.csv' AS cache_name,
  strftime(day, '%Y-%m-%d') || 'T000000' AS window_from, strftime(day, '%Y-%m-%d') || 'T230000' AS window_to
FROM grid_responses"""


def format_period(spark: SparkSession, folder: str) -> DataFrame:
    """Cache file name and request window strings of each landed response."""
    r = _responses(spark, folder)
    return r.select(
        "response_id", cache_file_name(F.col("day"), F.col("feed")).alias("cache_name"),
        window_from(F.col("day")).alias("window_from"), window_to(F.col("day")).alias("window_to"),
    )


DATE_PARTS_SQL = (
    "SELECT response_id, CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, "
    "CAST(day(day) AS INT) AS day_of_month FROM grid_responses"
)


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day of each landed response's requested day."""
    r = _responses(spark, folder)
    return r.select(
        "response_id", F.year("day").cast("int").alias("year"), F.month("day").cast("int").alias("month"),
        F.dayofmonth("day").cast("int").alias("day_of_month"),
    )


PERIOD_BOUNDS_SQL = (
    "SELECT response_id, CAST(date_trunc('month', day) AS DATE) AS month_start, "
    "make_date(year(day), 1, 1) AS year_start, make_date(year(day), 12, 31) AS year_end FROM grid_responses"
)


def period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First day of the month and first and last day of the year of each response's day."""
    r = _responses(spark, folder)
    return r.select(
        "response_id", month_start(F.col("day")).alias("month_start"),
        year_start(F.col("day")).alias("year_start"), year_end(F.col("day")).alias("year_end"),
    )


EXPECTED_DAYS_SQL = """SELECT z.zone, f.feed, CAST(d.day AS DATE) AS day,
  strftime(d.day, '%Y-%m-%d') || 'T000000' AS window_from, strftime(d.day, '%Y-%m-%d') || 'T230000' AS window_to
FROM (SELECT DISTINCT zone FROM grid_responses) z
CROSS JOIN (VALUES ('realized'), ('forecast')) f(feed)
CROSS JOIN generate_series(DATE '2022-01-01', DATE '2022-02-01', INTERVAL 1 DAY) d(day)"""


def expected_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every (zone, feed, day) of the fresh range with its request window strings."""
    return grid.expected_response_days(_responses(spark, folder), FRESH_START, FRESH_END)


MISSING_PARTITIONS_SQL = """SELECT z.zone, f.feed, CAST(d.day AS DATE) AS day
FROM (SELECT DISTINCT zone FROM grid_responses) z
CROSS JOIN (VALUES ('realized'), ('forecast')) f(feed)
CROSS JOIN generate_series(DATE '2019-01-01', DATE '2022-02-01', INTERVAL 1 DAY) d(day)
WHERE NOT EXISTS (SELECT 1 FROM grid_responses g WHERE g.zone = z.zone AND g.feed = f.feed AND g.day = CAST(d.day AS DATE))"""


def missing_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Expected (zone, feed, day) responses of the landed range that have not landed."""
    return grid.missing_responses(_responses(spark, folder), *ALL_DAYS)


# Per-unit readings ----------------------------------------------------------

SCAN_MONTHLY_TSV_SQL = (
    "SELECT source_file, date_time, area_name, production_type, actual_generation_output "
    "FROM unit_generation"
)


def scan_monthly_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The per-unit readings with the columns the trackers use, typed."""
    return unit_readings(_readings(spark, folder))


FILTER_PERIOD_SQL = (
    f"SELECT {READING_COLUMNS}, source_file FROM unit_generation "
    "WHERE date_time >= TIMESTAMP '2020-01-01' AND date_time < TIMESTAMP '2021-01-01'"
)


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    """The per-unit readings of the baseline year."""
    return units.filter_period(_readings(spark, folder), 2020)


FILTER_MEMBERS_SQL = f"SELECT {READING_COLUMNS} FROM unit_generation WHERE area_name IN ('AT CTY')"


def filter_members(spark: SparkSession, folder: str) -> DataFrame:
    """The per-unit readings of the default area."""
    return units.filter_members(_readings(spark, folder), [config.DEFAULT_AREA])


POWER_TO_ENERGY_SQL = f"WITH {UNIT_ENERGY_CTE} SELECT * FROM unit_energy"


def power_to_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MWh per area and production type from power readings (strict sum over samples per hour)."""
    return units.monthly_energy(_readings(spark, folder))


SUM_STRICT_SQL = f"WITH {UNIT_ENERGY_CTE} SELECT * FROM unit_technology"


def sum_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MWh per area and technology, strictly summed over production types."""
    return units.technology_energy(units.monthly_energy(_readings(spark, folder)))


RECODE_ENTSOE_SQL = (
    f"SELECT production_type, {RECODE_TYPE_CASE} AS technology, count(*) AS rows FROM unit_generation "
    "GROUP BY production_type"
)


def recode_entsoe(spark: SparkSession, folder: str) -> DataFrame:
    """Each production type with its technology and number of readings."""
    return units.recode_entsoe(_readings(spark, folder))


ENTSOE_ROLLING_SQL = (
    f"WITH {AREA_UNIT_ENERGY_CTE} "
    "SELECT month, technology, series_type, value FROM area_rolling"
)


def entsoe_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing annual TWh per technology for the default area, from per-unit readings."""
    return units.entsoe_rolling(_readings(spark, folder))


TRACKER_PER_AREA_SQL = f"WITH {UNIT_ENERGY_CTE} SELECT * FROM area_rolling"


def tracker_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing annual TWh per area and technology, for every area at once."""
    return units.rolling_by_area(_readings(spark, folder))


PERIOD_ROW_COUNTS_SQL = (
    "SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, count(*) AS rows "
    "FROM unit_generation GROUP BY ALL"
)


def period_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored readings per calendar month."""
    return units.period_row_counts(_readings(spark, folder))


READING_COVERAGE_SQL = """WITH agg AS (
  SELECT unit_code, CAST(date_trunc('month', date_time) AS DATE) AS month, count(*) AS rows,
    count(DISTINCT date_time) AS intervals, min(resolution_code) AS lo, max(resolution_code) AS hi,
    count(*) FILTER (WHERE actual_generation_output IS NULL) AS null_outputs
  FROM unit_generation GROUP BY ALL
)
SELECT unit_code, month, rows, intervals,
  CAST(day(last_day(month)) * CASE WHEN lo = 'PT15M' AND hi = 'PT15M' THEN 96 WHEN lo = 'PT60M' AND hi = 'PT60M' THEN 24 END
    AS BIGINT) AS expected, null_outputs,
  intervals / (day(last_day(month)) * CASE WHEN lo = 'PT15M' AND hi = 'PT15M' THEN 96 WHEN lo = 'PT60M' AND hi = 'PT60M'
    THEN 24 END) AS share
FROM agg"""


def reading_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit and month: readings, distinct intervals, intervals expected and their share."""
    return units.reading_coverage(_readings(spark, folder))


def approx_output_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of unit output per area and production type."""
    return units.approx_output_quantiles(_readings(spark, folder))


def approx_distinct_units(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct reporting units per area and month."""
    return units.approx_distinct_units(_readings(spark, folder))


EXPECTED_MONTHS_SQL = """SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month, make_date(CAST(y AS INT), CAST(m AS INT), 1) AS month_start,
  printf('%04d_%02d', y, m) || '_ActualGenerationOutputPerGenerationUnit_16.1.A.csv' AS file_name,
  EXISTS (SELECT 1 FROM unit_generation u
          WHERE u.source_file = printf('%04d_%02d', y, m) || '_ActualGenerationOutputPerGenerationUnit_16.1.A.csv') AS landed
FROM range(2019, 2023) a(y) CROSS JOIN range(1, 13) b(m)"""


def expected_months(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly reading files expected for the years and months covered, and whether each landed."""
    return units.expected_unit_files(_readings(spark, folder), (2019, 2022), (1, 12))


RESTATEMENT_UPSERT_SQL = """SELECT unit_code, date_time, area_name, production_type, actual_generation_output, update_time
FROM unit_generation
QUALIFY row_number() OVER (PARTITION BY unit_code, date_time
  ORDER BY update_time DESC, actual_generation_output DESC NULLS LAST, area_name DESC, production_type DESC) = 1"""


def restatement_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The readings merged into the current table keyed by unit and interval, later publications winning."""
    return incremental.merge_readings(spark, _readings(spark, folder), work_folder(spark, "current"))


# Sources together -----------------------------------------------------------

BLENDED_TRACKER_SQL = f"""WITH {ECONTROL_MONTHLY_CTE + "," + LONG_FUELS_CTE + LATEST_FILE_CTE + TARGET_CTE.format(keys="file_name", monthly="file_monthly", scale="/ 1000000.0")},
zone_monthly AS (SELECT * FROM apg_monthly WHERE zone = 'AT'),
z_series AS (SELECT DISTINCT zone FROM zone_monthly),
z_baseline AS (
  SELECT technology, coalesce(sum(value), 0) AS baseline FROM zone_monthly
  WHERE month >= DATE '2020-01-01' AND month < DATE '2021-01-01' GROUP BY technology
),
z_target AS (
  SELECT span.month, t.technology, 'Ziel' AS series_type, b.baseline + t.increment_twh * span.i / 131.0 AS value
  FROM z_series CROSS JOIN technology_targets t LEFT JOIN z_baseline b ON b.technology = t.technology CROSS JOIN span
),
z_actual AS (
  SELECT month, technology, 'Realisiert' AS series_type,
    CASE WHEN count(value) OVER w = 12 THEN sum(value) OVER w END AS value
  FROM zone_monthly WINDOW w AS (PARTITION BY technology ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT month, technology, series_type, value, 'econtrol' AS source
FROM (SELECT * FROM target_rows UNION ALL SELECT * FROM actual_rows) WHERE technology IN ('Biomasse', 'Wasserkraft', 'Wind')
UNION ALL
SELECT month, technology, series_type, value, 'APG' FROM (SELECT * FROM z_target UNION ALL SELECT * FROM z_actual)
WHERE technology = 'PV'"""


def blended_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship tracker: PV from the grid feeds, the other technologies from the statistics file, tagged by source.
    """
    return trackers.blended_tracker(_lines(spark, folder), _responses(spark, folder), _targets(spark, folder))


BLEND_SOURCES_SQL = f"""WITH {ECONTROL_MONTHLY_CTE + "," + LONG_FUELS_CTE + LATEST_FILE_CTE}
SELECT month, technology, value / 1000000.0 AS value, 'econtrol' AS source FROM file_monthly
WHERE technology IN ('Biomasse', 'Wasserkraft', 'Wind')
UNION ALL SELECT month, technology, value, 'APG' FROM apg_monthly WHERE zone = 'AT' AND technology = 'PV'"""


def blend_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly TWh actuals with one source per technology, as the flagship takes them."""
    return trackers.blend_sources(_lines(spark, folder), _responses(spark, folder))


SOURCE_COMPARISON_SQL = f"""WITH {FILE_TARGET_CTE}, {AREA_UNIT_ENERGY_CTE}
SELECT month, technology, series_type, value FROM target_rows
UNION ALL SELECT month, technology, series_type, value FROM actual_rows
UNION ALL SELECT month, technology, series_type, value FROM area_rolling"""


def source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Target, statistics actuals and per-unit actuals of the default area as three labelled series."""
    return trackers.source_comparison(_lines(spark, folder), _targets(spark, folder), _readings(spark, folder))


UNION_SERIES_SQL = f"""WITH {ECONTROL_MONTHLY_CTE}, {UNIT_ENERGY_CTE}
SELECT 'econtrol' AS source, file_name AS series, month, technology, value FROM econtrol_monthly
UNION ALL SELECT 'entso-e', area_name, month, technology, energy_mwh FROM unit_technology
WHERE technology IN ('Biomasse', 'Wasserkraft', 'PV', 'Wind')"""


def union_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MWh series of the statistics files and of the per-unit readings, labelled by source."""
    return trackers.union_series(_lines(spark, folder), _readings(spark, folder))


GAP_TO_TARGET_SQL = (
    "WITH blended AS (" + BLENDED_TRACKER_SQL + """)
SELECT month, technology, source, max(value) FILTER (WHERE series_type = 'Ziel') AS target_twh,
  max(value) FILTER (WHERE series_type = 'Realisiert') AS actual_twh,
  max(value) FILTER (WHERE series_type = 'Ziel') - max(value) FILTER (WHERE series_type = 'Realisiert') AS gap_twh,
  CASE WHEN max(value) FILTER (WHERE series_type = 'Ziel') > 0
       THEN max(value) FILTER (WHERE series_type = 'Realisiert') / max(value) FILTER (WHERE series_type = 'Ziel') END AS share
FROM blended GROUP BY month, technology, source
HAVING count(*) FILTER (WHERE series_type = 'Ziel') > 0 AND count(*) FILTER (WHERE series_type = 'Realisiert') > 0"""
)


def gap_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Target against trailing actuals per month and technology of the flagship tracker."""
    return trackers.gap_to_target(blended_tracker(spark, folder))


TRACKER_STATUS_SQL = (
    "WITH gaps AS (" + GAP_TO_TARGET_SQL + """)
SELECT technology, source, max(month) AS as_of, arg_max(actual_twh, month) AS actual_twh,
  arg_max(target_twh, month) AS target_twh, arg_max(gap_twh, month) AS gap_twh, arg_max(share, month) AS share
FROM gaps WHERE actual_twh IS NOT NULL GROUP BY technology, source"""
)


def tracker_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per technology of the flagship tracker: the month its data reaches, the trailing actuals, the target, the gap
    and the share reached.
    """
    return trackers.tracker_status(gap_to_target(spark, folder))


UNIT_CAPACITY_FACTOR_SQL = """WITH current AS (
  SELECT * FROM unit_generation
  QUALIFY row_number() OVER (PARTITION BY unit_code, date_time
    ORDER BY update_time DESC, actual_generation_output DESC NULLS LAST, area_name DESC, production_type DESC,
      resolution_code DESC, installed_gen_capacity DESC NULLS LAST) = 1
),
agg AS (
  SELECT unit_code, CAST(date_trunc('month', date_time) AS DATE) AS month,
    sum(actual_generation_output * CASE resolution_code WHEN 'PT15M' THEN 0.25 WHEN 'PT60M' THEN 1.0 END) AS energy_mwh,
    max(installed_gen_capacity) AS capacity_mw
  FROM current GROUP BY ALL
)
SELECT unit_code, month, energy_mwh, capacity_mw, CAST(day(last_day(month)) * 24 AS DOUBLE) AS hours,
  CASE WHEN capacity_mw > 0 THEN energy_mwh / (capacity_mw * day(last_day(month)) * 24) END AS capacity_factor
FROM agg"""


def unit_capacity_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy per unit against installed capacity times the hours of the month."""
    return units.unit_capacity_factor(_readings(spark, folder))


TAG_SERIES_SQL = f"""WITH {ECONTROL_MONTHLY_CTE}, {LONG_FUELS_CTE}
SELECT file_name AS series, month, technology, value / 1000000.0 AS value, 'Realisiert' AS series_type, 'econtrol' AS source
FROM econtrol_monthly
UNION ALL SELECT zone, month, technology, value, 'Realisiert', 'APG' FROM apg_monthly"""


def tag_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly TWh actuals of both sources labelled with series type and source."""
    return trackers.tag_series(_lines(spark, folder), _responses(spark, folder))


REFETCH_PLAN_SQL = (
    CLASSIFIED_WITH + """,
landed AS (SELECT zone, feed, day, bool_or(reason IS NULL) AS good FROM classified GROUP BY ALL),
calendar AS (
  SELECT zone, feed, CAST(d AS DATE) AS day FROM (SELECT DISTINCT zone FROM grid_responses)
  CROSS JOIN (VALUES ('realized'), ('forecast')) f(feed)
  CROSS JOIN generate_series(DATE '2019-01-01', DATE '2022-02-01', INTERVAL 1 DAY) s(d)
),
open_days AS (
  SELECT c.*, l.good IS NULL AS missing, day - CAST(row_number() OVER (PARTITION BY zone, feed ORDER BY day) AS INT) AS run
  FROM calendar c LEFT JOIN landed l USING (zone, feed, day) WHERE l.good IS NOT TRUE
)
SELECT zone, feed, min(day) AS first_day, max(day) AS last_day, count(*) FILTER (WHERE missing) AS missing_days,
  count(*) FILTER (WHERE NOT missing) AS bad_days FROM open_days GROUP BY zone, feed, run"""
)


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The day ranges to request again per zone and feed, because nothing usable has landed for them."""
    return grid.refetch_plan(_responses(spark, folder), *ALL_DAYS)


BLENDED_TRACKER_PER_ZONE_SQL = f"""WITH by_region AS ({REGION_TRACKERS_SQL}), by_zone AS ({APG_TRACKER_SQL})
SELECT z.zone, z.region, t.month, t.technology, t.series_type, t.value, 'econtrol' AS source
FROM control_zones z JOIN by_region t ON t.region = z.region WHERE t.technology IN ('Biomasse', 'Wasserkraft', 'Wind')
UNION ALL
SELECT z.zone, z.region, t.month, t.technology, t.series_type, t.value, 'APG'
FROM control_zones z JOIN by_zone t ON t.zone = z.zone WHERE t.technology = 'PV'"""


def blended_tracker_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship tracker for every control zone at once, each with its region's latest statistics release."""
    return trackers.blended_tracker_per_zone(
        read_table(spark, folder, "control_zones"), _lines(spark, folder), _responses(spark, folder), _targets(spark, folder)
    )


TARGET_OUTLOOK_SQL = f"""WITH tracker AS ({BLENDED_TRACKER_PER_ZONE_SQL}),
points AS (
  SELECT *, CASE WHEN series_type = 'Realisiert' THEN value END AS y,
    (year(month) - 2020) * 12 + month(month) - 1 AS x FROM tracker
),
fitted AS (
  SELECT zone, technology, count(y) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS start,
    max(value) FILTER (WHERE series_type = 'Ziel' AND month = DATE '2030-12-01') AS target_twh
  FROM points GROUP BY zone, technology
)
SELECT zone, technology, points, CASE WHEN points > 1 THEN slope * 12 END AS trend_twh_per_year,
  CASE WHEN points > 1 THEN start + slope * 131 END AS projected_twh, target_twh,
  CASE WHEN points > 1 THEN target_twh - (start + slope * 131) END AS shortfall_twh FROM fitted"""


def target_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Where each zone's technologies will stand in the target month if their trend goes on, against the target."""
    return trackers.target_outlook(blended_tracker_per_zone(spark, folder))


RECONCILE_SOURCES_SQL = f"""WITH {ECONTROL_MONTHLY_CTE}, {LONG_FUELS_CTE}, {UNIT_ENERGY_CTE},
releases AS (
  SELECT DISTINCT file_name, regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{{6}})\\.csv$', 1) AS region,
    regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{{6}})\\.csv$', 2) AS release FROM statistics_lines
),
latest AS (SELECT region, arg_max(file_name, release) AS file_name FROM releases WHERE region <> '' GROUP BY region),
g AS (SELECT z.zone, m.month, m.technology, m.value AS grid_twh FROM control_zones z JOIN apg_monthly m ON m.zone = z.zone),
s AS (SELECT z.zone, m.month, m.technology, m.value / 1000000.0 AS statistics_twh
      FROM control_zones z JOIN latest l ON l.region = z.region JOIN econtrol_monthly m ON m.file_name = l.file_name),
u AS (SELECT z.zone, m.month, m.technology, m.energy_mwh / 1000000.0 AS readings_twh
      FROM control_zones z JOIN unit_technology m ON m.area_name = z.area_name
      WHERE m.technology IN ('Biomasse', 'Wasserkraft', 'PV', 'Wind'))
SELECT zone, month, technology, grid_twh, statistics_twh, readings_twh,
  CASE WHEN statistics_twh <> 0 THEN (grid_twh - statistics_twh) / statistics_twh END AS grid_deviation,
  CASE WHEN statistics_twh <> 0 THEN (readings_twh - statistics_twh) / statistics_twh END AS readings_deviation
FROM g FULL JOIN s USING (zone, month, technology) FULL JOIN u USING (zone, month, technology)"""


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly generation of each control zone from all three sources side by side, to judge which to trust."""
    return trackers.reconcile_sources(
        read_table(spark, folder, "control_zones"), _lines(spark, folder), _responses(spark, folder), _readings(spark, folder)
    )


# Stateful jobs --------------------------------------------------------------

RENEWABLE_SHARE_SQL = f"""WITH {WIDE_ROWS_CTE}, latest AS ({LATEST_RESPONSE_PER_DAY_SQL}),
timed AS (SELECT * FROM wide_rows WHERE datetime IS NOT NULL AND response_id IN (SELECT response_id FROM latest)),
parts AS (
  SELECT zone, datetime, feed, unnest(CASE feed WHEN 'forecast' THEN [pv]
    ELSE [wind, biomasse, geothermie, pumpspeicher, laufwasserkraft, speicher, sonstige_erneuerbare, muell, andere] END) AS renewable, NULL AS fossil FROM timed
  UNION ALL SELECT zone, datetime, feed, NULL, unnest([gas, kohle, oel]) FROM timed WHERE feed = 'realized'
),
hourly AS (
  SELECT zone, datetime, coalesce(sum(renewable), 0) AS r, coalesce(sum(fossil), 0) AS f FROM parts GROUP BY ALL HAVING count(DISTINCT feed) = 2
)
SELECT zone, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS hours, sum(r) AS renewable_mwh, sum(f) AS fossil_mwh,
  CASE WHEN sum(r) + sum(f) <> 0 THEN sum(r) / (sum(r) + sum(f)) END AS share, min(CASE WHEN r + f <> 0 THEN r / (r + f) END) AS lowest_share
FROM hourly GROUP BY zone, date_trunc('month', datetime)"""


def renewable_share(spark: SparkSession, folder: str) -> DataFrame:
    """The renewable share of each zone's generation, per month and in its worst hour."""
    return grid.renewable_share(_responses(spark, folder))


ENERGY_AS_PUBLISHED_SQL = """WITH cutoffs AS (SELECT CAST(i AS INT) AS months_waited FROM range(0, 13) r(i)),
priced AS (
  SELECT *, CAST(date_trunc('month', date_time) AS DATE) AS month,
    actual_generation_output * CASE resolution_code WHEN 'PT15M' THEN 0.25 WHEN 'PT60M' THEN 1 END AS energy FROM unit_generation
),
known AS (
  SELECT * FROM priced, cutoffs WHERE update_time < month + to_months(months_waited + 1)
  QUALIFY row_number() OVER (PARTITION BY unit_code, date_time, months_waited ORDER BY update_time DESC, actual_generation_output DESC NULLS LAST,
    area_name, production_type, resolution_code) = 1
),
final AS (
  SELECT area_name, production_type, month, sum(energy) AS final_mwh FROM (
    FROM priced QUALIFY row_number() OVER (PARTITION BY unit_code, date_time ORDER BY update_time DESC, actual_generation_output DESC NULLS LAST,
      area_name, production_type, resolution_code) = 1
  ) GROUP BY ALL
)
SELECT g.*, c.months_waited, count(k.unit_code) AS readings, coalesce(sum(k.energy), 0) AS energy_mwh, coalesce(any_value(f.final_mwh), 0) AS final_mwh,
  CASE WHEN any_value(f.final_mwh) <> 0 THEN coalesce(sum(k.energy), 0) / any_value(f.final_mwh) END AS share
FROM (SELECT DISTINCT area_name, production_type, month FROM priced) g CROSS JOIN cutoffs c
LEFT JOIN known k USING (area_name, production_type, month, months_waited) LEFT JOIN final f USING (area_name, production_type, month)
GROUP BY ALL"""


def energy_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's energy settled over the year after it, as readings were published and restated."""
    return units.energy_as_published(_readings(spark, folder))


CAPACITY_EXPANSION_SQL = f"""WITH span AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(date_time)), date_trunc('month', max(date_time)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM unit_generation
),
held AS (
  SELECT s.month, u.unit_code, u.area_name, {RECODE_TYPE_CASE} AS technology, installed_gen_capacity AS capacity,
    s.month = min(s.month) OVER (PARTITION BY unit_code) AS new
  FROM span s JOIN unit_generation u ON u.date_time < s.month + INTERVAL 1 MONTH AND u.installed_gen_capacity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit_code, s.month ORDER BY date_time DESC, update_time DESC, capacity DESC, area_name, production_type) = 1
),
tracked AS (FROM held WHERE technology IN ('Biomasse', 'Wasserkraft', 'PV', 'Wind')),
series AS (SELECT area_name, technology, min(month) AS first FROM tracked GROUP BY ALL)
SELECT s.area_name, s.technology, span.month, count(t.unit_code) AS units, coalesce(sum(t.capacity), 0) AS capacity_mw,
  count(*) FILTER (WHERE t.new) AS new_units, coalesce(sum(t.capacity) FILTER (WHERE t.new), 0) AS new_mw
FROM series s JOIN span ON span.month >= s.first LEFT JOIN tracked t ON t.area_name = s.area_name AND t.technology = s.technology AND t.month = span.month
GROUP BY ALL"""


def capacity_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """How installed renewable capacity grows per area and technology."""
    return units.capacity_expansion(_readings(spark, folder))


NOWCAST_TRACKER_SQL = f"""WITH tracker AS ({BLENDED_TRACKER_PER_ZONE_SQL}), reconciled AS ({RECONCILE_SOURCES_SQL}),
coverage AS ({RESPONSE_HOUR_COVERAGE_SQL}), monthly AS ({APG_MONTHLY_SQL}),
present AS (
  SELECT zone, month, technology FROM tracker WHERE series_type = 'Realisiert'
  UNION SELECT z.zone, m.month, m.technology FROM control_zones z JOIN monthly m USING (zone)
),
both_sources AS (
  SELECT p.*, r.statistics_twh AS s, m.value * c.expected_hours / c.value_rows AS g
  FROM present p LEFT JOIN reconciled r USING (zone, month, technology) LEFT JOIN monthly m USING (zone, month, technology)
  LEFT JOIN coverage c ON c.zone = p.zone AND c.month = p.month AND c.feed = 'realized'
  WHERE p.technology IN ('Biomasse', 'Wasserkraft', 'Wind')
),
filled AS (
  SELECT *, coalesce(s, g * sum(s) FILTER (WHERE g IS NOT NULL) OVER series / nullif(sum(g) FILTER (WHERE s IS NOT NULL) OVER series, 0)) AS twh
  FROM both_sources WINDOW series AS (PARTITION BY zone, technology)
)
SELECT f.zone, f.month, f.technology, f.twh, f.s IS NULL AS estimated, CASE WHEN count(f.twh) OVER w = 12 THEN sum(f.twh) OVER w END AS trailing_twh,
  t.value AS target_twh
FROM filled f LEFT JOIN tracker t ON t.zone = f.zone AND t.month = f.month AND t.technology = f.technology AND t.series_type = 'Ziel'
WINDOW w AS (PARTITION BY f.zone, f.technology ORDER BY f.month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""


def nowcast_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Where each zone stands against its target today, with late statistics estimated from the grid feed."""
    return trackers.nowcast_tracker(
        read_table(spark, folder, "control_zones"), _lines(spark, folder), _responses(spark, folder), _targets(spark, folder)
    )


WRITE_PARTITIONED_CACHE_SQL = (
    f"WITH {WIDE_ROWS_CTE} SELECT response_id, row_no, zone, datetime, {REALIZED_FUEL_LIST} FROM wide_rows "
    "WHERE feed = 'realized' AND year(day) = 2020"
)


def write_partitioned_cache(spark: SparkSession, folder: str) -> DataFrame:
    """One feed-year partition of the hourly cache, written (replacing only that partition) and read back."""
    cache = work_folder(spark, "cache")
    return incremental.write_partitioned_cache(spark, _responses(spark, folder), cache, config.REALIZED, 2020)


BACKFILL_CACHE_SQL = CACHED_ROWS_TEMPLATE.replace("{lo}", "2019-01-01").replace("{hi}", "2021-12-31")


def backfill_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The realized cache filled for every year not stored yet, then compacted; safe to rerun."""
    base = work_folder(spark, "backfill")
    return incremental.backfill_cache(
        spark, _responses(spark, folder), f"{base}/cache", f"{base}/compacted", config.REALIZED, HISTORY_YEARS
    )


REFRESH_MONTHLY_SQL = POWER_TO_ENERGY_SQL


def refresh_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly energy snapshot with only its missing months aggregated and appended."""
    return incremental.refresh_monthly(spark, _readings(spark, folder), work_folder(spark, "snapshot"))


DAILY_TRACKER_RUN_SQL = BLENDED_TRACKER_SQL


def daily_tracker_run(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run: fill both feed caches, add the fresh days, store the flagship tracker."""
    return incremental.daily_tracker_run(
        spark, _responses(spark, folder), _lines(spark, folder), _targets(spark, folder), work_folder(spark, "daily"),
        HISTORY_YEARS, FRESH_START, FRESH_END,
    )


STREAM_UNIT_ENERGY_SQL = POWER_TO_ENERGY_SQL


def stream_unit_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy per area and production type kept up to date by a stream over the readings."""
    schema = _readings(spark, folder).schema
    return streaming.stream_unit_energy(
        spark, f"{folder.rstrip('/')}/unit_generation.parquet", schema, work_folder(spark, "stream-energy")
    )


STREAM_AREA_TRACKER_SQL = TRACKER_PER_AREA_SQL


def stream_area_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing annual TWh per area and technology kept up to date by a stream over the readings."""
    schema = _readings(spark, folder).schema
    return streaming.stream_area_tracker(
        spark, f"{folder.rstrip('/')}/unit_generation.parquet", schema, work_folder(spark, "stream-tracker")
    )


STREAM_RESPONSE_INGEST_SQL = UNION_RAGGED_SQL


def stream_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The stacked hourly table filled by a stream over the landed responses, bad ones set apart."""
    schema = _responses(spark, folder).schema
    return streaming.stream_response_ingest(
        spark, f"{folder.rstrip('/')}/grid_responses.parquet", schema, work_folder(spark, "stream-ingest")
    )
