"""Common table expressions shared by the reference SQL of the jobs (DuckDB dialect).

Each job's SQL is a constant beside the job in :mod:`gridtrack.catalog`; it is
written independently of the Spark code (long-form unpivots, plain joins,
window functions) and the tests run both and compare rows. The pieces here are
the long form of the statistics files (``STATISTICS_CELLS_CTE``), monthly
statistics energy (``ECONTROL_MONTHLY_CTE``), one row per JSON value row
(``VALUE_ROWS_CTE``), stacked hourly rows of both feeds (``WIDE_ROWS_CTE``),
long fuels and their rollups (``LONG_FUELS_CTE``) and per-unit monthly energy
(``UNIT_ENERGY_CTE``), plus the target path built on any of them.
"""

from __future__ import annotations

# White-space trim, first-comma-to-dot number and year-month-day date rules.
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_NUMBER_RE = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_sql(x: str) -> str:
    s = f"regexp_replace({_TRIM.format(x=x)}, ',', '.')"
    return f"(CASE WHEN regexp_matches({s}, '{_NUMBER_RE}') THEN TRY_CAST({s} AS DOUBLE) END)"


def date_sql(x: str) -> str:
    s = _TRIM.format(x=x)
    pats = [
        "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$",
        "^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$",
        "^([0-9]{4})\\.([0-9]{1,2})\\.([0-9]{1,2})$",
        "^([0-9]{4})([0-9]{2})([0-9]{2})$",
    ]

    def part(i: int) -> str:
        return "coalesce(" + ", ".join(f"NULLIF(regexp_extract({s}, '{p}', {i}), '')" for p in pats) + ")"

    return (
        f"TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST({part(1)} AS INT), TRY_CAST({part(2)} AS INT), "
        f"TRY_CAST({part(3)} AS INT)) AS DATE)"
    )


def _day_time(df: str, tf: str) -> str:
    d = "^([0-9]{1,2})\\.([0-9]{1,2})\\.([0-9]{4})$"
    t = "^([0-9]{1,2}):([0-9]{2})$"
    h = f"TRY_CAST(NULLIF(regexp_extract({tf}, '{t}', 1), '') AS INT)"
    mi = f"TRY_CAST(NULLIF(regexp_extract({tf}, '{t}', 2), '') AS INT)"
    parts = [f"TRY_CAST(NULLIF(regexp_extract({df}, '{d}', {i}), '') AS INT)" for i in (3, 2, 1)]
    return (
        f"(CASE WHEN {h} <= 23 AND {mi} <= 59 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', "
        f"{parts[0]}, {parts[1]}, {parts[2]}, {h}, {mi}) AS TIMESTAMP) END)"
    )


_CELLS = f"list_transform(string_split(line, ';'), lambda c: {_TRIM.format(x='c')})"

STATISTICS_CELLS_CTE = f"""
split_lines AS (SELECT file_name, line_no, line, {_CELLS} AS cells FROM statistics_lines),
header_starts AS (
  SELECT file_name, min(line_no) AS header_line FROM split_lines WHERE cells[1] = 'Gliederung1' GROUP BY file_name
),
header_lines AS (
  SELECT s.file_name, coalesce(a.cells, []) AS a, coalesce(b.cells, []) AS b FROM header_starts s
  LEFT JOIN split_lines a ON a.file_name = s.file_name AND a.line_no = s.header_line
  LEFT JOIN split_lines b ON b.file_name = s.file_name AND b.line_no = s.header_line + 1
),
header_positions AS (
  SELECT file_name, a, b, unnest(range(1, greatest(len(a), len(b)) + 1)) AS pos FROM header_lines
),
header AS (
  SELECT file_name, pos, coalesce(a[pos], '') || coalesce(b[pos], '') AS column_name FROM header_positions
  QUALIFY row_number() OVER (PARTITION BY file_name, coalesce(a[pos], '') || coalesce(b[pos], '') ORDER BY pos) = 1
),
data_lines AS (
  SELECT l.file_name, line_no, cells FROM split_lines l JOIN header_starts USING (file_name)
  WHERE line_no >= header_line + 9 AND {_TRIM.format(x='line')} <> ''
),
statistics_cells AS (
  SELECT d.file_name, CAST(d.line_no AS INT) AS line_no, h.column_name, d.cells[h.pos] AS cell
  FROM data_lines d JOIN header h USING (file_name)
)"""

ECONTROL_MONTHLY_CTE = STATISTICS_CELLS_CTE + f""",
statistics_wide AS (
  SELECT file_name, line_no,
    max(CASE WHEN column_name = 'Gliederung1Gliederung2' THEN cell END) AS month_cell,
    max(CASE WHEN column_name = 'Hydr_' THEN cell END) AS hydr,
    max(CASE WHEN column_name = 'KalBioFe' THEN cell END) AS biofe,
    max(CASE WHEN column_name = 'KalBioG' THEN cell END) AS biog,
    max(CASE WHEN column_name = 'PV_' THEN cell END) AS pv,
    max(CASE WHEN column_name = 'WindWind' THEN cell END) AS wind
  FROM statistics_cells GROUP BY file_name, line_no
),
statistics_parsed AS (
  SELECT file_name, line_no, {date_sql('month_cell')} AS month, {number_sql('hydr')} AS hydr, {number_sql('biofe')} AS biofe,
    {number_sql('biog')} AS biog, {number_sql('pv')} AS pv, {number_sql('wind')} AS wind
  FROM statistics_wide
),
statistics_long AS (
  SELECT file_name, month, 'Biomasse' AS technology, biofe + biog AS value FROM statistics_parsed WHERE month IS NOT NULL
  UNION ALL SELECT file_name, month, 'Wasserkraft', hydr FROM statistics_parsed WHERE month IS NOT NULL
  UNION ALL SELECT file_name, month, 'PV', pv FROM statistics_parsed WHERE month IS NOT NULL
  UNION ALL SELECT file_name, month, 'Wind', wind FROM statistics_parsed WHERE month IS NOT NULL
),
econtrol_monthly AS (
  SELECT file_name, month, technology, CASE WHEN count(value) = count(*) THEN sum(value) END AS value
  FROM statistics_long GROUP BY file_name, month, technology
)"""

TARGET_CTE = """,
series AS (SELECT DISTINCT {keys} FROM {monthly}),
baseline AS (
  SELECT {keys}, technology, coalesce(sum(value), 0) {scale} AS baseline
  FROM {monthly} WHERE month >= DATE '2020-01-01' AND month < DATE '2021-01-01' GROUP BY {keys}, technology
),
span AS (SELECT i, CAST(DATE '2020-01-01' + to_months(CAST(i AS INT)) AS DATE) AS month FROM range(0, 132) r(i)),
target_rows AS (
  SELECT s.{keys}, span.month, t.technology, 'Ziel' AS series_type,
    b.baseline + t.increment_twh * span.i / 131.0 AS value
  FROM series s CROSS JOIN technology_targets t
  LEFT JOIN baseline b ON b.{keys} = s.{keys} AND b.technology = t.technology
  CROSS JOIN span
),
actual_rows AS (
  SELECT {keys}, month, technology, 'Realisiert' AS series_type,
    CASE WHEN count(value) OVER w = 12 THEN sum(value) OVER w END {scale} AS value
  FROM {monthly}
  WINDOW w AS (PARTITION BY {keys}, technology ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)"""

LATEST_FILE_CTE = """,
region_files AS (
  SELECT DISTINCT file_name, regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{6})\\.csv$', 2) AS release
  FROM statistics_lines WHERE regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{6})\\.csv$', 1) = 'r00000'
),
latest_file AS (SELECT file_name FROM region_files ORDER BY release DESC LIMIT 1),
file_monthly AS (SELECT * FROM econtrol_monthly WHERE file_name IN (SELECT file_name FROM latest_file))"""

VALUE_ROWS_CTE = f"""
parsed_responses AS (
  SELECT response_id, zone, feed, day, json_extract(body, '$.ResponseData.ValueRows[*]') AS vrs
  FROM grid_responses WHERE body IS NOT NULL AND json_valid(body)
),
raw_rows AS (
  SELECT response_id, zone, feed, day, unnest(vrs) AS vr, unnest(generate_series(1, len(vrs))) AS row_no
  FROM parsed_responses
),
value_rows AS (
  SELECT response_id, CAST(row_no AS INT) AS row_no, zone, feed, day,
    json_extract_string(vr, '$.DF') AS df, json_extract_string(vr, '$.TF') AS tf,
    CAST(coalesce(len(json_extract(vr, '$.V[*]')), 0) AS INT) AS n_values,
    list_transform(coalesce(json_extract(vr, '$.V[*]'), []),
      lambda o: TRY_CAST(json_extract_string(o, '$."' || json_keys(o)[1] || '"') AS DOUBLE)) AS vals,
    {_day_time("json_extract_string(vr, '$.DF')", "json_extract_string(vr, '$.TF')")} AS datetime
  FROM raw_rows
)"""

_REALIZED = ["wind", "pv", "biomasse", "gas", "kohle", "oel", "geothermie", "pumpspeicher", "laufwasserkraft",
             "speicher", "sonstige_erneuerbare", "muell", "andere"]
_REALIZED_FUELS = ["Wind", "PV", "Biomasse", "Gas", "Kohle", "Oel", "Geothermie", "Pumpspeicher", "Laufwasserkraft",
                   "Speicher", "Sonstige Erneuerbare", "Muell", "Andere"]
_FORECAST = ["gesamt", "wind", "pv"]
_FORECAST_FUELS = ["Gesamt", "Wind", "PV"]
_ALL = ["gesamt"] + _REALIZED


def _wide_column(name: str) -> str:
    r = f"CASE WHEN feed = 'realized' THEN vals[{_REALIZED.index(name) + 1}] END" if name in _REALIZED else None
    f = f"CASE WHEN feed = 'forecast' THEN vals[{_FORECAST.index(name) + 1}] END" if name in _FORECAST else None
    if r and f:
        return f"coalesce({r}, {f}) AS {name}"
    return f"{r or f} AS {name}"


WIDE_ROWS_CTE = VALUE_ROWS_CTE + """,
wide_rows AS (
  SELECT response_id, row_no, zone, feed, day, datetime, """ + ", ".join(_wide_column(c) for c in _ALL) + """
  FROM value_rows
  WHERE (feed = 'realized' AND n_values = 13) OR (feed = 'forecast' AND n_values = 3)
)"""

_LONG = " UNION ALL ".join(
    [f"SELECT response_id, row_no, zone, feed, datetime, '{fu}' AS fuel, {c} AS value FROM wide_rows WHERE feed = 'realized'"
     for fu, c in zip(_REALIZED_FUELS, _REALIZED)]
    + [f"SELECT response_id, row_no, zone, feed, datetime, '{fu}' AS fuel, {c} AS value FROM wide_rows WHERE feed = 'forecast'"
       for fu, c in zip(_FORECAST_FUELS, _FORECAST)]
)
_RECODE = ("CASE WHEN fuel IN ('Laufwasserkraft', 'Speicher', 'Pumpspeicher') THEN 'Wasserkraft' "
           "WHEN fuel IN ('Sonstige Erneuerbare', 'Muell', 'Andere') THEN 'Biomasse' ELSE fuel END")

LONG_FUELS_CTE = WIDE_ROWS_CTE + f""",
long_fuels AS ({_LONG}),
long_technologies AS (SELECT *, {_RECODE} AS technology FROM long_fuels),
hourly_lenient AS (
  SELECT zone, feed, datetime, technology, coalesce(sum(value), 0) AS value
  FROM long_technologies GROUP BY zone, feed, datetime, technology
),
monthly_rollup AS (
  SELECT zone, feed, CAST(date_trunc('month', datetime) AS DATE) AS month, technology, sum(value) AS value
  FROM hourly_lenient WHERE datetime IS NOT NULL GROUP BY ALL
),
apg_monthly AS (
  SELECT zone, CAST(date_trunc('month', datetime) AS DATE) AS month, technology,
    CASE WHEN sum(value) <> 0 THEN sum(value) / 1000000.0 END AS value
  FROM long_technologies
  WHERE datetime IS NOT NULL AND ((feed = 'realized' AND technology IN ('Biomasse', 'Wasserkraft', 'Wind'))
    OR (feed = 'forecast' AND technology = 'PV'))
  GROUP BY ALL
)"""

RECODE_TYPE_CASE = ("CASE WHEN starts_with(production_type, 'Hydro') THEN 'Wasserkraft' WHEN production_type = 'Solar' THEN 'PV' "
                "WHEN production_type = 'Wind Onshore' THEN 'Wind' WHEN production_type = 'Biomass' THEN 'Biomasse' "
                "ELSE production_type END")

UNIT_ENERGY_CTE = f"""
unit_energy AS (
  SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, area_name, production_type,
    CASE WHEN count(actual_generation_output) = count(*) THEN sum(actual_generation_output) / 4.0 END AS energy_mwh
  FROM unit_generation GROUP BY ALL
),
unit_technology AS (
  SELECT month, area_name, {RECODE_TYPE_CASE} AS technology,
    CASE WHEN count(energy_mwh) = count(*) THEN sum(energy_mwh) END AS energy_mwh
  FROM unit_energy GROUP BY ALL
),
area_rolling AS (
  SELECT area_name, month, technology, 'Realisiert entso-e' AS series_type,
    CASE WHEN count(v) OVER w = 12 THEN sum(v) OVER w END AS value
  FROM (SELECT area_name, month, technology, energy_mwh / 1000000.0 AS v FROM unit_technology
        WHERE technology IN ('Biomasse', 'Wasserkraft', 'PV', 'Wind'))
  WINDOW w AS (PARTITION BY area_name, technology ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)"""

# The same, for the one area the single-area trackers read.
AREA_UNIT_ENERGY_CTE = UNIT_ENERGY_CTE.replace(
    "FROM unit_generation GROUP BY ALL", "FROM unit_generation WHERE area_name = 'AT CTY' GROUP BY ALL"
)

# Realized fuel columns of the wide hourly tables, in vector order.
REALIZED_FUEL_LIST = ", ".join(_REALIZED)

# Statistics energy with each file's baseline joined to the increments.
JOIN_TARGETS_WITH = f"""WITH {ECONTROL_MONTHLY_CTE},
baseline AS (
  SELECT file_name, technology, coalesce(sum(value), 0) / 1000000.0 AS baseline_twh
  FROM econtrol_monthly WHERE year(month) = 2020 GROUP BY ALL
),
grid AS (SELECT f.file_name, t.technology, t.increment_twh FROM (SELECT DISTINCT file_name FROM econtrol_monthly) f
         CROSS JOIN technology_targets t),
joined AS (
  SELECT coalesce(g.file_name, b.file_name) AS file_name, coalesce(g.technology, b.technology) AS technology,
    b.baseline_twh, g.increment_twh, b.baseline_twh + g.increment_twh AS target_twh
  FROM grid g FULL JOIN baseline b ON g.file_name = b.file_name AND g.technology = b.technology
)"""

# Target path and trailing actuals of every statistics file.
ECONTROL_TARGET_CTE = ECONTROL_MONTHLY_CTE + TARGET_CTE.format(keys="file_name", monthly="econtrol_monthly", scale="/ 1000000.0")
# Target path and trailing actuals of the latest release of the default region.
FILE_TARGET_CTE = (
    ECONTROL_MONTHLY_CTE + LATEST_FILE_CTE
    + TARGET_CTE.format(keys="file_name", monthly="file_monthly", scale="/ 1000000.0")
)

# Target path and trailing actuals of every grid zone.
APG_TARGET_CTE = LONG_FUELS_CTE + TARGET_CTE.format(keys="zone", monthly="apg_monthly", scale="")

# Each landed response with the first reason it cannot be used, if any.
CLASSIFIED_WITH = f"""WITH {VALUE_ROWS_CTE},
problems AS (
  SELECT response_id, bool_or(n_values <> CASE feed WHEN 'realized' THEN 13 WHEN 'forecast' THEN 3 ELSE -1 END) AS bad_length,
    bool_or(datetime IS NULL) AS bad_time, count(*) AS n
  FROM value_rows GROUP BY response_id
),
classified AS (
  SELECT g.response_id, g.zone, g.feed, g.day,
    CASE WHEN g.body IS NULL THEN 'null_body' WHEN NOT json_valid(g.body) THEN 'bad_json'
         WHEN p.n IS NULL THEN 'no_rows' WHEN p.bad_length THEN 'bad_length' WHEN p.bad_time THEN 'bad_time' END AS reason
  FROM grid_responses g LEFT JOIN problems p USING (response_id)
)"""

# Cached realized hourly rows for the days between {lo} and {hi}.
CACHED_ROWS_TEMPLATE = (
    f"WITH {WIDE_ROWS_CTE} SELECT response_id, row_no, zone, CAST(year(day) AS INT) AS year, datetime, {REALIZED_FUEL_LIST} "
    "FROM wide_rows WHERE feed = 'realized' AND day BETWEEN DATE '{lo}' AND DATE '{hi}'"
)

# Reading columns most per-unit jobs keep.
READING_COLUMNS = "date_time, area_name, unit_code, production_type, actual_generation_output, update_time"

# Monthly energy per area and production type from the rows that meet {where}, each reading counted once.
CURRENT_ENERGY_TEMPLATE = """SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, area_name, production_type, count(*) AS readings,
  count(*) - count(energy) AS missing, CASE WHEN count(energy) = count(*) THEN sum(energy) END AS energy_mwh, coalesce(sum(energy), 0) AS known_mwh
FROM (
  SELECT *, actual_generation_output * CASE resolution_code WHEN 'PT15M' THEN 0.25 WHEN 'PT60M' THEN 1 END AS energy FROM unit_generation WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY unit_code, date_time ORDER BY update_time DESC, actual_generation_output DESC NULLS LAST,
    area_name, production_type, resolution_code) = 1
) GROUP BY ALL"""
