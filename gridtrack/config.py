"""Names, labels and defaults shared by every job.

Values that must read exactly as the data spells them (fuel names, labels,
file-name patterns) are kept here together, in natural order.
"""

from __future__ import annotations

import datetime as _dt

# Tracked technologies, in the order used for display and tie-breaking.
TECHNOLOGIES = ("Biomasse", "Wasserkraft", "PV", "Wind")

# Series labels: target path, actuals, and actuals from the per-unit readings.
TARGET_LABEL = "Ziel"
ACTUAL_LABEL = "Realisiert"
UNIT_ACTUAL_LABEL = "Realisiert entso-e"

# Source labels used when several sources are stacked or blended.
STATISTICS_SOURCE = "econtrol"
GRID_SOURCE = "APG"
UNIT_SOURCE = "entso-e"


# Target path: baseline year and first and last month of the straight line.
BASELINE_YEAR = 2020
TARGET_START = _dt.date(2020, 1, 1)
TARGET_END = _dt.date(2030, 12, 1)

# Trailing window length in rows (months) and longest gap interpolation fills.
TRAILING_ROWS = 12
MAX_GAP = 132

# Energy is carried in MWh and reported in TWh.
MWH_PER_TWH = 1_000_000.0

# Grid feeds and the fuel names of their value vectors, in vector order.
REALIZED = "realized"
FORECAST = "forecast"
FEEDS = (REALIZED, FORECAST)
REALIZED_FUELS = (
    "Wind", "PV", "Biomasse", "Gas", "Kohle", "Oel", "Geothermie", "Pumpspeicher",
    "Laufwasserkraft", "Speicher", "Sonstige Erneuerbare", "Muell", "Andere",
)
FORECAST_FUELS = ("Gesamt", "Wind", "PV")


def fuel_column(fuel: str) -> str:
    """Column name of a fuel in the wide hourly tables: lower case, spaces to '_'."""
    return fuel.lower().replace(" ", "_")


REALIZED_COLUMNS = tuple(fuel_column(f) for f in REALIZED_FUELS)
FORECAST_COLUMNS = tuple(fuel_column(f) for f in FORECAST_FUELS)
# Union of both feeds' columns: the forecast total first, then the realized fuels.
ALL_FUEL_COLUMNS = ("gesamt",) + REALIZED_COLUMNS

# Grid fuels folded into tracked technologies; other fuels keep their name.
GRID_HYDRO_FUELS = ("Laufwasserkraft", "Speicher", "Pumpspeicher")
GRID_BIOMASS_FUELS = ("Sonstige Erneuerbare", "Muell", "Andere")
GRID_FOSSIL_FUELS = ("Gas", "Kohle", "Oel")
# Which feed each tracked technology is taken from (PV from the forecast,
# because the forecast includes self-consumption).
GRID_FEED_BY_TECHNOLOGY = (("Biomasse", REALIZED), ("Wasserkraft", REALIZED), ("Wind", REALIZED), ("PV", FORECAST))

# Statistics files: the cell holding the month and the used value columns.
STATISTICS_MONTH_COLUMN = "Gliederung1Gliederung2"
STATISTICS_VALUE_COLUMNS = ("Hydr_", "KalBioFe", "KalBioG", "WindWind", "PV_")
# The technology each used column adds to (the ``Kal`` prefix is biomass).
STATISTICS_TECHNOLOGY_COLUMNS = (
    ("Biomasse", ("KalBioFe", "KalBioG")), ("Wasserkraft", ("Hydr_",)), ("PV", ("PV_",)), ("Wind", ("WindWind",)),
)
# The first cell of a statistics file's first header line, where that line
# usually stands, and how far below it the data starts.
STATISTICS_HEADER_CELL = "Gliederung1"
STATISTICS_HEADER_LINE = 5
STATISTICS_DATA_OFFSET = 9

# Per-unit readings: area the single-area trackers read and samples per hour.
DEFAULT_AREA = "AT CTY"
SAMPLES_PER_HOUR = 4
UNIT_FILE_SUFFIX = "_ActualGenerationOutputPerGenerationUnit_16.1.A.csv"

# Blended tracker: which source each technology comes from.
BLEND_SOURCE_BY_TECHNOLOGY = (
    ("Biomasse", STATISTICS_SOURCE), ("Wasserkraft", STATISTICS_SOURCE),
    ("Wind", STATISTICS_SOURCE), ("PV", GRID_SOURCE),
)
DEFAULT_ZONE = "AT"
DEFAULT_REGION = "r00000"

# Request window of a daily grid response: whole day, hourly values.
WINDOW_FROM_SUFFIX = "T000000"
WINDOW_TO_SUFFIX = "T230000"
