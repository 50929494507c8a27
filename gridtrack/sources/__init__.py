"""Readers of the landed tables and of the stores the incremental jobs keep."""

from gridtrack.sources.tables import read_table, TABLES
from gridtrack.sources.statistics import (
    scan_statistics_cells, statistics_header, statistics_data_lines, statistics_columns, file_parts,
)
from gridtrack.sources.grid import (
    parse_responses, value_rows, wide_value_rows, hourly_rows, feed_columns,
)
from gridtrack.sources.units import unit_readings
from gridtrack.sources.files import load_reading_files, load_response_files, load_statistics_files

__all__ = [
    "read_table", "TABLES",
    "scan_statistics_cells", "statistics_header", "statistics_data_lines", "statistics_columns", "file_parts",
    "parse_responses", "value_rows", "wide_value_rows", "hourly_rows", "feed_columns",
    "unit_readings",
    "load_reading_files", "load_response_files", "load_statistics_files",
]
