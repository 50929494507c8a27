"""Per-unit generation readings, landed from monthly per-unit files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unit_readings(readings: DataFrame) -> DataFrame:
    """The columns the trackers use, by name: ``source_file, date_time, area_name,
    production_type, actual_generation_output``. Every row is kept, repeats too."""
    return readings.select("source_file", "date_time", "area_name", "production_type", "actual_generation_output")
