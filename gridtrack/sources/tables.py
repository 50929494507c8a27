"""Loading the landed tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("unit_generation", "grid_responses", "statistics_lines", "technology_targets", "control_zones")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet carries the schema; its zone-less timestamps read as TIMESTAMP_NTZ,
    so nothing depends on the session time zone.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
