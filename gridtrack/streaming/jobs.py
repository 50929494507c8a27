"""Streaming jobs over landed per-unit readings and grid responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtrack import config
from gridtrack.functions.periods import month_start, to_twh
from gridtrack.functions.recode import recode_production_type
from gridtrack.operators.timeseries import trailing_sum
from gridtrack.plans import grid
from gridtrack.plans.incremental import QUARANTINE_ON_INGEST
from gridtrack.sources import store
from gridtrack.sources.grid import parse_responses, value_rows_parsed, wide_value_rows


def _read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """Stream the Parquet files landing in folder ``source``; a table stored as one file works too."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder; a pattern that only matches it may also be a file.
    path = source.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    store.overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])


def _upsert_groups(updates: DataFrame, path: str, schema: str, keys: Sequence[str]) -> None:
    """Replace the stored rows of the groups in ``updates`` (running aggregates, newest wins).

    The table is partitioned by ``month``; a micro-batch adds new versions of
    the months it touches and no others, so the table keeps one current row per
    group however many batches have run. Replaying a batch gives the same rows.
    """
    spark = updates.sparkSession
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The months of one micro-batch: a short list bounded by the calendar.
        months = [r["month"] for r in updates.select("month").distinct().collect()]
        if not months:
            return
        stored = store.read_months(spark, path, schema, months)
        kept = stored.join(updates.select(*keys), list(keys), "left_anti")
        store.write_months(kept.unionByName(updates.select(*kept.columns)), path)
    finally:
        updates.unpersist()


_ENERGY_STATE = "month date, area_name string, production_type string, total double, known bigint, rows bigint"


def _energy(df: DataFrame) -> Column:
    """Strict monthly energy from running sums: NULL once any reading was NULL."""
    return F.when(F.col("known") == F.col("rows"), F.col("total") / F.lit(float(config.SAMPLES_PER_HOUR)))


def _energy_state(readings: DataFrame, kind: str) -> DataFrame:
    """Running sums per (month, area_name, ``kind``): total, known outputs and rows."""
    key = F.col("production_type") if kind == "production_type" else recode_production_type(F.col("production_type"))
    return readings.groupBy(
        month_start(F.col("date_time")).alias("month"), "area_name", key.alias(kind)
    ).agg(
        F.sum("actual_generation_output").alias("total"),
        F.count("actual_generation_output").alias("known"),
        F.count(F.lit(1)).alias("rows"),
    )


def stream_unit_energy(
    spark: SparkSession, source: str, schema: StructType, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Monthly energy per (month, area_name, production_type), kept up to date as readings land.

    The streaming aggregation has no watermark, so no late row is ever dropped;
    its state has one row per (month, area, production type). Updated groups
    are written per micro-batch; the result equals the batch aggregate over
    every reading that has landed.
    """
    groups = f"{root.rstrip('/')}/groups"
    keys = ("month", "area_name", "production_type")
    state = _energy_state(_read_stream(spark, source, schema, files_per_batch), "production_type")
    writer = state.writeStream.outputMode("update").foreachBatch(
        lambda df, _bid: _upsert_groups(df, groups, _ENERGY_STATE, keys)
    )
    _run(writer, f"{root.rstrip('/')}/_checkpoint")
    return read_unit_energy(spark, root)


def read_unit_energy(spark: SparkSession, root: str) -> DataFrame:
    """Current monthly energy kept by :func:`stream_unit_energy`."""
    groups = store.read_months(spark, f"{root.rstrip('/')}/groups", _ENERGY_STATE)
    return groups.select("month", "area_name", "production_type", _energy(groups).alias("energy_mwh"))


_TECH_STATE = "month date, area_name string, technology string, total double, known bigint, rows bigint"


def stream_area_tracker(
    spark: SparkSession, source: str, schema: StructType, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Trailing annual generation per area and technology, updated as readings land.

    State holds monthly sums per (month, area, technology). The trailing windows
    are computed from that small table when it is read, so a late row for an
    earlier month also updates the following months' trailing values.
    """
    groups = f"{root.rstrip('/')}/groups"
    keys = ("month", "area_name", "technology")
    state = _energy_state(_read_stream(spark, source, schema, files_per_batch), "technology")
    writer = state.writeStream.outputMode("update").foreachBatch(
        lambda df, _bid: _upsert_groups(df, groups, _TECH_STATE, keys)
    )
    _run(writer, f"{root.rstrip('/')}/_checkpoint")
    return read_area_tracker(spark, root)


def read_area_tracker(spark: SparkSession, root: str) -> DataFrame:
    """Current trailing annual generation kept by :func:`stream_area_tracker`."""
    state = store.read_months(spark, f"{root.rstrip('/')}/groups", _TECH_STATE)
    monthly = state.where(F.col("technology").isin(*config.TECHNOLOGIES)).select(
        "area_name", "month", "technology", to_twh(_energy(state)).alias("value")
    )
    rolled = trailing_sum(monthly, ["area_name", "technology"])
    return rolled.select("area_name", "month", "technology", F.lit(config.UNIT_ACTUAL_LABEL).alias("series_type"), "value")


def stream_response_ingest(
    spark: SparkSession, source: str, schema: StructType, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Flatten landed responses into the stacked hourly table as they arrive.

    Each micro-batch is classified once: usable value rows go to ``hourly``,
    responses with a null or invalid body or a vector of wrong length go to
    ``quarantine``. Both are written under the batch id, so every response
    lands exactly once even when a batch is replayed.
    """
    base = root.rstrip("/")
    hourly, quarantine = f"{base}/hourly", f"{base}/quarantine"

    def handle(df: DataFrame, batch_id: int) -> None:
        parsed = parse_responses(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = wide_value_rows(value_rows_parsed(parsed)).select(*grid.WIDE_COLUMNS)
            _write_batch(rows, hourly, batch_id)
            bad = grid.classify_parsed(parsed).where(F.col("reason").isin(*QUARANTINE_ON_INGEST))
            _write_batch(bad, quarantine, batch_id)
        finally:
            parsed.unpersist()

    _run(_read_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(handle), f"{base}/_checkpoint")
    return read_ingested(spark, root)


_HOURLY_SCHEMA = (
    "response_id bigint, row_no int, zone string, feed string, datetime timestamp_ntz, "
    + ", ".join(f"{c} double" for c in config.ALL_FUEL_COLUMNS)
)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The stacked hourly table written by :func:`stream_response_ingest`."""
    return store.read_or_empty(spark, f"{root.rstrip('/')}/hourly", f"{_HOURLY_SCHEMA}, batch_id bigint").drop("batch_id")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Responses quarantined by :func:`stream_response_ingest`."""
    schema = "response_id bigint, zone string, feed string, day date, reason string, batch_id bigint"
    return store.read_or_empty(spark, f"{root.rstrip('/')}/quarantine", schema).drop("batch_id")

