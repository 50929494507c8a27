"""Streaming jobs equal their batch jobs for any split into micro-batches, and restart cleanly."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridtrack.plans import grid, units
from gridtrack.sources.tables import read_table
from gridtrack.streaming import jobs
from tests.conftest import scale_folder


def rows(df, digits=9):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def land(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled row order: the landing folder of a stream."""
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(folder)


def test_unit_energy_stream_equals_batch_and_restarts(spark, scratch):
    readings = read_table(spark, scale_folder("sf0.01"), "unit_generation")
    land(readings, f"{scratch}/in", 6, 1)
    schema = readings.schema
    root = f"{scratch}/state"
    out = jobs.stream_unit_energy(spark, f"{scratch}/in", schema, root, files_per_batch=2)
    assert rows(out) == rows(units.monthly_energy(readings))
    # Late files land after a restart: the checkpoint skips what was counted.
    more = readings.where(F.col("area_name") == "AT CTY")
    more.write.mode("append").parquet(f"{scratch}/in")
    out = jobs.stream_unit_energy(spark, f"{scratch}/in", schema, root, files_per_batch=3)
    assert rows(out) == rows(units.monthly_energy(readings.unionByName(more)))


def test_area_tracker_stream_equals_batch(spark, scratch):
    readings = read_table(spark, scale_folder("sf0.01"), "unit_generation")
    land(readings, f"{scratch}/in", 5, 2)
    out = jobs.stream_area_tracker(spark, f"{scratch}/in", readings.schema, f"{scratch}/state", files_per_batch=1)
    assert rows(out) == rows(units.rolling_by_area(readings))


def test_response_ingest_stream_is_exactly_once(spark, scratch):
    responses = read_table(spark, scale_folder("sf0.01"), "grid_responses")
    land(responses, f"{scratch}/in", 4, 3)
    root = f"{scratch}/state"
    out = jobs.stream_response_ingest(spark, f"{scratch}/in", responses.schema, root, files_per_batch=1)
    again = jobs.stream_response_ingest(spark, f"{scratch}/in", responses.schema, root, files_per_batch=1)
    assert rows(out) == rows(grid.union_ragged_rows(responses)) == rows(again)
    bad = grid.quarantine_bad_responses(responses).where(F.col("reason").isin("null_body", "bad_json", "bad_length"))
    assert rows(jobs.read_quarantine(spark, root)) == rows(bad)


def test_a_table_streams_alike_as_one_file_and_as_a_folder(spark, scratch):
    table = f"{scale_folder('sf0.001')}/unit_generation.parquet"
    readings = spark.read.parquet(table)
    land(readings, f"{scratch}/unit_generation.parquet", 4, 3)
    expected = rows(units.monthly_energy(readings))
    for i, source in enumerate((table, f"{scratch}/unit_generation.parquet")):
        assert rows(jobs.stream_unit_energy(spark, source, readings.schema, f"{scratch}/state{i}")) == expected
