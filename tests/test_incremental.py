"""Stateful jobs: reruns, restarts after a stop, and partition-only replacement."""

from __future__ import annotations

import datetime as dt
import random
import shutil

import pytest
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.plans import grid, incremental, trackers, units
from gridtrack.sources import store
from gridtrack.sources.grid import hourly_rows
from gridtrack.sources.tables import read_table
from tests.conftest import scale_folder

FOLDER = "sf0.01"


def tables(spark):
    f = scale_folder(FOLDER)
    return {t: read_table(spark, f, t) for t in ("grid_responses", "statistics_lines", "technology_targets", "unit_generation")}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def rounded(records):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in records]


def test_backfill_is_idempotent_and_restart_safe(spark, scratch):
    t = tables(spark)
    cache, compacted = f"{scratch}/cache", f"{scratch}/compacted"
    first = rows(incremental.backfill_cache(spark, t["grid_responses"], cache, compacted, "realized", (2019, 2021)))
    again = rows(incremental.backfill_cache(spark, t["grid_responses"], cache, compacted, "realized", (2019, 2021)))
    assert first == again
    expected = hourly_rows(t["grid_responses"], "realized", with_year=True).where(F.col("year").between(2019, 2021))
    assert first == rows(expected.select("response_id", "row_no", "zone", "year", "datetime", *config.REALIZED_COLUMNS))
    manifest = store.stored_partitions(spark, cache, incremental.MANIFEST_SCHEMA).count()
    assert manifest == 3

    # A stop after a year's partition was committed but before it was recorded:
    # the next run loads that year again and overwrites it with the same rows.
    other = f"{scratch}/other"
    store.overwrite_partitions(incremental._year_rows(t["grid_responses"], "realized", [2020]), f"{other}/cache", ["feed", "year"])
    restarted = incremental.backfill_cache(spark, t["grid_responses"], f"{other}/cache", f"{other}/compacted", "realized", (2019, 2021))
    assert rows(restarted) == first


def test_late_and_empty_years(spark, scratch):
    responses = tables(spark)["grid_responses"]
    early = responses.where("year(day) < 2021")
    cache, compacted = f"{scratch}/cache", f"{scratch}/compacted"
    incremental.backfill_cache(spark, early, cache, compacted, "realized", (2019, 2021))
    late = incremental.backfill_cache(spark, responses, cache, compacted, "realized", (2019, 2021))
    assert late.where("year = 2021").count() > 0
    emptied = incremental.write_partitioned_cache(spark, responses.limit(0), cache, "realized", 2020)
    assert emptied.count() == 0
    assert incremental.read_cache(spark, cache, "realized", (2019, 2020)).select("year").distinct().collect() == [(2019,)]


def test_hourly_table_of_an_empty_range_is_empty_and_typed(spark, scratch):
    out = incremental.write_hourly(spark, tables(spark)["grid_responses"], scratch, "realized", dt.date(1999, 1, 1), dt.date(1999, 1, 2))
    assert out.count() == 0 and out.columns[-1] == config.REALIZED_COLUMNS[-1]


def test_write_partition_replaces_only_its_partition(spark, scratch):
    t = tables(spark)
    cache = f"{scratch}/cache"
    y2019 = rows(incremental.write_partitioned_cache(spark, t["grid_responses"], cache, "realized", 2019))
    y2020 = rows(incremental.write_partitioned_cache(spark, t["grid_responses"], cache, "realized", 2020))
    assert rows(incremental.write_partitioned_cache(spark, t["grid_responses"], cache, "realized", 2020)) == y2020
    stored_2019 = spark.read.parquet(cache).where("feed = 'realized' AND year = 2019").select(
        "response_id", "row_no", "zone", "datetime", *config.REALIZED_COLUMNS)
    assert rows(stored_2019) == y2019


def test_refresh_monthly_appends_only_missing_months(spark, scratch):
    t = tables(spark)
    readings = t["unit_generation"]
    full = rows(units.monthly_energy(readings))
    early = readings.where(F.col("date_time") < F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    part = incremental.refresh_monthly(spark, early, scratch)
    assert rows(part) == rows(units.monthly_energy(early))
    assert rows(incremental.refresh_monthly(spark, readings, scratch)) == full
    assert rows(incremental.refresh_monthly(spark, readings, scratch)) == full
    assert rows(incremental.monthly_snapshot(spark, scratch)) == full


def test_snapshot_absent_is_empty_and_typed(spark, scratch):
    empty = incremental.monthly_snapshot(spark, f"{scratch}/none")
    assert empty.count() == 0 and empty.columns == ["month", "area_name", "production_type", "energy_mwh"]


def test_merge_order_and_split_do_not_matter(spark, scratch):
    readings = tables(spark)["unit_generation"]
    one = rows(incremental.merge_readings(spark, readings, f"{scratch}/one"))
    files = [r[0] for r in readings.select("source_file").distinct().collect()]
    random.Random(7).shuffle(files)
    batches = [files[i::3] for i in range(3)]
    target = f"{scratch}/many"
    for b in batches + [batches[0]]:
        out = incremental.merge_readings(spark, readings.where(F.col("source_file").isin(*b)), target)
    assert rows(out) == one
    assert rows(units.latest_readings(readings)) == one


def test_daily_run_equals_blended_tracker_and_reruns(spark, scratch):
    t = tables(spark)
    direct = rows(trackers.blended_tracker(t["statistics_lines"], t["grid_responses"], t["technology_targets"]))
    run = rows(incremental.daily_tracker_run(spark, t["grid_responses"], t["statistics_lines"], t["technology_targets"], scratch))
    rerun = rows(incremental.daily_tracker_run(spark, t["grid_responses"], t["statistics_lines"], t["technology_targets"], scratch))
    assert rounded(run) == rounded(direct) and run == rerun


def test_history_plus_fresh_counts_every_row(spark, scratch):
    t = tables(spark)
    responses = t["grid_responses"]
    for feed in config.FEEDS:
        incremental.backfill_cache(spark, responses, f"{scratch}/cache", f"{scratch}/compacted", feed, (2019, 2021))
    out = incremental.history_plus_fresh(spark, responses, f"{scratch}/compacted", (2019, 2021), dt.date(2022, 1, 1), dt.date(2022, 2, 1))
    assert rows(out) == rows(grid.union_ragged_rows(responses))


def test_hourly_write_quarantines_bad_responses(spark, scratch):
    responses = tables(spark)["grid_responses"]
    out = incremental.write_hourly(spark, responses, scratch, "realized", dt.date(2019, 1, 1), dt.date(2022, 2, 1))
    assert rows(out) == rows(hourly_rows(responses, "realized", dt.date(2019, 1, 1), dt.date(2022, 2, 1)))
    quarantined = spark.read.parquet(f"{scratch}/quarantine").select("response_id", "reason")
    expected = grid.quarantine_bad_responses(responses.where(F.col("feed") == "realized")).where(
        F.col("reason").isin(*incremental.QUARANTINE_ON_INGEST)
    ).select("response_id", "reason")
    assert rows(quarantined) == rows(expected) and len(rows(expected)) > 0


def test_a_stopped_merge_leaves_the_table_whole_and_a_rerun_completes_it(spark, scratch, monkeypatch):
    readings = tables(spark)["unit_generation"]
    first, second = readings.where("month(date_time) % 2 = 0 or area_name = 'AT CTY'"), readings.where("area_name <> 'AT CTY'")
    before = rows(incremental.merge_readings(spark, first, scratch))

    def stop(*_):
        raise RuntimeError("stopped")

    # Stopped after the rows were written, before the manifest names them.
    with monkeypatch.context() as patched:
        patched.setattr(store, "record_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.merge_readings(spark, second, scratch)
    assert rows(incremental.read_current(spark, scratch)) == before
    # Run again, and once more as if stopped right after the manifest entry.
    for _ in range(2):
        assert rows(incremental.merge_readings(spark, second, scratch)) == rows(units.latest_readings(readings))


def test_a_stopped_refresh_is_completed(spark, scratch, monkeypatch):
    readings = tables(spark)["unit_generation"]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "record_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.refresh_monthly(spark, readings, scratch)
    assert incremental.load_snapshot(spark, scratch).count() == 0
    assert rows(incremental.refresh_monthly(spark, readings, scratch)) == rows(units.monthly_energy(readings))


HOUR = '{"ResponseData":{"ValueRows":[{"DF":"%s","TF":"05:00","V":[{"val":%d},{"val":0},{"val":0}]}]}}'


def landed(spark, rows):
    """Made-up forecast responses of one value row each: (id, day, total); without a total the document has no rows."""
    fetched = dt.datetime(2020, 1, 1)
    bodies = [(i, "AT", "forecast", day, fetched + dt.timedelta(i), HOUR % (day.strftime("%d.%m.%Y"), total) if total else "{}") for i, day, total in rows]
    return spark.createDataFrame(bodies, "response_id bigint, zone string, feed string, day date, fetched_at timestamp_ntz, body string")


def totals(df):
    return sorted((r["year"], r["total"]) for r in df.groupBy("year").agg(F.sum("gesamt").alias("total")).collect())


def test_years_are_loaded_again_when_named_emptied_deleted_or_stopped(spark, scratch, monkeypatch):
    cache, compacted, years = f"{scratch}/cache", f"{scratch}/compacted", (2019, 2021)
    early = landed(spark, [(i, dt.date(year, 5, 1), 1) for i, year in enumerate(range(2019, 2022))])
    later = early.unionByName(landed(spark, [(i + 10, dt.date(year, 6, 1), 10) for i, year in enumerate(range(2019, 2022))]))

    def backfill(**named):
        return totals(incremental.backfill_cache(spark, later, cache, compacted, "forecast", years, **named))

    incremental.backfill_cache(spark, early, cache, compacted, "forecast", years)
    assert backfill() == [(2019, 1), (2020, 1), (2021, 1)]
    with monkeypatch.context() as patched:
        patched.setattr(store, "record_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            backfill(reload=[2020])
    assert totals(incremental.read_cache(spark, cache, "forecast")) == totals(incremental.read_compacted(spark, compacted, "forecast")) == [(2019, 1), (2020, 1), (2021, 1)]
    assert backfill(reload=[2020]) == [(2019, 1), (2020, 11), (2021, 1)]
    incremental.write_partitioned_cache(spark, later.limit(0), cache, "forecast", 2021)
    assert totals(incremental.read_cache(spark, cache, "forecast")) == [(2019, 1), (2020, 11)]
    assert backfill() == [(2019, 1), (2020, 11), (2021, 11)]
    # A user deletes a year's folder to have it loaded again.
    version = store.current_versions(spark, cache, incremental.CACHE_KEYS)["forecast", 2019]
    shutil.rmtree(f"{cache}/version={version}/feed=forecast/year=2019")
    assert backfill() == [(2019, 11), (2020, 11), (2021, 11)]
    old = store.superseded_folders(spark, cache, incremental.CACHE_KEYS)
    for folder in old:
        shutil.rmtree(folder.removeprefix("file:"))
    assert old and backfill() == [(2019, 11), (2020, 11), (2021, 11)]


def test_fresh_days_replace_cached_ones_only_if_they_have_rows(spark, scratch):
    cached = landed(spark, [(1, dt.date(2021, 5, 1), 1), (2, dt.date(2021, 7, 1), 2), (3, dt.date(2021, 7, 2), 3), (4, dt.date(2021, 7, 3), 4)])
    incremental.backfill_cache(spark, cached, f"{scratch}/cache", f"{scratch}/compacted", "forecast", (2021, 2021))
    again = landed(spark, [(5, dt.date(2021, 5, 1), 10), (6, dt.date(2021, 7, 1), 20), (7, dt.date(2021, 7, 2), None), (8, dt.date(2021, 7, 4), 50)])
    out = incremental.overlay_fresh_days(spark, cached.unionByName(again), f"{scratch}/compacted", (2021, 2021), dt.date(2021, 7, 1), dt.date(2021, 7, 4))
    got = {(r["day"].month, r["day"].day): (r["gesamt"], r["origin"]) for r in out.collect()}
    assert got == {(5, 1): (1, "cached"), (7, 1): (20, "fresh"), (7, 2): (3, "cached"), (7, 3): (4, "fresh"), (7, 4): (50, "fresh")}
