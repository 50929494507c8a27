"""Jobs that keep state between runs: the hourly cache, the monthly snapshot,
the merged current readings and the scheduled end-to-end run.

Each job loads only periods not stored yet, is safe to rerun, and can be
restarted after a stop at any point (see :mod:`gridtrack.sources.store`).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.periods import month_start
from gridtrack.operators.reshape import union_ragged
from gridtrack.plans import grid, trackers, units
from gridtrack.sources import store
from gridtrack.sources.grid import feed_columns, parse_responses, value_rows, value_rows_parsed, wide_value_rows

CACHE_SCHEMA = (
    "response_id bigint, row_no int, zone string, day date, datetime timestamp_ntz, "
    + ", ".join(f"{c} double" for c in config.ALL_FUEL_COLUMNS)
    + ", feed string, year int"
)
CACHE_KEYS = "feed string, year int"
MANIFEST_SCHEMA = f"{CACHE_KEYS}, version string"
SNAPSHOT_SCHEMA = "area_name string, production_type string, energy_mwh double, month date"
REVISED_SCHEMA = (
    "month date, area_name string, production_type string, readings bigint, missing bigint, energy_mwh double, "
    "known_mwh double, published timestamp_ntz"
)
READINGS_SCHEMA = (
    "unit_code string, date_time timestamp_ntz, area_name string, production_type string, "
    "actual_generation_output double, update_time timestamp_ntz"
)
# Problems that make a response unusable for the hourly table; an unparseable
# time only blanks that row's datetime.
QUARANTINE_ON_INGEST = ("null_body", "bad_json", "bad_length")
TRACKER_SCHEMA = "month date, technology string, series_type string, value double, source string"


def _year_rows(responses: DataFrame, feed: str, years: list[int]) -> DataFrame:
    """Stacked hourly rows of ``feed`` for responses whose day lies in one of ``years``."""
    cond = None
    for y in years:
        c = (F.col("day") >= F.lit(dt.date(y, 1, 1))) & (F.col("day") < F.lit(dt.date(y + 1, 1, 1)))
        cond = c if cond is None else cond | c
    selected = responses.where((F.col("feed") == feed) & cond)
    rows = wide_value_rows(value_rows(selected))
    return rows.select(
        "response_id", "row_no", "zone", "day", "datetime", *config.ALL_FUEL_COLUMNS,
        "feed", F.year("day").cast("int").alias("year"),
    )


def _cached_columns(df: DataFrame, feed: str, with_year: bool = True) -> DataFrame:
    keys = ["response_id", "row_no", "zone"] + (["year"] if with_year else [])
    return df.select(*keys, "datetime", *feed_columns(feed))


def read_cache(spark: SparkSession, cache: str, feed: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Stored hourly rows of one feed, optionally for a year range; only those partitions are read."""
    first, last = years or (-math.inf, math.inf)
    rows = store.read_versions(spark, cache, CACHE_SCHEMA, CACHE_KEYS, lambda f, year: f == feed and first <= year <= last)
    return _cached_columns(rows, feed)


def write_partitioned_cache(spark: SparkSession, responses: DataFrame, cache: str, feed: str, year: int) -> DataFrame:
    """Replace the (feed, year) partition of the cache with that year's hourly rows.

    Other partitions are untouched; writing twice gives the same partition, and
    a run stopped midway leaves its old rows. Returns the rows read back.
    """
    store.write_versions(_year_rows(responses, feed, [year]), cache, CACHE_KEYS, replaced=[(feed, year)])
    return read_cache(spark, cache, feed, (year, year)).drop("year")


def compact_cache(spark: SparkSession, cache: str, compacted: str, feed: str) -> DataFrame:
    """Rewrite all stored yearly partitions of ``feed`` as one dataset under ``compacted``.

    Rows are range-partitioned by (year, datetime) so the compacted files hold
    disjoint, sorted time ranges. The yearly partitions stay as they are, and
    compacting twice gives the same rows.
    """
    rows = store.read_versions(spark, cache, CACHE_SCHEMA, CACHE_KEYS, lambda f, year: f == feed)
    ordered = rows.repartitionByRange("year", "datetime").sortWithinPartitions("year", "datetime")
    store.write_versions(ordered, compacted, "feed string", replaced=[(feed,)])
    return read_compacted(spark, compacted, feed)


def read_compacted(spark: SparkSession, compacted: str, feed: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Rows of a feed's compacted cache, optionally for a year range."""
    rows = store.read_versions(spark, compacted, CACHE_SCHEMA, "feed string", lambda f: f == feed)
    if years is not None:
        rows = rows.where(F.col("year").between(years[0], years[1]))
    return _cached_columns(rows, feed)


def backfill_cache(
    spark: SparkSession, responses: DataFrame, cache: str, compacted: str, feed: str, years: tuple[int, int],
    reload: Iterable[int] = (),
) -> DataFrame:
    """Store each year of the range that has no rows in the cache, then recompact the feed.

    Years named in ``reload`` are loaded again even if stored, because they were
    stored before all their responses had landed. All these years are loaded in
    one job and become current together, so a run stopped midway leaves the old
    rows readable. Other stored years are never reread from the responses. A year
    without rows counts as not stored, whether nothing had landed for it, it was
    emptied or its folder was deleted. Returns the compacted rows of the feed.
    """
    reload = set(reload)
    stored = {r["year"] for r in read_cache(spark, cache, feed).select("year").distinct().collect()}
    todo = sorted(set(range(years[0], years[1] + 1)) - stored | reload)
    if todo:
        store.write_versions(_year_rows(responses, feed, todo), cache, CACHE_KEYS, replaced=[(feed, year) for year in reload])
    return compact_cache(spark, cache, compacted, feed)


def history_plus_fresh(
    spark: SparkSession,
    responses: DataFrame,
    compacted: str,
    history_years: tuple[int, int],
    fresh_start: dt.date,
    fresh_end: dt.date,
) -> DataFrame:
    """Cached history of both feeds stacked on a fresh day range, tagged by feed.

    Overlapping ranges would count twice: nothing is deduplicated.
    """
    parts = []
    for feed in config.FEEDS:
        cached = read_compacted(spark, compacted, feed, history_years).drop("year").withColumn("feed", F.lit(feed))
        parts.append(cached)
    fresh_responses = responses.where((F.col("day") >= F.lit(fresh_start)) & (F.col("day") <= F.lit(fresh_end)))
    fresh = wide_value_rows(value_rows(fresh_responses)).drop("day")
    out = parts[0]
    for p in parts[1:] + [fresh]:
        out = union_ragged(out, p)
    return out.select(*grid.WIDE_COLUMNS)


def overlay_fresh_days(
    spark: SparkSession,
    responses: DataFrame,
    compacted: str,
    history_years: tuple[int, int],
    fresh_start: dt.date,
    fresh_end: dt.date,
) -> DataFrame:
    """Cached history of both feeds in which freshly fetched days replace the same days, so that each counts once.

    Of each (zone, feed, day) in the fresh range the latest response counts. If it
    has value rows, they are the day's rows, with origin ``fresh``; else the cached
    rows stay, with origin ``cached``. ``day`` is the response's, whatever its
    rows' times. Only cached days within the fresh range are compared; the rest of
    the history passes as it is.
    """
    in_range = F.col("day").between(F.lit(fresh_start), F.lit(fresh_end))
    landed = responses.where(in_range & F.col("feed").isin(*config.FEEDS))
    latest = landed.join(grid.latest_response_per_day(landed).select("response_id"), "response_id", "left_semi")
    # Read twice, for its rows and its days; the range is short beside the history.
    fresh = store.materialize(wide_value_rows(value_rows(latest)))
    history = store.read_versions(spark, compacted, CACHE_SCHEMA, "feed string", lambda feed: feed in config.FEEDS)
    history = history.where(F.col("year").between(*history_years))
    kept = history.where(in_range).join(fresh.select("zone", "feed", "day").distinct(), ["zone", "feed", "day"], "left_anti")
    cached = history.where(~in_range).unionByName(kept)
    columns = ["response_id", "row_no", "zone", "feed", "day", "origin", "datetime", *config.ALL_FUEL_COLUMNS]
    return cached.withColumn("origin", F.lit("cached")).select(*columns).unionByName(fresh.withColumn("origin", F.lit("fresh")).select(*columns))


def _month_ranges(months: list[dt.date]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Contiguous runs of first-of-month dates as half-open timestamp ranges."""
    def next_month(d: dt.date) -> dt.date:
        return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)

    ranges: list[list[dt.date]] = []
    for m in sorted(months):
        if ranges and ranges[-1][1] == m:
            ranges[-1][1] = next_month(m)
        else:
            ranges.append([m, next_month(m)])
    return [(dt.datetime.combine(a, dt.time()), dt.datetime.combine(b, dt.time())) for a, b in ranges]


def _ntz(ts: dt.datetime):
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def refresh_monthly(spark: SparkSession, readings: DataFrame, snapshot: str) -> DataFrame:
    """Aggregate only the months missing from the monthly snapshot and append them.

    Stored months are never revised; a second run adds nothing, and a run that
    was stopped is made up for as a whole. The months to
    load are found from the readings' time span (one column, min and max) and
    the stored months (one row per month, bounded by the calendar); the
    readings are then read only within those months' time ranges, a filter
    that reaches the Parquet scan and skips row groups of stored months.
    """
    stored = store.current_months(spark, snapshot)
    lo, hi = readings.agg(F.min("date_time"), F.max("date_time")).head()
    if lo is not None:
        month, last = lo.date().replace(day=1), hi.date().replace(day=1)
        todo = []
        while month <= last:
            if month not in stored:
                todo.append(month)
            month = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
        cond = None
        for a, b in _month_ranges(todo):
            c = (F.col("date_time") >= _ntz(a)) & (F.col("date_time") < _ntz(b))
            cond = c if cond is None else cond | c
        if cond is not None:
            store.write_months(units.monthly_energy(readings.where(cond)), snapshot)
    return load_snapshot(spark, snapshot)


def revise_monthly_energy(spark: SparkSession, readings: DataFrame, table: str, reload: Iterable[dt.date] = ()) -> DataFrame:
    """Keep the stored monthly energy right as readings are restated, computing again only the months they touch.

    A month is computed as a whole if a row has been published since it was stored,
    or if ``reload`` names its first day (for rows that landed late under an old
    date); its rows are those of :func:`units.current_energy`. Other months stay as
    stored, and so does a changed one if the run stops midway. Returns the table
    with ``previous_mwh``, the known energy before the last run that changed
    anything, so a run without new rows gives the same rows again.
    """
    months = readings.groupBy(month_start(F.col("date_time")).alias("month")).agg(F.max("update_time").alias("published"))
    stored = {r["month"]: r["published"] for r in store.read_months(spark, table, REVISED_SCHEMA).select("month", "published").distinct().collect()}
    landed, reload = {r["month"]: r["published"] for r in months.collect()}, set(reload)
    todo = [m for m, published in landed.items() if m not in stored or published > stored[m] or m in reload]
    if todo:
        touched = readings.where(reduce(or_, [(F.col("date_time") >= _ntz(a)) & (F.col("date_time") < _ntz(b)) for a, b in _month_ranges(todo)]))
        store.write_months(units.current_energy(touched).join(months, "month"), table)
    columns = ("month", "area_name", "production_type", "readings", "missing", "energy_mwh", "known_mwh")
    before = store.read_months(spark, table, REVISED_SCHEMA, back=1).select(*columns[:3], F.col("known_mwh").alias("previous_mwh"))
    return store.read_months(spark, table, REVISED_SCHEMA).select(*columns).join(before, list(columns[:3]), "left")


def load_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """The stored monthly snapshot, or an empty typed table when there is none."""
    return store.read_months(spark, snapshot, SNAPSHOT_SCHEMA).select(
        "month", "area_name", "production_type", "energy_mwh"
    )


def monthly_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the snapshot (empty if absent) and save it back unchanged, as a new version of each month."""
    store.write_months(load_snapshot(spark, snapshot), snapshot)
    return load_snapshot(spark, snapshot)


def merge_readings(spark: SparkSession, batch: DataFrame, current: str) -> DataFrame:
    """Merge a batch of readings into the current table keyed by (unit_code, date_time).

    Later publications replace earlier ones (see :func:`units.latest_readings`).
    The table is partitioned by month of ``date_time``, and a merge rewrites
    only the months the batch touches: their stored rows are read (partition
    pruning), merged with the batch in one range-partitioned shuffle and written
    once, as new versions of those months. The merge rule is idempotent,
    associative and commutative, so re-merging a batch changes nothing. A merge
    stopped midway leaves the table as it was, and running it again completes it.
    """
    cols = [c.split()[0] for c in READINGS_SCHEMA.split(", ")]
    incoming = batch.select(*cols).withColumn("month", month_start(F.col("date_time")))
    # The touched months are a short list bounded by the calendar, not data.
    months = [r["month"] for r in incoming.select("month").distinct().collect()]
    if not months:
        return read_current(spark, current)
    stored = store.read_months(spark, current, f"{READINGS_SCHEMA}, month date", months)
    # Range-partitioned on (month, unit, interval): every key lands in one task,
    # so grouping on it needs no second shuffle, a busy unit or month is split
    # by interval, and each task holds a contiguous run of months, so it writes
    # one or two files instead of one for every month it saw.
    ranged = stored.unionByName(incoming).repartitionByRange("month", "unit_code", "date_time")
    store.write_months(units.latest_readings(ranged, by=("month",)), current)
    return read_current(spark, current)


def read_current(spark: SparkSession, current: str) -> DataFrame:
    """The merged readings, one row per (unit_code, date_time)."""
    return store.read_months(spark, current, f"{READINGS_SCHEMA}, month date").select(
        *[c.split()[0] for c in READINGS_SCHEMA.split(", ")]
    )


def daily_tracker_run(
    spark: SparkSession,
    responses: DataFrame,
    lines: DataFrame,
    targets: DataFrame,
    root: str,
    history_years: tuple[int, int] = (2019, 2021),
    fresh_start: dt.date = dt.date(2022, 1, 1),
    fresh_end: dt.date = dt.date(2022, 2, 1),
    zone: str = config.DEFAULT_ZONE,
    region: str = config.DEFAULT_REGION,
) -> DataFrame:
    """The scheduled run: backfill both feed caches, add the fresh days, store the blended tracker.

    Stores live under ``root``: ``cache`` (yearly partitions), ``compacted`` and
    ``tracker``. A rerun or a restart gives the same rows and stores nothing twice.
    """
    cache, compacted, tracker = (f"{root.rstrip('/')}/{n}" for n in ("cache", "compacted", "tracker"))
    for feed in config.FEEDS:
        backfill_cache(spark, responses, cache, compacted, feed, history_years)
    hourly = history_plus_fresh(spark, responses, compacted, history_years, fresh_start, fresh_end)
    monthly = grid.apg_monthly_wide(hourly.where(F.col("zone") == zone))
    result = store.materialize(trackers.blended_tracker_from(lines, monthly, targets, zone, region))
    for source in (config.STATISTICS_SOURCE, config.GRID_SOURCE):
        store.replace_partition(result.where(F.col("source") == source), tracker, source=source)
    return spark.read.schema(TRACKER_SCHEMA).parquet(tracker).select(*trackers.TRACKER_COLUMNS)


def write_response_outcomes(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Write every response's outcome, quarantined ones apart from accepted ones.

    Each response is classified once and written under ``outcome=quarantined``
    (with its reason) or ``outcome=accepted``, replacing what earlier runs left
    there. Returns the quarantined responses read back.
    """
    classified = grid.classify_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.replace_partition(classified.where(F.col("reason").isNull()), path, outcome="accepted")
        store.replace_partition(classified.where(F.col("reason").isNotNull()), path, outcome="quarantined")
    finally:
        classified.unpersist()
    schema = "response_id bigint, zone string, feed string, day date, reason string, outcome string"
    back = spark.read.schema(schema).parquet(path)
    return back.where(F.col("outcome") == "quarantined").drop("outcome")


def write_hourly(
    spark: SparkSession, responses: DataFrame, path: str, feed: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Write a feed's wide hourly table for a day range, quarantining bad responses.

    Bodies are parsed once; the parsed responses feed both outputs:
    ``path/hourly/feed=<feed>`` (value rows of usable length, rows with an
    unparseable time kept) and ``path/quarantine/feed=<feed>`` (null or invalid
    bodies and vectors of wrong length, with the response id). Returns the
    hourly rows read back.
    """
    selected = responses.where(
        (F.col("feed") == feed) & (F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end))
    )
    parsed = parse_responses(selected).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = wide_value_rows(value_rows_parsed(parsed)).select(
            "response_id", "row_no", "zone", "datetime", *feed_columns(feed), "feed"
        )
        store.replace_partition(rows, f"{path}/hourly", feed=feed)
        bad = grid.classify_parsed(parsed).where(F.col("reason").isin(*QUARANTINE_ON_INGEST))
        store.replace_partition(bad, f"{path}/quarantine", feed=feed)
    finally:
        parsed.unpersist()
    back = spark.read.schema(CACHE_SCHEMA).parquet(f"{path}/hourly").where(F.col("feed") == feed)
    return back.select("response_id", "row_no", "zone", "datetime", *feed_columns(feed))


def write_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write a report to the new folder ``path`` and return it read back."""
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)
