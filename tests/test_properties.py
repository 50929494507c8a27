"""Properties checked against brute force on many random series at once."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtrack import catalog, config
from gridtrack.operators.targets import densify_calendar, join_baseline_targets, target_anchors, target_path
from gridtrack.operators.timeseries import interpolate, trailing_sum
from gridtrack.plans import statistics
from gridtrack.sources.tables import read_table
from tests.conftest import scale_folder

value = st.one_of(st.none(), st.integers(min_value=-50, max_value=50).map(float))
series = st.lists(st.lists(value, min_size=0, max_size=30), min_size=1, max_size=12)


def as_frame(spark, all_series):
    rows = [
        (f"s{k}", dt.date(2000 + i // 12, i % 12 + 1, 1), v)
        for k, values in enumerate(all_series)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "k string, month date, value double")


def by_series(df):
    out = {}
    for r in df.orderBy("k", "month").collect():
        out.setdefault(r["k"], []).append(r["value"])
    return out


def brute_trailing(values, size=12):
    out = []
    for i in range(len(values)):
        window = values[max(0, i - size + 1): i + 1]
        out.append(sum(window) if len(window) == size and None not in window else None)
    return out


def brute_interpolate(values, max_gap):
    known = [i for i, v in enumerate(values) if v is not None]
    out = list(values)
    for a, b in zip(known, known[1:]):
        if 0 < b - a - 1 <= max_gap:
            for i in range(a + 1, b):
                out[i] = values[a] + (values[b] - values[a]) * (i - a) / (b - a)
    return out


@settings(max_examples=8, deadline=None)
@given(series)
def test_trailing_sum_matches_brute_force(spark, all_series):
    got = by_series(trailing_sum(as_frame(spark, all_series), ["k"]))
    for k, values in enumerate(all_series):
        assert got.get(f"s{k}", []) == brute_trailing(values)


@settings(max_examples=8, deadline=None)
@given(series, st.integers(min_value=0, max_value=6))
def test_interpolate_matches_brute_force(spark, all_series, max_gap):
    got = by_series(interpolate(as_frame(spark, all_series), ["k"], max_gap=max_gap))
    for k, values in enumerate(all_series):
        want = brute_interpolate(values, max_gap)
        assert [round(v, 9) if v is not None else None for v in got.get(f"s{k}", [])] == [
            round(v, 9) if v is not None else None for v in want]


def test_anchors_calendar_interpolation_equal_closed_form(spark):
    folder = scale_folder("sf0.01")
    monthly = statistics.econtrol_monthly(read_table(spark, folder, "statistics_lines"))
    targets = read_table(spark, folder, "technology_targets")
    joined = join_baseline_targets(monthly, targets, ["file_name"])
    dense = densify_calendar(joined, targets, ["file_name"])
    filled = interpolate(dense, ["file_name", "technology"], max_gap=config.MAX_GAP)
    closed = target_path(monthly, targets, ["file_name"])
    a = {(r["file_name"], r["month"], r["technology"]): r["value"] for r in filled.collect()}
    b = {(r["file_name"], r["month"], r["technology"]): r["value"] for r in closed.collect()}
    assert a.keys() == b.keys()
    for key, v in a.items():
        assert (v is None and b[key] is None) or abs(v - b[key]) < 1e-9
    anchors = target_anchors(joined, ["file_name"]).count()
    assert anchors == 2 * joined.count()


def test_december_trailing_sum_equals_complete_year_total(spark):
    folder = scale_folder("sf0.01")
    monthly = statistics.econtrol_monthly(read_table(spark, folder, "statistics_lines"))
    rolled = trailing_sum(monthly, ["file_name", "technology"])
    complete = monthly.groupBy("file_name", "technology", F.year("month").alias("year")).agg(
        F.count("value").alias("n"), F.sum("value").alias("total")
    ).where("n = 12")
    dec = rolled.where(F.month("month") == 12).select("file_name", "technology", F.year("month").alias("year"), "value")
    pairs = complete.join(dec, ["file_name", "technology", "year"]).collect()
    assert pairs and all(abs(r["total"] - r["value"]) < 1e-6 for r in pairs)


def test_results_do_not_depend_on_partitioning(spark, tmp_path):
    folder = scale_folder("sf0.01")
    readings = read_table(spark, folder, "unit_generation")
    one = sorted(tuple(r) for r in catalog.units.rolling_by_area(readings.coalesce(1)).collect())
    many = sorted(tuple(r) for r in catalog.units.rolling_by_area(readings.repartition(13)).collect())
    assert [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in one] == [
        tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in many]


def test_adding_an_area_leaves_other_areas_unchanged(spark):
    folder = scale_folder("sf0.01")
    readings = read_table(spark, folder, "unit_generation")
    alone = catalog.units.rolling_by_area(readings.where(F.col("area_name") == "AT CTY"))
    together = catalog.units.rolling_by_area(readings).where(F.col("area_name") == "AT CTY")
    assert sorted(tuple(r) for r in alone.collect()) == sorted(tuple(r) for r in together.collect())
    single = catalog.units.entsoe_rolling(readings)
    assert sorted(tuple(r) for r in single.collect()) == sorted(
        tuple(r)[1:] for r in alone.select("area_name", "month", "technology", "series_type", "value").collect())
