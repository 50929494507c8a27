"""Jobs on a few made-up rows, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtrack.operators import targets
from gridtrack.operators.aggregate import power_to_energy
from gridtrack.plans import grid, incremental, statistics, trackers, units
from gridtrack.sources.statistics import scan_statistics_cells
from tests.test_sources import SCHEMA, STATISTICS_FILE, lines_df, response

READINGS = (
    "unit_code string, date_time timestamp_ntz, resolution_code string, area_name string, production_type string, "
    "actual_generation_output double, installed_gen_capacity double, update_time timestamp_ntz"
)


def reading(unit, minute, output, resolution="PT15M", published=1, capacity=100.0):
    """A made-up reading of 1 February 2021."""
    at = dt.datetime(2021, 2, 1, 0, minute)
    return (unit, at, resolution, "AT CTY", "Solar", output, capacity, dt.datetime(2021, 3, published))


def test_blended_tracker_and_its_status(spark):
    # One TWh of hydro and of biomass each month of 2020 and two in January 2021; PV only in the grid's forecast.
    months = [f"2020-{m:02d}-01;1000000;600000;7;400000;0;9" for m in range(1, 13)] + ["2021-01-01;2000000;1000000;7;1000000;0;9"]
    latest = lines_df(spark, STATISTICS_FILE[:13] + months, "el_dataset_mn_r9_202101.csv")
    older = lines_df(spark, STATISTICS_FILE[:13] + ["2020-01-01;5;5;5;5;5;5"], "el_dataset_mn_r9_202012.csv")
    hour = {"DF": "15.01.2020", "TF": "02:00", "V": [{"val": 0}, {"val": 0}, {"val": 2_000_000}]}
    responses = spark.createDataFrame([response(1, "forecast", dt.date(2020, 1, 15), [hour])], SCHEMA)
    targets = spark.createDataFrame([("Wasserkraft", 5.0), ("PV", 11.0), ("Biomasse", 1.0)], "technology string, increment_twh double")
    tracker = trackers.blended_tracker(latest.unionByName(older), responses, targets, region="r9")
    got = {(r["technology"], r["series_type"], r["month"]): (r["value"], r["source"]) for r in tracker.collect()}
    first, last = dt.date(2020, 1, 1), dt.date(2030, 12, 1)
    assert got["Wasserkraft", "Ziel", first] == (12.0, "econtrol") and got["Wasserkraft", "Ziel", last] == (17.0, "econtrol")
    assert got["Wasserkraft", "Realisiert", dt.date(2020, 11, 1)] == (None, "econtrol")
    assert got["Wasserkraft", "Realisiert", dt.date(2020, 12, 1)] == (12.0, "econtrol")
    assert got["Wasserkraft", "Realisiert", dt.date(2021, 1, 1)] == (13.0, "econtrol")
    assert got["PV", "Ziel", first] == (2.0, "APG") and got["PV", "Ziel", last] == (13.0, "APG")
    assert got["PV", "Realisiert", first] == (None, "APG")

    status = {r["technology"]: r for r in trackers.tracker_status(trackers.gap_to_target(tracker)).collect()}
    assert set(status) == {"Wasserkraft", "Biomasse"}  # PV and wind have no complete twelve months, or no target
    assert status["Wasserkraft"]["as_of"] == dt.date(2021, 1, 1) and status["Wasserkraft"]["actual_twh"] == 13.0
    assert status["Wasserkraft"]["target_twh"] == pytest.approx(12 + 5 * 12 / 131)


def test_release_revisions(spark):
    january, february = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    file = "el_dataset_mn_r1_{}.csv".format
    rows = [
        (file(202003), january, "PV", 10.0), (file(202004), january, "PV", 12.0), (file(202006), january, "PV", 11.5),
        (file(202003), january, "Wind", None), (file(202004), january, "Wind", 5.0),
        (file(202003), february, "PV", 1.0), (file(202006), february, "PV", 2.0),  # the release between lacks the month
    ]
    monthly = spark.createDataFrame(rows, "file_name string, month date, technology string, value double")
    got = sorted((tuple(r) for r in statistics.release_revisions(monthly, monthly).collect()), key=lambda r: r[:4])
    assert got == [
        ("r1", "202004", january, "PV", 10.0, 12.0, 2.0),
        ("r1", "202004", january, "Wind", None, 5.0, None),
        ("r1", "202006", january, "PV", 12.0, 11.5, -0.5),
    ]


def test_reading_coverage(spark):
    rows = [reading("a", 0, 1.0), reading("a", 0, 2.0, published=2), reading("a", 15, None), reading("b", 0, 1.0), reading("b", 15, 1.0, "PT60M")]
    got = {r["unit_code"]: r for r in units.reading_coverage(spark.createDataFrame(rows, READINGS)).collect()}
    a, b = got["a"], got["b"]
    assert (a["rows"], a["intervals"], a["expected"], a["null_outputs"], a["share"]) == (3, 2, 28 * 96, 1, 2 / 2688)
    assert (b["rows"], b["intervals"], b["expected"], b["share"]) == (2, 2, None, None)


def test_reading_coverage_counts_every_distinct_time_once(spark):
    at = dt.datetime(2021, 2, 1)
    times = [at + dt.timedelta(minutes=15 * i) for i in range(200)]
    times += [at + dt.timedelta(**x) for x in ({"minutes": 5}, {"minutes": 20}, {"seconds": 1}, {"microseconds": 1}, {"hours": 12, "minutes": 14, "seconds": 59})]
    rows = [("a", x, "PT15M", "A", "Solar", 1.0, None, at) for x in times * 2]
    # A clock change in the session's zone: 02:30 is a label like any other.
    rows += [("b", dt.datetime(2021, 3, 28, hour, 30), code, "A", "Solar", None, None, at) for hour, code in ((2, "PT60M"), (3, "PT60M"), (3, None))]
    rows += [("c", None, "PT15M", "A", "Solar", 1.0, None, at), (None, at, None, "A", "Solar", 1.0, None, at)]
    got = units.reading_coverage(spark.createDataFrame(rows, READINGS)).drop("share").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("a", dt.date(2021, 2, 1), 410, 205, 28 * 96, 0), ("b", dt.date(2021, 3, 1), 3, 2, 31 * 24, 3),
        ("c", None, 1, 0, None, 0), (None, dt.date(2021, 2, 1), 1, 1, None, 0),
    ], key=str)


def test_reading_coverage_groups_no_rows_by_their_time(spark):
    plan = units.reading_coverage(spark.createDataFrame([], READINGS).repartition(2))._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("functions=")[0] for line in plan.splitlines() if "Aggregate(" in line]
    assert len(keys) == 4 and not any("date_time" in key for key in keys) and "SortAggregate" not in plan


def test_capacity_factor_counts_each_interval_once(spark):
    rows = [reading("a", 0, 100.0), reading("a", 0, 200.0, published=2), reading("a", 15, 40.0), reading("b", 0, 5.0, capacity=None)]
    got = {r["unit_code"]: r for r in units.unit_capacity_factor(spark.createDataFrame(rows, READINGS)).collect()}
    assert got["a"]["energy_mwh"] == 60.0 and got["a"]["capacity_factor"] == pytest.approx(60 / (100 * 672))
    assert got["b"]["energy_mwh"] == 1.25 and got["b"]["capacity_factor"] is None


def test_latest_and_missing_responses(spark):
    day, fetched = dt.date(2020, 1, 1), dt.datetime(2020, 1, 5)
    rows = [response(1, "realized", day, []), response(2, "realized", day, [], fetched=fetched), response(3, "realized", day, None)]
    rows += [response(4, "realized", day, [], zone="DE", fetched=fetched), response(5, "realized", day, [], zone="DE", fetched=fetched)]
    responses = spark.createDataFrame(rows, SCHEMA)
    assert {r["zone"]: r["response_id"] for r in grid.latest_response_per_day(responses).collect()} == {"AT": 3, "DE": 5}
    absent = grid.missing_responses(responses.where("zone = 'AT'"), day, dt.date(2020, 1, 2))
    assert {(r["feed"], r["day"].day) for r in absent.collect()} == {("realized", 2), ("forecast", 1), ("forecast", 2)}


def test_distinct_units_stay_within_five_percent_for_many_large_groups(spark):
    rows = spark.range(300 * 20_000).selectExpr(
        "concat('area ', id % 300) AS area_name", "timestamp_ntz'2021-02-01 00:00:00' AS date_time", "concat('unit ', id) AS unit_code"
    )
    got = [r["units"] for r in units.approx_distinct_units(rows).collect()]
    assert len(got) == 300 and all(abs(n - 20_000) <= 1_000 for n in got)


def hour(at, values):
    """A made-up value row: ``at`` is (day, month, year, hour)."""
    return {"DF": "{:02d}.{:02d}.{}".format(*at), "TF": f"{at[3]:02d}:00", "V": [{"val": v} for v in values]}


def realized(wind=0, pv=0, biomass=0, gas=0, river=0):
    return [wind, pv, biomass, gas, 0, 0, 0, 0, river, 0, 0, 0, 0]


def test_refetch_plan(spark):
    # Good on the 2nd and 5th; the 3rd is broken, the 4th was never fetched, the 6th has one good and one broken response.
    good = [hour((1, 1, 2020, 0), [1, 2, 3])]
    bodies = {2: [good], 3: ["{"], 5: [good], 6: [None, good]}
    rows = [response(10 * day + i, "forecast", dt.date(2020, 1, day), body) for day, all_of in bodies.items() for i, body in enumerate(all_of)]
    plan = grid.refetch_plan(spark.createDataFrame(rows, SCHEMA), dt.date(2020, 1, 1), dt.date(2020, 1, 7))
    got = {(r["feed"], r["first_day"].day, r["last_day"].day, r["missing_days"], r["bad_days"]) for r in plan.collect()}
    assert got == {("forecast", 1, 1, 1, 0), ("forecast", 3, 4, 1, 1), ("forecast", 7, 7, 1, 0), ("realized", 1, 7, 7, 0)}


def test_hour_coverage_and_forecast_against_realized(spark):
    rows = [
        response(1, "realized", dt.date(2020, 2, 1), [hour((1, 2, 2020, 0), realized(4, 1)), hour((1, 2, 2020, 0), realized(2, 0)), hour((1, 2, 2020, 1), [9])]),
        response(2, "forecast", dt.date(2020, 2, 1), [hour((1, 2, 2020, 0), [20, 9, None])]),
        response(3, "forecast", dt.date(2020, 3, 1), [hour((1, 3, 2020, 0), [20, 9, 1])]),
    ]
    responses = spark.createDataFrame(rows, SCHEMA)
    coverage = {(r["feed"], r["month"].month): tuple(r)[3:] for r in grid.response_hour_coverage(responses).collect()}
    assert coverage == {("realized", 2): (3, 2, 696, 1), ("forecast", 2): (1, 1, 696, 0), ("forecast", 3): (1, 1, 744, 0)}
    got = {r["technology"]: (r["month"].month, r["realized_mwh"], r["forecast_mwh"], r["ratio"]) for r in grid.forecast_vs_realized(responses).collect()}
    assert got == {"Wind": (2, 6.0, 9.0, 1.5), "PV": (2, 1.0, 0.0, 0.0)}


def test_target_outlook_follows_the_line_through_known_months(spark):
    # One TWh more each month from January 2020: 131 more by December 2030.
    first, last = dt.date(2020, 1, 1), dt.date(2030, 12, 1)
    rows = [("AT", "Wind", "Realisiert", dt.date(2020, m, 1), float(m)) for m in (1, 2, 4)] + [("AT", "Wind", "Realisiert", dt.date(2020, 5, 1), None)]
    rows += [("AT", "Wind", "Ziel", first, 5.0), ("AT", "Wind", "Ziel", last, 140.0), ("AT", "PV", "Realisiert", first, 1.0)]
    tracker = spark.createDataFrame(rows, "zone string, technology string, series_type string, month date, value double")
    got = {r["technology"]: tuple(r)[2:] for r in trackers.target_outlook(tracker).collect()}
    assert got["Wind"] == (3, pytest.approx(12), pytest.approx(132), 140.0, pytest.approx(8)) and got["PV"] == (1, None, None, None, None)


def zone_tables(spark):
    """Made-up sources of one zone: statistics for 2020 (wind 2 TWh a month), the grid feed from December 2020 on (1 TWh an hour landed)."""
    zones = spark.createDataFrame([("AT", "r9", "AT CTY"), ("XX", "r8", None)], "zone string, region string, area_name string")
    months = [f"2020-{m:02d}-01;1000000;0;7;0;2000000;0" for m in range(1, 13)]
    lines = lines_df(spark, STATISTICS_FILE[:13] + months, "el_dataset_mn_r9_202012.csv")
    rows = [hour((1, 12, 2020, 0), realized(1_000_000, river=1_000_000)), hour((1, 1, 2021, 0), realized(3_000_000, river=0))]
    responses = spark.createDataFrame([response(1, "realized", dt.date(2020, 12, 1), rows)], SCHEMA)
    targets = spark.createDataFrame([("Wasserkraft", 5.0), ("Wind", 131.0), ("PV", 1.0)], "technology string, increment_twh double")
    return zones, lines, responses, targets


def test_trackers_per_zone(spark):
    zones, lines, responses, targets = zone_tables(spark)
    got = {(r["zone"], r["technology"], r["series_type"], r["month"]): (r["value"], r["source"]) for r in trackers.blended_tracker_per_zone(zones, lines, responses, targets).collect()}
    assert got["AT", "Wind", "Ziel", dt.date(2020, 2, 1)] == (25.0, "econtrol") and got["AT", "Wind", "Realisiert", dt.date(2020, 12, 1)] == (24.0, "econtrol")
    assert {zone for zone, *_ in got} == {"AT"}
    readings = spark.createDataFrame([reading("a", 0, 8_000_000.0)], READINGS)
    rows = {(r["technology"], r["month"]): tuple(r)[3:] for r in trackers.reconcile_sources(zones, lines, responses, readings).collect()}
    assert rows["Wind", dt.date(2020, 12, 1)] == (1.0, 2.0, None, -0.5, None)
    assert rows["PV", dt.date(2021, 2, 1)] == (None, None, 2.0, None, None)


def test_nowcast_scales_the_grid_feed_to_the_statistics(spark):
    got = {(r["technology"], r["month"]): tuple(r)[3:] for r in trackers.nowcast_tracker(*zone_tables(spark)).collect()}
    # One of 744 hours landed, so December's grid total counts 744 times: the factor is 2 / 744, and January gets 3 x 744 x 2 / 744.
    assert got["Wind", dt.date(2020, 12, 1)] == (2.0, False, 24.0, pytest.approx(24 + 11))
    assert got["Wind", dt.date(2021, 1, 1)] == (pytest.approx(6), True, pytest.approx(28), pytest.approx(24 + 12))
    # A grid total of zero is a missing one.
    assert got["Wasserkraft", dt.date(2021, 1, 1)] == (None, True, None, pytest.approx(12 + 5 * 12 / 131))


def test_renewable_share_counts_hours_that_both_feeds_have(spark):
    day = dt.date(2020, 1, 1)
    real = [hour((1, 1, 2020, 0), realized(wind=6, pv=100, gas=2)), hour((1, 1, 2020, 1), realized(gas=10)), hour((1, 1, 2020, 2), realized(wind=50))]
    rows = [
        response(1, "realized", day, [hour((1, 1, 2020, 0), realized(wind=999))]), response(2, "realized", day, real),
        response(3, "forecast", day, [hour((1, 1, 2020, 0), [0, 7, 2]), hour((1, 1, 2020, 1), [0, 7, None])]),
    ]
    (got,) = grid.renewable_share(spark.createDataFrame(rows, SCHEMA)).collect()
    assert tuple(got)[2:] == (2, 8.0, 12.0, 0.4, 0.0)


def published(unit, at, output, when, area="A", resolution="PT60M", capacity=None):
    return (unit, at, resolution, area, "Solar", output, capacity, when)


def test_energy_as_published(spark):
    at = dt.datetime(2021, 2, 1)
    rows = [
        published("a", at, 4.0, dt.datetime(2021, 2, 20)), published("a", at, 6.0, dt.datetime(2021, 4, 1)),  # the last counts from two months on
        published("b", at, 1.0, dt.datetime(2021, 2, 2)), published("b", at, 1.0, dt.datetime(2021, 2, 2)), published("b", at, None, dt.datetime(2021, 2, 2)),
        published("c", at, 8.0, dt.datetime(2022, 6, 1), resolution="PT15M"),
    ]
    got = {r["months_waited"]: (r["readings"], r["energy_mwh"], r["final_mwh"]) for r in units.energy_as_published(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {w: (2, 5.0 if w < 2 else 7.0, 9.0) for w in range(13)}


def test_publications_without_a_unit_or_time_replace_each_other_too(spark):
    january, february, when = dt.datetime(2021, 1, 31, 23), dt.datetime(2021, 2, 1), [dt.datetime(2021, 3, day) for day in (1, 2, 3)]
    rows = [published(unit, at, float(i), when[i]) for unit, at in (("a", january), ("a", february), (None, january), ("a", None), (None, None)) for i in (0, 1, 1, 2)]
    got = units.publications(spark.createDataFrame(rows, READINGS)).select("unit_code", "date_time", "actual_generation_output", "replaced_at").collect()
    want = [(*r[:2], r[5], until) for r, until in zip(rows, [when[1], when[1], when[2], None] * 5)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_publications_are_dealt_out_by_unit_and_month(spark):
    plan = units.energy_as_published(spark.createDataFrame([], READINGS))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 2 and "hashpartitioning(unit_code" in exchanges[1] and "month), 8)" in exchanges[1]


def test_names_stand_together_in_shuffled_publications(spark, scratch):
    spark.createDataFrame([], READINGS).write.parquet(f"{scratch}/readings")
    plan = units.energy_as_published(spark.read.parquet(f"{scratch}/readings"))._jdf.queryExecution().executedPlan().toString()
    shuffled = plan.split("Exchange")[2].splitlines()[1]
    places = [shuffled.index(column) for column in (
        "date_time", "update_time", "actual_generation_output", "unit_code", "area_name", "production_type", "resolution_code",
    )]
    assert "Project" in shuffled and places == sorted(places)


def test_capacity_expansion_follows_units_that_move_or_fall_silent(spark):
    when = dt.datetime(2022, 1, 1)
    rows = [
        published("a", dt.datetime(2021, 1, 5), 1.0, when, capacity=10.0), published("a", dt.datetime(2021, 3, 5), 1.0, when, area="B", capacity=12.0),
        published("b", dt.datetime(2021, 4, 5), None, when, capacity=5.0), published("b", dt.datetime(2021, 5, 5), 1.0, when),
    ]
    got = {(r["area_name"], r["month"].month): tuple(r)[3:] for r in units.capacity_expansion(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {
        ("A", 1): (1, 10.0, 1, 10.0), ("A", 2): (1, 10.0, 0, 0.0), ("A", 3): (0, 0.0, 0, 0.0), ("A", 4): (1, 5.0, 1, 5.0), ("A", 5): (1, 5.0, 0, 0.0),
        ("B", 3): (1, 12.0, 0, 0.0), ("B", 4): (1, 12.0, 0, 0.0), ("B", 5): (1, 12.0, 0, 0.0),
    }


def test_revised_months_and_named_ones(spark, scratch):
    january, february = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    first = [published("a", january, 1.0, january), published("a", february, 2.0, february)]
    late = published("b", january, 10.0, dt.datetime(2020, 1, 1))  # landed late, under an old date

    def run(rows, **named):
        out = incremental.revise_monthly_energy(spark, spark.createDataFrame(rows, READINGS), scratch, **named)
        return {r["month"].month: (r["readings"], r["energy_mwh"], r["previous_mwh"]) for r in out.collect()}

    assert run(first) == {1: (1, 1.0, None), 2: (1, 2.0, None)}
    restated = [*first, late, published("a", february, 3.0, dt.datetime(2021, 5, 1))]
    assert run(restated) == run(restated) == {1: (1, 1.0, 1.0), 2: (1, 3.0, 2.0)}
    assert run(restated, reload=[january.date()]) == {1: (2, 11.0, 1.0), 2: (1, 3.0, 3.0)}


def test_areas_may_report_at_different_rates(spark):
    rows = [reading("a", 0, 4.0), reading("a", 15, 4.0), reading("b", 0, 4.0, "PT60M"), reading("c", 0, 1.0, None)]
    rate = F.when(F.col("resolution_code") == "PT15M", 4).when(F.col("resolution_code") == "PT60M", 1)
    energy = power_to_energy(spark.createDataFrame(rows, READINGS), ["unit_code"], samples_per_hour=rate)
    assert {r["unit_code"]: r["energy_mwh"] for r in energy.collect()} == {"a": 2.0, "b": 4.0, "c": None}


def test_a_series_without_a_name_has_a_target(spark):
    monthly = spark.createDataFrame([(None, dt.date(2020, 1, 1), "PV", 3e6), ("x", dt.date(2020, 1, 1), "PV", 1e6)], "zone string, month date, technology string, value double")
    goals = spark.createDataFrame([("PV", 131.0)], "technology string, increment_twh double")
    second = dt.date(2020, 2, 1)
    assert {r["zone"]: r["value"] for r in targets.target_path(monthly, goals, ["zone"]).where(F.col("month") == F.lit(second)).collect()} == {None: 4.0, "x": 2.0}
    joined = targets.join_baseline_targets(monthly, goals, ["zone"])
    assert {r["zone"]: r["target_twh"] for r in joined.collect()} == {None: 134.0, "x": 132.0}
    dense = targets.densify_calendar(joined, goals, ["zone"]).where("value is not null")
    assert sorted((r["zone"] or "", r["value"]) for r in dense.collect()) == [("", 3.0), ("", 134.0), ("x", 1.0), ("x", 132.0)]


def test_quoted_statistics_cells(spark):
    lines = ['"Gliederung1";Hydr;"PV"', "Gliederung2;_;_", *["meta"] * 7, '2020-01-01;"1.234,5";"a;b"', '"say ""x""";5" pipe;', ';"open;2']
    cells = {(r["line_no"], r["column_name"]): r["cell"] for r in scan_statistics_cells(lines_df(spark, lines, "f.csv")).collect()}
    by_line = [[cells[n, c] for c in ("Gliederung1Gliederung2", "Hydr_", "PV_")] for n in (10, 11, 12)]
    assert by_line == [["2020-01-01", "1.234,5", "a;b"], ['say "x"', '5" pipe', ""], ["", '"open', "2"]]
