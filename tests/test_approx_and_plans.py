"""Approximate jobs stay within their error bounds; plans keep work in the JVM and push filters down."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from gridtrack import catalog
from tests.conftest import scale_folder

FOLDER = "sf0.01"


def test_approx_distinct_units_within_five_percent(spark):
    folder = scale_folder(FOLDER)
    got = {(r["area_name"], r["month"]): r["units"] for r in catalog.approx_distinct_units(spark, folder).collect()}
    exact = duckdb.sql(
        f"SELECT area_name, CAST(date_trunc('month', date_time) AS DATE), count(DISTINCT unit_code) "
        f"FROM read_parquet('{folder}/unit_generation.parquet') GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for area, month, n in exact:
        assert abs(got[(area, month)] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark):
    folder = scale_folder(FOLDER)
    got = catalog.approx_output_quantiles(spark, folder).collect()
    values = {}
    for area, ptype, v in duckdb.sql(
        f"SELECT area_name, production_type, actual_generation_output FROM read_parquet('{folder}/unit_generation.parquet') "
        "WHERE actual_generation_output IS NOT NULL"
    ).fetchall():
        values.setdefault((area, ptype), []).append(v)
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r["area_name"], r["production_type"])])
        n = len(vs)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = sum(1 for v in vs if v < est)
            hi = sum(1 for v in vs if v <= est)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_stateless_plan(spark):
    folder = scale_folder("sf0.001")
    for name in ("econtrol_tracker", "apg_tracker", "blended_tracker", "tracker_per_area", "sum_lenient",
                 "union_ragged", "reading_coverage", "release_revisions", "sort_by_month"):
        plan = plan_of(getattr(catalog, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_windows_are_partitioned(spark):
    folder = scale_folder("sf0.001")
    for name in ("econtrol_tracker", "tracker_per_area", "interpolate_linear", "apg_tracker"):
        df = getattr(catalog, name)(spark, folder)
        specs = df._jdf.queryExecution().optimizedPlan().toString().split("windowspecdefinition(")[1:]
        # The partition columns come first; without any, the first item is a sort order or the frame.
        firsts = [spec.split(",")[0] for spec in specs]
        assert firsts and not any(" ASC" in x or " DESC" in x or "frame" in x for x in firsts), name


def test_filters_reach_the_scan(spark):
    folder = scale_folder("sf0.001")
    plan = plan_of(catalog.filter_period(spark, folder))
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time" in plan
    plan = plan_of(catalog.entsoe_rolling(spark, folder))
    assert "EqualTo(area_name,AT CTY)" in plan
    assert "ReadSchema: struct<date_time:timestamp_ntz,area_name:string,production_type:string,actual_generation_output:d" in plan
    # The trackers continue from a checkpoint of their monthly input; the
    # narrowing to one file and one zone happens in that input's scan.
    from gridtrack.plans import grid, statistics
    from gridtrack.sources.tables import read_table

    lines = read_table(spark, folder, "statistics_lines")
    plan = plan_of(statistics.econtrol_monthly(statistics.latest_release_lines(lines)))
    assert "StringStartsWith(file_name,el_dataset_mn_r00000_)" in plan
    responses = read_table(spark, folder, "grid_responses")
    assert "EqualTo(zone,AT)" in plan_of(grid.apg_monthly(responses.where(F.col("zone") == "AT")))


def test_results_do_not_depend_on_session_zone(spark):
    folder = scale_folder("sf0.001")
    before = sorted(tuple(r) for r in catalog.union_ragged(spark, folder).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = sorted(tuple(r) for r in catalog.union_ragged(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after and F is not None


def test_each_response_body_is_parsed_once(spark):
    from gridtrack.plans import grid
    from gridtrack.sources.tables import read_table

    responses = read_table(spark, scale_folder("sf0.001"), "grid_responses")
    for name, df in (
        ("apg_monthly", grid.apg_monthly(responses.where(F.col("zone") == "AT"))),
        ("union_ragged", grid.union_ragged_rows(responses)),
        ("quarantine", grid.quarantine_bad_responses(responses)),
        ("sum_lenient", grid.sum_lenient(responses)),
        ("coverage", grid.response_hour_coverage(responses)),
    ):
        assert plan_of(df).count("from_json(") == 1 and "parse_json" not in plan_of(df), name


def test_responses_are_spread_only_on_request(spark):
    from gridtrack.sources.grid import parse_responses
    from gridtrack.sources.tables import read_table

    responses = read_table(spark, scale_folder("sf0.001"), "grid_responses")
    assert "RoundRobinPartitioning" not in plan_of(parse_responses(responses))
    assert "RoundRobinPartitioning(5)" in plan_of(parse_responses(responses, partitions=5))
