"""Raw-format parsing on small hand-made inputs with awkward rows."""

from __future__ import annotations

import datetime as dt
import json

from gridtrack.plans import grid, statistics, units
from gridtrack.sources.grid import value_rows
from gridtrack.sources.statistics import scan_statistics_cells

# A made-up statistics file: title, preamble, two header lines, a line that
# looks like data but is preamble, then data with decimal commas, a thousands
# dot, an empty cell, a dash, a CR line end, a repeated month and a footer.
STATISTICS_FILE = [
    "title;;;;;;",
    "meta;;;;;;",
    "meta;;;;;;",
    "meta;;;;;;",
    "Gliederung1;Hydr;Kal;Kal;Kal;Wind;PV",
    "Gliederung2;_;BioFe;BioFl;BioG;Wind;_",
    "meta;;;;;;",
    "meta;;;;;;",
    "meta;;;;;;",
    "meta;;;;;;",
    "meta;;;;;;",
    "meta;;;;;;",
    "2019-12-01;9;9;9;9;9;9",
    "2020-01-01;3000,5;200,25;999;50,25;700;40",
    "2020-02-01;2800;190;999;;1.234,5;0\r",
    "2020/3/1; 10 ;1;1;1;1;-",
    "2020-03-01;5;1;1;1;1;2",
    "Quelle: footnote;;;;;;",
    "",
]


def lines_df(spark, lines, name="el_dataset_mn_r9_202001.csv", offset=0):
    rows = [(i + 1, name, i + 1 + offset, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_statistics_monthly(spark):
    got = {
        (r["month"], r["technology"]): r["value"]
        for r in statistics.econtrol_monthly(lines_df(spark, STATISTICS_FILE)).collect()
    }
    jan, feb, mar = dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)
    assert got[(jan, "Biomasse")] == 250.5 and got[(jan, "Wasserkraft")] == 3000.5
    assert got[(jan, "PV")] == 40.0 and got[(jan, "Wind")] == 700.0
    assert got[(feb, "Biomasse")] is None and got[(feb, "Wind")] is None and got[(feb, "PV")] == 0.0
    assert got[(mar, "Wasserkraft")] == 15.0 and got[(mar, "PV")] is None
    assert dt.date(2019, 12, 1) not in {m for m, _ in got}
    assert len(got) == 12


def test_header_is_found_by_its_first_cell(spark):
    shifted = lines_df(spark, ["extra title;;;;;;"] + STATISTICS_FILE)
    cells = scan_statistics_cells(shifted)
    assert cells.where("column_name = 'KalBioG' AND line_no = 15").head()["cell"] == "50,25"


def test_statistics_cells_short_lines_and_first_name_wins(spark):
    lines = STATISTICS_FILE[:13] + ["2020-05-01;1"]
    cells = {(r["column_name"]): r["cell"] for r in scan_statistics_cells(lines_df(spark, lines)).collect()}
    assert cells["Hydr_"] == "1" and cells["PV_"] is None and cells["Gliederung1Gliederung2"] == "2020-05-01"
    dup = STATISTICS_FILE[:4] + ["Gliederung1;B;Gliederung1", "x;y;x"] + STATISTICS_FILE[6:13] + ["1;2;3"]
    names = [r["column_name"] for r in scan_statistics_cells(lines_df(spark, dup)).collect()]
    assert sorted(names) == ["By", "Gliederung1x"]


def test_validation_report(spark):
    r = statistics.validate_statistics_files(lines_df(spark, STATISTICS_FILE)).head()
    assert r["header_ok"] and r["data_lines"] == 5 and r["bad_month_lines"] == 1
    assert r["bad_cells"] == 2 and r["repeated_months"] == 1


def test_validation_counts_the_lines_of_a_file_without_header(spark):
    r = statistics.validate_statistics_files(lines_df(spark, [""] * 13 + ["2020-01-01;5", "2020-02-01;6"])).head()
    assert tuple(r)[1:] == (False, 2, 2, 0, 0)


def test_each_body_is_judged_by_its_whole_text(spark):
    # Made-up bodies: valid ones of any shape, and good documents that are cut off or have something behind them.
    good = json.dumps({"ResponseData": {"ValueRows": [realized_row("02:00", list(range(13)))]}})
    bodies = {
        good: None, f" {good}\n": None, good.replace('"val": 0', '"val": 0, "val": 1'): None,
        good.replace('"TF"', '"TF": "x", "TF"'): None, good[:-1] + ', "more": [{}]}': None,
        good + "]": "bad_json", good + "] junk": "bad_json", good + "} junk": "bad_json", good + " " + good: "bad_json", good[:-1]: "bad_json", good[:-2]: "bad_json",
        '{"ResponseData":"maintenance"}': "no_rows", "[]": "no_rows", "7": "no_rows", "null": "no_rows", "{}": "no_rows",
        '{"ResponseData":{"ValueRows":[]}} x': "bad_json", '{"a"': "bad_json", "": "bad_json", "<html>": "bad_json",
    }
    rows = [response(i, "realized", dt.date(2020, 1, 1), body) for i, body in enumerate(bodies)]
    responses = spark.createDataFrame(rows, SCHEMA)
    got = {r["response_id"]: r["reason"] for r in grid.quarantine_bad_responses(responses).collect()}
    assert {body: got.get(i) for i, body in enumerate(bodies)} == bodies
    assert value_rows(responses).count() == 5


def test_value_rows_without_a_vector_and_by_field_name(spark):
    # Made-up rows: one without V, one whose value field comes second.
    rows = [{"DF": "01.01.2020", "TF": "01:00"}, {"DF": "01.01.2020", "TF": "02:00", "V": [{"flag": 5, "val": 7}, {"flag": 6}]}]
    responses = spark.createDataFrame([response(1, "forecast", dt.date(2020, 1, 1), rows)], SCHEMA)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert [(r["n_values"], r["values"]) for r in value_rows(responses).collect()] == [(0, []), (2, [5.0, 6.0])]
            assert [r["values"] for r in value_rows(responses, value_field="val").collect()] == [[], [7.0, None]]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def response(rid, feed, day, rows, zone="AT", fetched=None):
    body = rows if isinstance(rows, str) or rows is None else json.dumps({"ResponseData": {"ValueRows": rows}})
    return (rid, zone, feed, day, fetched or dt.datetime(2020, 10, 26, 8), body)


SCHEMA = "response_id bigint, zone string, feed string, day date, fetched_at timestamp_ntz, body string"


def realized_row(tf, values, df="25.10.2020"):
    return {"DF": df, "TF": tf, "V": [{"val": v} for v in values]}


def test_grid_monthly_fixture(spark):
    day = dt.date(2020, 10, 25)
    realized = [realized_row("02:00", [None, 7, 10, 500, 50, 5, 1, 100, 200, 300, 1, 2, None])]
    # Made-up forecast rows: a repeated clock-change hour and a bad time.
    forecast = [
        {"DF": "25.10.2020", "TF": "02:00", "V": [{"val": 900}, {"val": 80}, {"val": 20, "flag": False}]},
        {"DF": "25.10.2020", "TF": "02:00", "V": [{"val": 900}, {"val": 80}, {"val": 5, "flag": True}]},
        {"DF": "25.10.2020", "TF": "bad", "V": [{"val": 900}, {"val": 80}, {"val": 1000}]},
    ]
    df = spark.createDataFrame([response(1, "realized", day, realized), response(2, "forecast", day, forecast)], SCHEMA)
    got = {r["technology"]: r["value"] for r in grid.apg_monthly(df).collect()}
    assert got == {"Biomasse": 13.0 / 1e6, "Wasserkraft": 600.0 / 1e6, "PV": 25.0 / 1e6, "Wind": None}


def test_quarantine_reasons(spark):
    day = dt.date(2021, 3, 28)
    good = [realized_row("02:00", list(range(13)), "28.03.2021")]
    # Made-up responses: a good one, a null body, a deliberately cut-off body,
    # no value rows, a 12-value vector, an unparseable hour, a good forecast.
    rows = [
        response(1, "realized", day, good),
        response(2, "realized", day, None),
        response(3, "realized", day, '{"ResponseData": {"ValueRows": [{"DF": "28.03.2021"'),
        response(4, "realized", day, []),
        response(5, "realized", day, [realized_row("02:00", list(range(12)), "28.03.2021")]),
        response(6, "realized", day, [realized_row("24:00", list(range(13)), "28.03.2021")]),
        response(7, "forecast", day, [realized_row("01:00", [1, 2, 3], "28.03.2021")]),
    ]
    got = {r["response_id"]: r["reason"] for r in grid.quarantine_bad_responses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {2: "null_body", 3: "bad_json", 4: "no_rows", 5: "bad_length", 6: "bad_time"}


def test_unit_energy_fixture(spark):
    ts = dt.datetime
    rows = [
        (ts(2020, 3, 1, 0, 0), "AT CTY", "Hydro Water Reservoir", 400.0),
        (ts(2020, 3, 1, 0, 15), "AT CTY", "Hydro Water Reservoir", 440.0),
        (ts(2020, 3, 1, 0, 0), "AT CTY", "Hydro Pumped Storage", 160.0),
        (ts(2020, 3, 1, 0, 0), "AT CTY", "Solar", 8.0),
        (ts(2020, 3, 1, 0, 15), "AT CTY", "Solar", None),
        (ts(2020, 3, 1, 0, 0), "AT CTY", "Wind Onshore", 100.0),
        (ts(2020, 3, 1, 0, 0), "AT CTY", "Wind Offshore", 999.0),
        (ts(2020, 3, 1, 0, 0), "AT CTY", "Biomass", 20.0),
        (ts(2020, 3, 1, 0, 0), "DE CTY", "Biomass", 999.0),
    ]
    df = spark.createDataFrame(rows, "date_time timestamp_ntz, area_name string, production_type string, actual_generation_output double")
    at = units.technology_energy(units.monthly_energy(df)).where("area_name = 'AT CTY'")
    got = {r["technology"]: r["energy_mwh"] for r in at.collect()}
    assert got["Biomasse"] == 5.0 and got["Wasserkraft"] == 250.0 and got["PV"] is None and got["Wind"] == 25.0
    assert got["Wind Offshore"] == 249.75


def test_latest_release_per_region(spark):
    # Made-up file names: two regions with several releases, one name outside the pattern.
    names = [
        "el_dataset_mn_r1_202112.csv", "el_dataset_mn_r1_202202.csv", "el_dataset_mn_r1_202201.csv",
        "el_dataset_mn_r_2_202001.csv", "el_dataset_mn_r_2_201912.csv", "notes.csv",
    ]
    frames = [lines_df(spark, STATISTICS_FILE, name=n, offset=0) for n in names]
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    got = statistics.latest_release_per_region(lines)
    files = {(r["region"], r["file_name"]) for r in got.select("region", "file_name").distinct().collect()}
    assert files == {("r1", "el_dataset_mn_r1_202202.csv"), ("r_2", "el_dataset_mn_r_2_202001.csv")}
    assert got.count() == 2 * len(STATISTICS_FILE)
