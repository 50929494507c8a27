"""Raw files load as they are: odd text, column orders, empty files. All contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gridtrack.sources import files

HEADERS = [header for header, _, _ in files.READING_FILE_COLUMNS]


def test_statistics_lines_keep_their_text(spark, scratch):
    for name, text in {"a b.csv": b"x;\r\n\n y \n\n", "c.csv": "ü".encode(), "none.csv": b""}.items():
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(text)
    got = sorted(map(tuple, files.load_statistics_files(spark, scratch).collect()))
    assert got == [("a b.csv", 1, "x;\r"), ("a b.csv", 2, ""), ("a b.csv", 3, " y "), ("a b.csv", 4, ""), ("c.csv", 1, "ü")]


def test_responses_are_kept_whatever_they_hold(spark, scratch):
    bodies = {1: '{"ResponseData": {}}\n', 2: '{"cut', 3: "", 4: " \r\n"}
    for i, body in bodies.items():
        with open(f"{scratch}/{i}.json", "wb") as out:
            out.write(body.encode())
    day, at = dt.date(2020, 3, 29), dt.datetime(2020, 3, 29, 2, 30)
    listing = spark.createDataFrame(
        [(f"{i}.json", i, "AT", "realized", day, at) for i in bodies],
        "file_name string, response_id bigint, zone string, feed string, day date, fetched_at timestamp_ntz",
    )
    got = files.load_response_files(spark, scratch, listing).collect()
    assert {r["response_id"]: r["body"] for r in got} == bodies and {r["fetched_at"] for r in got} == {at}


def test_reading_columns_are_found_by_name(spark, scratch):
    # 02:30 does not exist on that day in the session's zone; it is a label and stays.
    row = dict.fromkeys(HEADERS, "") | {"DateTime": "2020-03-29 02:30:00", "UnitCode": "u1", "UnitName": '" a\t""b"" "', "MapCode": '""', "ActualGenerationOutput": "1.5"}
    for name, order in {"2020_03.csv": HEADERS, "2020_04 +.csv": ["Other", *reversed(HEADERS)], "2020_05.csv": [*(f"Other{i}" for i in range(40)), *HEADERS]}.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write("\t".join(order) + "\n" + ("\t".join(row.get(h, "z") for h in order) + "\n") * 2)
    got = files.load_reading_files(spark, scratch).collect()
    assert sorted(r["source_file"] for r in got) == ["2020_03.csv"] * 2 + ["2020_04 +.csv"] * 2 + ["2020_05.csv"] * 2
    for r in got:
        assert (r["date_time"], r["unit_code"], r["unit_name"]) == (dt.datetime(2020, 3, 29, 2, 30), "u1", ' a\t"b" ')
        assert (r["map_code"], r["area_name"], r["actual_generation_output"], r["actual_consumption"]) == ("", None, 1.5, None)


def test_an_unknown_header_is_an_error_that_names_the_file(spark, scratch):
    for name, unit in {"2020_03.csv": "UnitCode", "2020_04.csv": "Unit"}.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write(f"DateTime\t{unit}\n2020-03-01 00:00:00\tu1\n")
    with pytest.raises(ValueError, match=r"2020_04\.csv.*UnitCode"):
        files.load_reading_files(spark, scratch)


def test_readings_are_parsed_in_one_scan(spark, scratch):
    with open(f"{scratch}/2020_03.csv", "w") as out:
        out.write("DateTime\tUnitCode\n2020-03-01 00:00:00\tu1\n")
    plan = files.load_reading_files(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_readings_are_not_shuffled(spark, scratch):
    for name, order in {"2020_03.csv": "DateTime\tUnitCode", "2020_04.csv": "UnitCode\tDateTime"}.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write(f"{order}\n")
    plan = files.load_reading_files(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "hashpartitioning" not in plan


def test_cache_files_are_read_by_name_and_written_back(spark, scratch):
    contents = {
        "A B/2019-realized-data-apg.csv": "Wind,datetime,Sonstige Erneuerbare,Other\n1.5,2019-03-31T02:30:00Z,NA,x\n,NA,2,x\n1.5,2019-03-31T02:30:00Z,NA,x\n",
        "Ö/2020-forecast-data-apg.csv": "datetime,Gesamt,Wind,PV\r\n2020-01-01T00:00:00Z,7,8,9\r\n",
    }
    for name, text in contents.items():
        os.makedirs(os.path.dirname(f"{scratch}/raw/{name}"))
        with open(f"{scratch}/raw/{name}", "w", newline="") as out:
            out.write(text)
    columns = ("zone", "feed", "year", "datetime", "gesamt", "wind", "pv", "sonstige_erneuerbare", "gas")
    # 02:30 does not exist on that day in the session's zone; it is a label and stays.
    hour = ("A B", "realized", 2019, dt.datetime(2019, 3, 31, 2, 30), None, 1.5, None, None, None)
    want = [hour, hour, ("A B", "realized", 2019, None, None, None, None, 2.0, None), ("Ö", "forecast", 2020, dt.datetime(2020, 1, 1), 7.0, 8.0, 9.0, None, None)]
    loaded = files.load_cache_files(spark, f"{scratch}/raw")
    files.write_cache_files(loaded, f"{scratch}/written")
    for rows in (loaded, files.load_cache_files(spark, f"{scratch}/written")):
        assert sorted(map(tuple, rows.select(*columns).collect()), key=str) == sorted(want, key=str)


def test_names_of_cache_files_are_parsed_once_for_each_file(spark, scratch):
    os.makedirs(f"{scratch}/AT")
    with open(f"{scratch}/AT/2019-realized-data-apg.csv", "w") as out:
        out.write("datetime,Wind\n2019-01-01T00:00:00Z,1\n")
    plan = files.load_cache_files(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    for_rows, for_files = plan.split("BroadcastExchange")
    assert "regexp_extract" in for_files and "regexp_extract" not in for_rows


def test_rows_of_cache_files_with_other_names_are_an_error(spark, scratch):
    os.makedirs(f"{scratch}/AT")
    for name, rows in {"2019-realized-data-apg.csv": "2019-01-01T00:00:00Z\n", "notes.csv": ""}.items():
        with open(f"{scratch}/AT/{name}", "w") as out:
            out.write(f"datetime\n{rows}")
    assert [(r["zone"], r["feed"], r["year"]) for r in files.load_cache_files(spark, scratch).collect()] == [("AT", "realized", 2019)]
    for name in ("2019.csv", "2019--data-apg.csv"):
        os.makedirs(f"{scratch}/{name}/AT")
        with open(f"{scratch}/{name}/AT/{name}", "w") as out:
            out.write("datetime\n2019-01-01T00:00:00Z\n")
        with pytest.raises(Exception, match=f"{name} is not named"):
            files.load_cache_files(spark, f"{scratch}/{name}").collect()
