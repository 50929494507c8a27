"""Scalar parsing, recoding, the two sums and the windows, on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtrack.functions import (
    first_fields, parse_date, parse_day_time, parse_number,
)
from gridtrack.operators.aggregate import lenient_sum, strict_sum
from gridtrack.operators.timeseries import interpolate, trailing_sum, with_position


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_number_good(spark):
    got = col_values(spark, ["1,5", " 2,5 ", "1.234", "1e3", "-3", "+.5", "7.", "2,5E-1", "\r4,0\r"], parse_number)
    assert got == [1.5, 2.5, 1.234, 1000.0, -3.0, 0.5, 7.0, 0.25, 4.0]


def test_parse_number_bad(spark):
    got = col_values(spark, ["1.234,5", "1,2,3", "-", "NA", "", "NaN", "1d", "Infinity", None, "1 000"], parse_number)
    assert got == [None] * 10


def test_parse_date(spark):
    got = col_values(
        spark,
        ["2020-01-01", "2020-1-1", "2020/1/1", "2020.1.1", "20200101", " 2021/9/1 ", "2020-02-30", "x", "2020-1/1", None],
        parse_date,
    )
    d = dt.date(2020, 1, 1)
    assert got == [d, d, d, d, d, dt.date(2021, 9, 1), None, None, None, None]


def test_parse_day_time_is_wall_clock(spark):
    rows = [("28.03.2021", "02:00"), ("1.2.2020", "7:05"), ("25.10.2020", "24:00"), ("25.10.2020", ""),
            ("25.10.2020", "bad"), ("31.02.2020", "01:00"), (None, "01:00"), ("25.10.2020", "12:60")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(parse_day_time(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2021, 3, 28, 2, 0), dt.datetime(2020, 2, 1, 7, 5)] + [None] * 6


def test_first_fields_by_position(spark):
    # Made-up value vectors: a flag after the value, a JSON null, a flag first.
    body = '[{"val": 20, "flag": false}, {"val": null}, {"flag": true, "val": 5}, {"x": 1e3}]'
    df = spark.createDataFrame([(body,)], "b string").select(
        F.from_json("b", "array<map<string,string>>").alias("v")
    )
    assert df.select(first_fields(F.col("v"))).head()[0] == [20.0, None, None, 1000.0]


def test_strict_and_lenient_sums(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None), ("c", 2.0), ("c", 3.0)], "k string, v double")
    got = {r["k"]: (r["s"], r["l"]) for r in df.groupBy("k").agg(strict_sum("v").alias("s"), lenient_sum("v").alias("l")).collect()}
    assert got == {"a": (None, 1.0), "b": (None, 0.0), "c": (5.0, 5.0)}


def monthly(spark, values, key="s"):
    rows = [(key, dt.date(2000 + i // 12, i % 12 + 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, month date, value double")


def test_trailing_sum_counts_rows(spark):
    got = [r["value"] for r in trailing_sum(monthly(spark, [float(i) for i in range(1, 15)]), ["k"]).orderBy("month").collect()]
    assert got == [None] * 11 + [78.0, 90.0, 102.0]
    ones = [1.0] * 26
    ones[12] = None
    got = [r["value"] for r in trailing_sum(monthly(spark, ones), ["k"]).orderBy("month").collect()]
    assert [i for i, v in enumerate(got) if v is not None] == [11, 24, 25] and got[11] == 12.0
    got = [r["value"] for r in trailing_sum(monthly(spark, [1.0] * 11), ["k"]).collect()]
    assert got == [None] * 11


def test_trailing_sum_series_are_independent(spark):
    a = monthly(spark, [1.0] * 14, "a")
    b = monthly(spark, [2.0] * 3, "b")
    alone = trailing_sum(a, ["k"]).collect()
    together = trailing_sum(a.unionByName(b), ["k"]).where(F.col("k") == "a").collect()
    assert sorted(alone) == sorted(together)


def test_interpolate_fills_interior_gaps_only(spark):
    values = [None, 0.0, None, None, 9.0, None, None, None, 1.0, None]
    got = [r["value"] for r in interpolate(monthly(spark, values), ["k"], max_gap=2).orderBy("month").collect()]
    assert got == [None, 0.0, 3.0, 6.0, 9.0, None, None, None, 1.0, None]
    got = [r["value"] for r in interpolate(monthly(spark, values), ["k"], max_gap=3).orderBy("month").collect()]
    assert got[5:8] == [7.0, 5.0, 3.0]


def test_with_position_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("x"))
    got = with_position(df, [F.col("x")]).collect()
    assert sorted((r["position"], r["x"]) for r in got) == [(i + 1, i) for i in range(1000)]


@pytest.mark.parametrize("increment,baseline,expected", [(10.0, 7.0, (7.0, 7.839695, 17.0))])
def test_target_path_closed_form(spark, increment, baseline, expected):
    from gridtrack.operators.targets import target_path

    rows = [("f", dt.date(2020, m, 1), "Wind", baseline * 1e6 / 12) for m in range(1, 13)]
    m = spark.createDataFrame(rows, "file_name string, month date, technology string, value double")
    targets = spark.createDataFrame([("Wind", increment)], "technology string, increment_twh double")
    got = {r["month"]: r["value"] for r in target_path(m, targets, ["file_name"]).collect()}
    assert len(got) == 132
    assert got[dt.date(2020, 1, 1)] == pytest.approx(expected[0])
    assert round(got[dt.date(2020, 12, 1)], 6) == expected[1]
    assert got[dt.date(2030, 12, 1)] == pytest.approx(expected[2])


def test_target_path_edge_cases(spark):
    from gridtrack.operators.targets import target_path

    rows = [("nulls", dt.date(2020, 3, 1), "PV", None), ("other", dt.date(2019, 3, 1), "PV", 5.0)]
    m = spark.createDataFrame(rows, "file_name string, month date, technology string, value double")
    targets = spark.createDataFrame([("PV", 11.0)], "technology string, increment_twh double")
    out = target_path(m, targets, ["file_name"])
    nulls = {r["month"]: r["value"] for r in out.where("file_name = 'nulls'").collect()}
    assert nulls[dt.date(2020, 1, 1)] == 0.0 and nulls[dt.date(2030, 12, 1)] == pytest.approx(11.0)
    other = [r["value"] for r in out.where("file_name = 'other'").collect()]
    assert len(other) == 132 and set(other) == {None}


def test_every_series_meets_every_technology_of_a_large_target_table(spark):
    from gridtrack.operators.targets import with_technologies

    series = spark.createDataFrame([("s",), ("t",)], "file_name string")
    many = spark.range(300).selectExpr("CAST(id AS STRING) AS technology", "1.0D AS increment_twh")
    assert with_technologies(series, many).distinct().count() == 600


def test_positions_are_complete_over_many_partitions(spark):
    from gridtrack.operators.timeseries import with_position

    # 1,200 files of 300 rows, most of them in a few long-named ones, so that sampled cuts vary.
    rows = spark.range(360_000).selectExpr("concat('file', id % 1200, repeat('x', int(id % 7) * 20)) AS f", "id")
    got = with_position(rows.repartition(13), [F.col("f"), F.col("id")])
    n, low, high, different = got.agg(F.count("*"), F.min("position"), F.max("position"), F.countDistinct("position")).head()
    assert (n, low, high, different) == (360_000, 1, 360_000, 360_000)
