"""Row-set comparison of a Spark DataFrame with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("unit_generation", "grid_responses", "statistics_lines", "technology_targets", "control_zones")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(v):
    if v is None:
        return (0,)
    if isinstance(v, tuple):
        return (1, tuple(_sort_key(x) for x in v))
    return (1, v)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(df, con, sql: str, rel: float = 1e-9) -> tuple[list, list]:
    """Rows only in Spark and rows only in DuckDB; doubles match within a relative ``rel``.

    Both sides are sorted on all columns and compared row by row, so values
    that differ only in summation order still pair up.
    """
    cols = df.columns
    got = [tuple(_plain(r[c]) for c in cols) for r in df.collect()]
    rel_ = con.sql(sql)
    idx = [rel_.columns.index(c) for c in cols]
    want = [tuple(_plain(row[i]) for i in idx) for row in rel_.fetchall()]
    got.sort(key=lambda r: tuple(_sort_key(v) for v in r))
    want.sort(key=lambda r: tuple(_sort_key(v) for v in r))
    if len(got) != len(want):
        gs, ws = set(got), set(want)
        return [r for r in got if r not in ws][:5] or got[:1], [r for r in want if r not in gs][:5] or want[:1]
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    return [g for g, _ in bad], [w for _, w in bad]
