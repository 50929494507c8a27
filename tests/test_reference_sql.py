"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from gridtrack import catalog
from tests.compare import compare, duck
from tests.conftest import data_dir

# Each job ``name`` with reference SQL has it beside it as ``NAME_SQL``.
JOBS_WITH_SQL = sorted(
    name[: -len("_SQL")].lower() for name in vars(catalog) if name.endswith("_SQL") and name.isupper()
)
FOLDERS = ["sf0.01", "odd"]


def folder_path(name: str) -> str:
    inside = os.path.join(data_dir(), name)
    return inside if os.path.isdir(inside) else os.path.join(os.path.dirname(data_dir().rstrip("/")), name)


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    path = folder_path(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path, duck(path)


def test_every_sql_names_a_job():
    assert JOBS_WITH_SQL and all(callable(getattr(catalog, n, None)) for n in JOBS_WITH_SQL)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql(spark, tables, name):
    path, con = tables
    sql = getattr(catalog, name.upper() + "_SQL")
    spark_only, duck_only = compare(getattr(catalog, name)(spark, path), con, sql)
    assert not spark_only and not duck_only, (list(spark_only)[:3], list(duck_only)[:3])


@pytest.mark.parametrize("name", ["release_revisions", "region_trackers"])
def test_jobs_over_several_regions_match_reference_sql(spark, name):
    # The smaller folders hold one statistics region; sf0.1 holds several.
    path = folder_path("sf0.1")
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    con = duck(path)
    regions = con.sql(
        "SELECT count(DISTINCT regexp_extract(file_name, '^el_dataset_mn_(.+)_([0-9]{6})\\.csv$', 1)) FROM statistics_lines"
    ).fetchall()[0][0]
    assert regions > 1
    spark_only, duck_only = compare(getattr(catalog, name)(spark, path), con, getattr(catalog, name.upper() + "_SQL"))
    assert not spark_only and not duck_only, (list(spark_only)[:3], list(duck_only)[:3])
