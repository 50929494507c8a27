"""Monthly statistics files landed as one row per text line.

A file is ``;``-separated with decimal commas. Its column names are the cells of
two header lines pasted per position, found by the first one's first cell.
Spark's CSV reader exposes neither line numbers nor two-line headers, so files
are read from the line table: the header is computed once per file and joined
to the file's lines, then every line is split into trimmed cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.text import trim_space

_FILE_NAME = r"^el_dataset_mn_(.+)_([0-9]{6})\.csv$"


def file_parts(file_name: Column) -> tuple[Column, Column]:
    """Region and release (``yyyymm``) of ``el_dataset_mn_<region>_<yyyymm>.csv``."""
    region = F.nullif(F.regexp_extract(file_name, _FILE_NAME, 1), F.lit(""))
    release = F.nullif(F.regexp_extract(file_name, _FILE_NAME, 2), F.lit(""))
    return region, release


def _cells(line: Column) -> Column:
    """The trimmed cells of a line. A quoted cell may hold semicolons, and a doubled quote stands for one."""
    quoted = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(r';(\s*"(?:[^"]++|"")*+"[^;]*|[^;]*)'))
    plain = F.transform(F.split(line, ";", -1), trim_space)
    return F.when(F.contains(line, F.lit('"')), F.transform(quoted, lambda c: _unquoted(trim_space(c)))).otherwise(plain)


def _unquoted(cell: Column) -> Column:
    inner = F.regexp_extract(cell, r'(?s)^"(.*)"$', 1)
    return F.when(cell.rlike(r'(?s)^".*"$'), trim_space(F.replace(inner, F.lit('""'), F.lit('"')))).otherwise(cell)


def statistics_header(lines: DataFrame) -> DataFrame:
    """One row per file with a header: ``header_line`` and ``names``, a map from column name to 0-based cell position.

    The first header line is the first one whose first cell is
    ``STATISTICS_HEADER_CELL``, the second the line after it. Names are the
    cells of both pasted per position; where a name repeats, its first position wins.
    """
    starts = (
        lines.where(_unquoted(trim_space(F.substring_index("line", ";", 1))) == config.STATISTICS_HEADER_CELL)
        .groupBy("file_name").agg(F.min("line_no").alias("header_line"))
    )

    def header_cells(line_no: Column) -> Column:
        # The largest of the line's cell arrays (one line normally). Collecting
        # first keeps this a hash aggregate; ``max`` over an array would sort.
        return F.array_max(F.collect_list(F.when(F.col("line_no") == line_no, _cells(F.col("line")))))

    start = F.col("header_line")
    per_file = (
        lines.select("file_name", "line_no", "line").join(starts, "file_name").where(F.col("line_no").between(start, start + 1))
        .groupBy("file_name", "header_line").agg(header_cells(start).alias("a"), header_cells(start + 1).alias("b"))
    )
    pasted = F.zip_with(
        F.coalesce("a", F.array().cast("array<string>")),
        F.coalesce("b", F.array().cast("array<string>")),
        lambda x, y: F.concat(F.coalesce(x, F.lit("")), F.coalesce(y, F.lit(""))),
    )
    entries = F.transform(pasted, lambda name, i: F.struct(name.alias("key"), i.alias("value")))
    first_wins = F.filter(entries, lambda e: F.array_position(pasted, e["key"]) == e["value"] + 1)
    return per_file.select("file_name", "header_line", F.map_from_entries(first_wins).alias("names"))


def statistics_data_lines(lines: DataFrame, headerless: bool = False) -> DataFrame:
    """Data lines (not blank) of every file with their trimmed ``cells`` and the file's ``names``.

    Data starts a fixed number of lines below the first header line. Files
    without a header are left out; with ``headerless`` they are kept, their data
    taken to start where it does in files with the usual header, with null ``names``.
    """
    # The header side has one small row per file, so adaptive execution turns
    # this into a broadcast join once its measured size allows.
    joined = lines.where(trim_space(F.col("line")) != "").join(
        statistics_header(lines), "file_name", "left" if headerless else "inner"
    )
    first = F.coalesce("header_line", F.lit(config.STATISTICS_HEADER_LINE)) + config.STATISTICS_DATA_OFFSET
    return joined.where(F.col("line_no") >= first).select("file_name", "line_no", _cells(F.col("line")).alias("cells"), "names")


def scan_statistics_cells(lines: DataFrame) -> DataFrame:
    """Long form of every file: one row per (file_name, data line, column).

    ``cell`` is the trimmed text at the column's position, NULL when the line
    has fewer cells; an empty cell stays the empty string. Repeated lines keep
    their own rows.
    """
    return statistics_data_lines(lines).select(
        "file_name", "line_no", F.explode("names").alias("column_name", "pos"), "cells"
    ).select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        "column_name",
        F.get(F.col("cells"), F.col("pos")).alias("cell"),
    )


def statistics_columns(
    lines: DataFrame,
    columns: Sequence[str],
    headerless: bool = False,
) -> DataFrame:
    """Wide form: one row per data line with one text column per requested name.

    A name the file lacks gives NULL. This reads each line once and never
    multiplies rows, which is what the monthly parsers need.
    """
    return statistics_data_lines(lines, headerless).select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[
            F.get(F.col("cells"), F.try_element_at(F.col("names"), F.lit(name))).alias(name)
            for name in columns
        ],
    )
