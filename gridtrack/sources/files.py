"""Raw files as they are downloaded, loaded as the tables that the jobs read.

Files are found below a folder and keep their text as it is. Their order and
number do not matter, and adding one never changes another's rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrack import config

#: Columns of the per-unit reading files: header name, table column and type, in table order.
READING_FILE_COLUMNS = (
    ("DateTime", "date_time", "timestamp_ntz"), ("ResolutionCode", "resolution_code", "string"),
    ("AreaCode", "area_code", "string"), ("AreaTypeCode", "area_type_code", "string"),
    ("AreaName", "area_name", "string"), ("MapCode", "map_code", "string"), ("UnitCode", "unit_code", "string"),
    ("UnitName", "unit_name", "string"), ("ProductionType", "production_type", "string"),
    ("ActualGenerationOutput", "actual_generation_output", "double"), ("ActualConsumption", "actual_consumption", "double"),
    ("InstalledGenCapacity", "installed_gen_capacity", "double"), ("UpdateTime", "update_time", "timestamp_ntz"),
)

# What the CSV reader gives for a quoted empty cell, to tell it from an absent one.
_QUOTED_EMPTY = "\0"


def _whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's name and text. These files are small: one day or one release each."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select(F.substring_index("path", "/", -1).alias("file_name"), F.col("content").cast("string").alias("text"))


def load_statistics_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the statistics files below ``folder``: file_name, line_no (from 1) and line.

    Only a line feed ends a line, so carriage returns stay; empty lines count
    and are empty text. An empty file has no lines.
    """
    # What follows the last line feed is a line only if there is something.
    lines = F.split(F.regexp_replace("text", r"\n\z", ""), "\n", -1)
    numbered = _whole_files(spark, folder).select("file_name", F.posexplode(lines).alias("at", "line"))
    return numbered.select("file_name", (F.col("at") + 1).alias("line_no"), "line")


def load_response_files(spark: SparkSession, folder: str, listing: DataFrame) -> DataFrame:
    """The response files below ``folder`` as landed responses, whatever they hold.

    ``listing`` says what was requested: file_name, response_id, zone, feed, day
    and fetched_at. ``body`` is the file's whole text, broken documents
    included; a listed file that is empty or was never written gives empty text.
    """
    found = listing.join(_whole_files(spark, folder), "file_name", "left")
    return found.select("response_id", "zone", "feed", "day", "fetched_at", F.coalesce("text", F.lit("")).alias("body"))


def _headers(spark: SparkSession, folder: str, sep: str, needed: Sequence[str], **options: str | bool) -> dict[str, list[str]]:
    """The column names in the first line of each file below ``folder``, by path.

    Only the start of each file is read. The result has one entry per file, like
    the listing that any read of the folder needs. A file whose first line lacks
    one of the ``needed`` names is an error.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1)
                return

    # In a session of its own, so that each task gets one piece of one file: small files are not put together.
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", str(1 << 40))
    lines = session.read.options(**options).text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    found = lines.mapInArrow(first, lines.schema).where("start = 0").collect()
    headers = {r["path"]: [name.strip('"') for name in r["value"].removeprefix("\ufeff").rstrip("\r").split(sep)] for r in found}
    for path, names in headers.items():
        if absent := [name for name in needed if name not in names]:
            raise ValueError(f"{path}: the header line has no column {', '.join(absent)}")
    return headers


def _columns_by_name(
    spark: SparkSession, folder: str, sep: str, columns: Sequence[tuple[str, str, str]], needed: Sequence[str],
    of_path: Sequence[Column] = (), **options: str | bool,
) -> DataFrame:
    """Delimited files below ``folder``, each with a header line, whose columns may stand in any order.

    ``columns`` are (header name, column, type); those a file lacks are NULL, and
    others are ignored. An empty cell is NULL, a quoted empty one is empty text.
    Adds ``path``, the columns of partition folders and those of ``of_path``, which are
    made from ``path`` once for each file, not for each row. Each file is parsed once.
    """
    headers = _headers(spark, folder, sep, needed, **options)
    cells = [f"c{i}" for i in range(max(map(len, headers.values()), default=1))]
    raw = spark.read.options(**options).csv(
        folder, ", ".join(f"{c} string" for c in cells), sep=sep, header=True, quote='"', escape='"', nullValue="", emptyValue=_QUOTED_EMPTY,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    rows = raw.select(
        *[c for c in raw.columns if c not in cells], F.col("_metadata.file_path").alias("path"),
        F.array(*[F.when(F.col(c) == _QUOTED_EMPTY, "").otherwise(F.col(c)) for c in cells]).alias("cells"),
    )
    places = [(path, [names.index(name) if name in names else -1 for name, _, _ in columns]) for path, names in headers.items()]
    places = spark.createDataFrame(places, "path string, places array<int>").select("path", "places", *of_path)
    value = [F.when(F.col("places")[i] >= 0, F.get("cells", F.col("places")[i])) for i in range(len(columns))]
    # One row for each file, from the headers above: sent to the tasks, so that the data are not shuffled.
    return rows.join(F.broadcast(places), "path").select(
        "path", *[c for c in rows.columns if c not in ("path", "cells")], *places.columns[2:],
        *[v.cast(kind).alias(column) for v, (_, column, kind) in zip(value, columns)],
    )


def load_reading_files(spark: SparkSession, folder: str) -> DataFrame:
    """The tab-separated per-unit reading files below ``folder`` as the readings table.

    Each file starts with a header line; columns are found by its names, so
    their order may differ between files, and others, however many, are ignored.
    A header without DateTime or UnitCode is an error that names the file. An
    empty cell is NULL, a quoted empty one is empty text. ``source_file`` is the
    file's name, or that of the folder ``source_file=...`` it lies in when a
    month is stored as several files.
    """
    rows = _columns_by_name(spark, folder, "\t", READING_FILE_COLUMNS, ("DateTime", "UnitCode"))
    name = F.col("source_file").cast("string") if "source_file" in rows.columns else _unescaped(F.substring_index("path", "/", -1))
    return rows.select(*[column for _, column, _ in READING_FILE_COLUMNS], name.alias("source_file"))


def _unescaped(name: Column) -> Column:
    """A file or folder name from a path; ``+`` is a plain sign there."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def load_cache_files(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly CSV files of hourly grid values below ``folder`` as hourly rows: zone, feed, year, datetime and fuels.

    A file, or a folder of its parts, is named ``<year>-<feed>-data-apg.csv`` and
    lies in a folder named like its zone; both may be partition folders as
    :func:`write_cache_files` makes them. Columns are found by the names in the
    header line, in any order; fuels a file lacks are NULL, as are empty cells and
    ``NA``. Times such as ``2019-01-31T23:00:00Z`` are wall-clock labels: nothing is
    shifted. Files of other names are an error.
    """
    fuels = [(fuel, config.fuel_column(fuel), "string") for fuel in dict.fromkeys(config.FORECAST_FUELS + config.REALIZED_FUELS)]

    def part(i: int) -> Column:
        return F.nullif(_unescaped(F.regexp_extract("path", r"([^/]*)/(?:file=)?([0-9]+)-([^/]*)-data-apg\.csv(?:/[^/]*)?$", i)), F.lit(""))

    zone = F.when(part(1).startswith("zone="), _unescaped(F.substr(part(1), F.lit(6)))).otherwise(part(1))
    rows = _columns_by_name(
        spark, folder, ",", [("datetime", "datetime", "string"), *fuels], ("datetime",),
        of_path=[zone.alias("zone"), part(3).alias("feed"), part(2).alias("year")], recursiveFileLookup=True,
    )

    def named(column: str) -> Column:
        return F.coalesce(column, F.raise_error(F.concat("path", F.lit(" is not named <year>-<feed>-data-apg.csv"))).cast("string"))

    return rows.select(
        named("zone").alias("zone"), named("feed").alias("feed"), named("year").cast("int").alias("year"),
        F.rtrim("datetime", F.lit("Z")).try_cast("timestamp_ntz").alias("datetime"),
        *[F.col(c).try_cast("double").alias(c) for c in config.ALL_FUEL_COLUMNS],
    )


def write_cache_files(rows: DataFrame, folder: str) -> None:
    """Write hourly rows (zone, feed, year, datetime and fuels) as CSV files that :func:`load_cache_files` reads.

    Each zone, feed and year gets a folder of its own below ``folder``, which must be new.
    """
    name = F.concat_ws("-", "year", "feed", F.lit("data-apg.csv"))
    time = F.concat(F.replace(F.col("datetime").cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))
    for feed, fuels in ((config.REALIZED, config.REALIZED_FUELS), (config.FORECAST, config.FORECAST_FUELS)):
        columns = [F.col(config.fuel_column(fuel)).alias(fuel) for fuel in fuels]
        chosen = rows.where(F.col("feed") == feed).select("zone", name.alias("file"), time.alias("datetime"), *columns)
        chosen.repartition("zone", "file").write.mode("append").partitionBy("zone", "file").csv(folder, header=True, nullValue="NA")
