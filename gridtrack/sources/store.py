"""Stores the incremental jobs keep: Parquet partitions in versions, with a small manifest.

A stored table is never overwritten. Each write adds a folder with new versions
of the partitions it changes, and one manifest file then makes all of them
current at once. A run stopped anywhere before that leaves the table as it was,
and running it again stores nothing twice. Folders whose names start with ``_``
are hidden from Spark's file listing, so the manifest lives inside the table's
folder.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "_manifest"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """Read the Parquet dataset at ``path`` with ``schema``; an empty typed table when absent."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/{MANIFEST}"


def stored_partitions(spark: SparkSession, root: str, schema: StructType | str, back: int = 0) -> DataFrame:
    """The partitions that the newest manifest file of ``root`` names, or the one ``back`` writes earlier."""
    listed = read_or_empty(spark, manifest_path(root), "at string, " + schema).inputFiles()
    newest = sorted(listed, key=lambda file: file.rsplit("/", 2)[-2], reverse=True)[back : back + 1]
    return spark.read.schema(schema).parquet(*newest) if newest else spark.createDataFrame([], schema)


def record_partitions(spark: SparkSession, root: str, rows: Iterable[tuple], schema: StructType | str, at: str) -> None:
    """Make ``rows`` the partitions of ``root``, with one new manifest file; ``at`` sorts after all earlier ones."""
    spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{manifest_path(root)}/at={at}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, **keys: str | int) -> None:
    """Make ``df`` the whole content of the partition ``keys``, also when it has no rows."""
    part = "/".join(f"{name}={value}" for name, value in keys.items())
    df.drop(*keys).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{part}")


def current_versions(spark: SparkSession, root: str, keys: str, back: int = 0) -> dict[tuple, str]:
    """The current version of each partition of a table kept by :func:`write_versions`.

    ``keys`` are the partition columns with their types. Partitions are months or
    years, so there are as many as the calendar has, not as there are rows.
    """
    return {tuple(r)[:-1]: r["version"] for r in stored_partitions(spark, root, f"{keys}, version string", back).collect()}


def read_versions(spark: SparkSession, root: str, schema: str, keys: str, wanted: Callable[..., bool] | None = None, back: int = 0) -> DataFrame:
    """The current rows of a table kept by :func:`write_versions`, or of the partitions whose keys are ``wanted``.

    ``schema`` includes the keys. Only the folders of current versions are listed
    and read, and no later write changes them. A partition whose folder was
    emptied or deleted has no rows. ``back`` reads the table as it was that many
    writes ago, as far as its folders are still there.
    """
    names = [k.split()[0] for k in keys.split(", ")]
    folders = [
        "/".join([f"version={version}", *(f"{n}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for n, v in zip(names, key))])
        for key, version in current_versions(spark, root, keys, back).items() if wanted is None or wanted(*key)
    ]
    base, columns = root.rstrip("/"), spark.createDataFrame([], schema).columns
    if not folders:
        return spark.createDataFrame([], schema)
    return read_or_empty(spark, f"{base}/{{{','.join(folders)}}}", schema, basePath=base).select(*columns)


def write_versions(df: DataFrame, root: str, keys: str, replaced: Iterable[tuple] = ()) -> None:
    """Make the rows of ``df`` the whole content of each partition they are in; others stay as they are.

    Partitions in ``replaced`` are emptied if ``df`` has no rows for them. The
    rows go to a new version folder, so ``df`` may read the table itself.
    They become current together, with one manifest file: a run stopped before
    that leaves the table as it was. Superseded versions stay in place for
    readers that still use them; :func:`superseded_folders` lists them for the
    table's owner to remove. One job may write to a table at a time.
    """
    spark, base, names = df.sparkSession, root.rstrip("/"), [k.split()[0] for k in keys.split(", ")]
    current = current_versions(spark, base, keys)
    last = max(current.values(), default="0")
    version = f"{int(last.split('-')[0]) + 1:010d}-{uuid.uuid4().hex}"
    folder = f"{base}/version={version}"
    df.write.partitionBy(*names).parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder).select(*names).distinct().collect()
    changed = {tuple(r) for r in written} | set(replaced)
    if changed:
        current |= dict.fromkeys(changed, version)
        record_partitions(spark, base, [(*key, v) for key, v in current.items()], f"{keys}, version string", version)


def superseded_folders(spark: SparkSession, root: str, keys: str) -> list[str]:
    """The partition folders of ``root`` that are no longer current, oldest first.

    No reader that starts now uses them. They are for the table's owner to
    remove, once readers that started before the last write have finished.
    """
    base, depth = root.rstrip("/"), len(keys.split(", ")) + 1
    current = set(current_versions(spark, base, keys).values())
    files = read_or_empty(spark, f"{base}/version=*", "value string", basePath=base).inputFiles()
    folders = {file.rsplit("/", 1)[0] for file in files}
    kept = {folder.rsplit("/", 1)[0] for folder in read_versions(spark, base, keys, keys).inputFiles()} if current else set()
    return sorted(folders - kept, key=lambda folder: folder.split("/")[-depth:])


MONTH = "month date"


def current_months(spark: SparkSession, root: str) -> dict[dt.date | None, str]:
    """The current version of each month of a table stored by month."""
    return {month: version for (month,), version in current_versions(spark, root, MONTH).items()}


def read_months(spark: SparkSession, root: str, schema: str, months: Iterable[dt.date | None] | None = None, back: int = 0) -> DataFrame:
    """The current rows of a table stored by month, or only those of the given ``months`` (see :func:`read_versions`)."""
    return read_versions(spark, root, schema, MONTH, None if months is None else set(months).__contains__, back)


def write_months(df: DataFrame, root: str) -> None:
    """Make the rows of ``df`` the whole content of each ``month`` they have (see :func:`write_versions`)."""
    write_versions(df, root, MONTH)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from its copy in the session's checkpoint folder.

    A reliable checkpoint writes its input in a second pass, so the rows are
    held in memory (spilling to disk) for that pass and released afterwards.
    Use it for small tables with several consumers, so the raw input behind
    them is read once.
    """
    ensure_checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new temporary folder.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder, so a
    missing setting is an error there rather than a machine-local fallback.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    root = tempfile.mkdtemp(prefix="gridtrack-")
    spark.sparkContext.setCheckpointDir(root)
    return root
