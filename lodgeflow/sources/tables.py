"""Versioned Parquet tables: every write is a new folder that counts once it is complete.

A table lives at ``<table_root>/``. A whole version lands in a fresh folder
``v<timestamp>-<id>``. A merge that leaves most of the table as it is writes a
folder ``m<timestamp>-<id>`` with only the partitions it touched
(``month=2026-10``); each partition is read from the newest folder that holds
it, so the files of all others stay where they are. A folder counts only once
the writer's commit marker ``_SUCCESS`` is there: readers see all of a write or
nothing of it, and a stopped write is never read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WHOLE, MERGE = "v", "m"
COMMIT_MARKER = "_SUCCESS"
#: Tables are written once and kept, so their files are packed tightly.
FILE_OPTIONS = {"compression": "zstd"}
#: Stands for the partition of a table that has none.
UNDIVIDED = ""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file, also of one whose name hides it from Spark's readers."""
    fs, hpath = _fs(spark, path)
    source = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def complete_versions(spark: SparkSession, table_root: str, kinds: str = WHOLE) -> list[str]:
    """Complete folders of a table, oldest first: whole versions, or also merges (``WHOLE + MERGE``)."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(tuple(kinds)):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
                found.append(name)
    return [f"{table_root.rstrip('/')}/{n}" for n in sorted(found, key=lambda n: n[1:])]


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The newest complete whole version, or None when the table has none yet."""
    versions = complete_versions(spark, table_root)
    return versions[-1] if versions else None


def live_partitions(spark: SparkSession, table_root: str) -> dict[str, str]:
    """The folder that now holds each partition, by name (``month=2026-10``); empty before the first write."""
    live: dict[str, str] = {}
    for folder in complete_versions(spark, table_root, WHOLE + MERGE):
        fs, path = _fs(spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory() and "=" in s.getPath().getName()]
        if folder.rsplit("/", 1)[-1].startswith(WHOLE):
            live = {} if names else {UNDIVIDED: folder}
        live |= {name: f"{folder}/{name}" for name in names}
    return dict(sorted(live.items()))


def new_version_path(table_root: str, tag: str | None = None, kind: str = WHOLE) -> str:
    return f"{table_root.rstrip('/')}/{kind}{time.time_ns():020d}-{tag or uuid.uuid4().hex[:8]}"


def has_version(spark: SparkSession, table_root: str, tag: str) -> bool:
    """Whether a complete version or merge was written under ``tag``."""
    return any(path.endswith(f"-{tag}") for path in complete_versions(spark, table_root, WHOLE + MERGE))


def write_version(df: DataFrame, table_root: str, tag: str | None = None, by: str | None = None, kind: str = WHOLE) -> str:
    """Write ``df`` as a new version of the table and return its folder.

    ``by`` names the column that divides the table; it is kept in the folder
    names alone. Each task writes a file for every partition it has rows of, so
    the caller gathers them. As a ``MERGE``, ``df`` replaces the partitions it
    holds. The folder is new, so the write never overwrites what the same plan
    may be reading (the current version).
    """
    path = new_version_path(table_root, tag, kind)
    if by is None:
        df.write.mode("errorifexists").options(**FILE_OPTIONS).parquet(path)
        return path
    df.write.mode("errorifexists").options(**FILE_OPTIONS).partitionBy(by).parquet(path)
    if kind == WHOLE and live_partitions(df.sparkSession, table_root) == {UNDIVIDED: path}:
        # A table without rows has no partitions; an empty file keeps its columns.
        df.drop(by).limit(0).write.mode("append").options(**FILE_OPTIONS).parquet(path)
    return path


def stage_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as Parquet into ``folder`` and read it back.

    Used where a costly input (a CSV export) feeds several scans: each later
    scan reads only the columns it needs, and the lineage stops at the
    staged files, so a lost executor does not re-parse the export.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)
