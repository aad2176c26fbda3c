"""Reading curated tables back: the whole current version in one scan."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from lodgeflow.sources.tables import live_partitions, path_exists

DATA_FILES = "*.parquet"


def table_data_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold a table's live data files.

    For a versioned table these are the newest complete version and what later
    merges wrote; a plain Parquet folder is its own data folder. A missing
    folder is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"curated table folder {path} does not exist")
    return list(live_partitions(spark, path).values()) or [path]


def scan_curated_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read every Parquet data file of a curated table as one table, in one read.

    Files whose names do not end in ``.parquet`` (markers, hidden or stray
    files) are ignored. A folder without data files is an error naming it.
    """
    folders = table_data_folders(spark, path)
    reader = spark.read.option("pathGlobFilter", DATA_FILES)
    try:
        return reader.parquet(*folders)
    except AnalysisException as err:
        raise FileNotFoundError(f"no Parquet data files under {path}") from err


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """A curated table's live data files with their sizes, as a table; no file is opened."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", DATA_FILES).option("recursiveFileLookup", "true")
    return listing.load(table_data_folders(spark, path)).select("path", "length")


def data_file_manifest(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Per table: how many Parquet data files its live version holds and their rows.

    Files come from the folder listing, so one without rows counts too; rows
    come from the files' own metadata. Superseded versions and other files are
    not included.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    parts = [
        side.select(F.lit(name).alias("table_name"), files.alias("file_count"), rows.alias("row_count"))
        for name, path in tables.items()
        for side, files, rows in (
            (data_files(spark, path), one, zero),
            (scan_curated_parquet(spark, path).agg(F.count("*").alias("n")), zero, F.col("n")),
        )
    ]
    return reduce(DataFrame.union, parts).groupBy("table_name").agg(F.sum("file_count").alias("file_count"), F.sum("row_count").alias("row_count"))
