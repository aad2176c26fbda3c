"""Arrival folders: raw rows that reach the cleaning jobs as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def land_arrivals(df: DataFrame, folder: str, files: int | None = None) -> str:
    """Write ``df`` into an arrival folder as Parquet; ``files`` sets their number, else each task writes its own."""
    (df.repartition(files) if files else df).write.mode("errorifexists").parquet(folder)
    return folder


def arrival_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``.

    Each micro-batch takes all new files, or at most ``files_per_batch``; the
    query's checkpoint records which files were consumed.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)
