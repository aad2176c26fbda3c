"""Intermediate tables on the shared storage that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgeflow.session import fresh_folder

#: Makes Spark delete a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it again.

    Later jobs start from the files, so neither a lost executor nor a long
    lineage makes them repeat the work before this point. The shuffle files
    behind the table are of no more use then and go at once, so that a chain
    of stored tables needs the disk of its largest step, not of all of them.
    """
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
