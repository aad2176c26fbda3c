"""Where the library writes: folders on the shared storage the session names.

Jobs write raw-zone files, curated tables and stream progress below the
folder that ``spark.checkpoint.dir`` names, so every executor (and a
restarted driver) sees the same files. The library never invents a local
temporary folder; a session without the setting is rejected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on storage that every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/lodgeflow/{label}-{uuid.uuid4().hex[:12]}"
