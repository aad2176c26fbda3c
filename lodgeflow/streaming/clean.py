"""Streaming cleaning jobs: each arriving batch is cleaned and merged.

Every micro-batch becomes a new version of the curated table, the layout the
batch jobs write and read. For keyed datasets it is upserted, so a batch
replayed after a restart changes nothing. Keyless datasets (reviews) append;
their versions carry the stream's and the batch's number, and a batch whose
version is complete is skipped. Progress lives in the query's checkpoint
folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgeflow.plans.etl import Warehouse, run_etl
from lodgeflow.plans.specs import DatasetSpec
from lodgeflow.sources.tables import has_version


def start_clean_stream(
    spec: DatasetSpec,
    warehouse: Warehouse,
    stream: DataFrame,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the dataset's job over ``stream``; returns the running query.

    With ``available_now`` the query processes everything that has arrived
    (in as many batches as the source allows) and then stops.
    """
    stream_id = hashlib.md5(checkpoint.encode()).hexdigest()[:12]

    def merge(batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream_id}.{batch_id}"
        if spec.keys or not has_version(batch.sparkSession, warehouse.table_root(spec.table), tag):
            run_etl(batch.sparkSession, spec, warehouse, raw=batch, quarantine=False, replace=False, tag=tag)

    writer = stream.writeStream.foreachBatch(merge)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_clean_stream(
    spark: SparkSession, spec: DatasetSpec, warehouse: Warehouse, stream: DataFrame, checkpoint: str
) -> None:
    """Process everything that has arrived."""
    start_clean_stream(spec, warehouse, stream, checkpoint).awaitTermination()
