"""Streaming queries over the raw tables.

Each query lands a raw table into a fresh arrival folder and
runs the streaming job until everything that arrived is processed, and
returns what the job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans import sqltext as q
from lodgeflow.plans.etl import Warehouse, read_table
from lodgeflow.plans.job_queries import CLEANED_REVIEWS_SQL
from lodgeflow.plans.specs import CALENDAR, LISTINGS, REVIEWS, DatasetSpec
from lodgeflow.plans.table_queries import read_raw
from lodgeflow.session import fresh_folder
from lodgeflow.streaming.audit import read_audit_counts, start_audit_counts
from lodgeflow.streaming.clean import run_clean_stream
from lodgeflow.streaming.sources import arrival_stream, land_arrivals


def _streamed(spark: SparkSession, folder: str, spec: DatasetSpec, label: str) -> tuple[Warehouse, DataFrame]:
    base = fresh_folder(spark, label)
    warehouse = Warehouse(raw_root=f"{base}/arrivals", curated_root=f"{base}/curated")
    source = read_raw(spark, folder, spec.name)
    arrivals = land_arrivals(source, f"{warehouse.raw_root}/{spec.name}")
    stream = arrival_stream(spark, arrivals, source.schema)
    run_clean_stream(spark, spec, warehouse, stream, f"{base}/progress")
    return warehouse, stream


def streamed_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The curated calendar built by the streaming job from the whole calendar."""
    warehouse, _ = _streamed(spark, folder, CALENDAR, "stream_calendar")
    return read_table(spark, warehouse, CALENDAR.table)


def streamed_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The curated listings built by the streaming job from the whole listings table."""
    warehouse, _ = _streamed(spark, folder, LISTINGS, "stream_listings")
    return read_table(spark, warehouse, LISTINGS.table)


def streamed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The curated reviews appended by the streaming job."""
    warehouse, _ = _streamed(spark, folder, REVIEWS, "stream_reviews")
    return read_table(spark, warehouse, REVIEWS.table)


STREAMED_REVIEWS_SQL = CLEANED_REVIEWS_SQL


def streamed_calendar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-side audit counts kept by a stream over the whole calendar."""
    base = fresh_folder(spark, "stream_counts")
    source = read_raw(spark, folder, "calendar")
    arrivals = land_arrivals(source, f"{base}/arrivals/calendar")
    stream = arrival_stream(spark, arrivals, source.schema)
    for query in start_audit_counts(stream, f"{base}/counts", f"{base}/progress"):
        query.awaitTermination()
    return read_audit_counts(spark, f"{base}/counts")


STREAMED_CALENDAR_COUNTS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count_if(" + q.blank("listing_id") + ") AS BIGINT) AS blank_key_rows, "
    "CAST(count_if(contains(price, '$')) AS BIGINT) AS dollar_price_rows, "
    "CAST(count_if(contains(adjusted_price, '$')) AS BIGINT) AS dollar_adjusted_price_rows, "
    "CAST(count_if(" + q.blank("minimum_nights") + ") AS BIGINT) AS blank_minimum_nights_rows, "
    "(SELECT CAST(count(*) AS BIGINT) FROM (SELECT listing_id, date FROM calendar GROUP BY ALL HAVING count(*) > 1)) "
    "AS duplicate_key_groups FROM calendar"
)
