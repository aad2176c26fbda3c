"""Batch jobs: raw CSV export -> cleaned, keyed, versioned Parquet table.

One runner serves every dataset spec:

    scan raw CSV -> NULL as '' -> drop blank keys -> clean values
      -> one row per key (upsert into the current version) -> new version
      -> repoint the catalog table

Keyed datasets reduce to one row per key, which also keeps a single copy of
rows equal in all columns, so they need no separate repeat removal and pay
one shuffle (on the key) instead of two. Where a spec divides its table, each
task sorts the rows that this shuffle gives it and writes them. Each write is a new version folder
that becomes visible only when complete, so a stopped run leaves the
previous version in place and a rerun from the same input gives the same
table. Where a spec divides its table, a merge reads and writes only the
partitions that its batch touches, and shuffles only rows that share their
first key part with a row of the batch; rows appended without a key become a
partition of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import lenient_int_cast, strip_currency
from lodgeflow.operators.keys import precombine_by_key
from lodgeflow.operators.profiles import quarantine_rows
from lodgeflow.operators.rows import composite_key
from lodgeflow.operators.upsert import (
    broadcast_limit,
    merge_gathered,
    merge_prepared,
    prepare_batch,
    reject_null_keys,
    split_by_batch,
)
from lodgeflow.plans.specs import DatasetSpec
from lodgeflow.sources.catalog import register_table
from lodgeflow.sources.csv import scan_raw_csv
from lodgeflow.sources.tables import MERGE, UNDIVIDED, WHOLE, live_partitions, write_version

DEFAULT_DATABASE = "curated"


@dataclass(frozen=True)
class Warehouse:
    """Where a job finds its raw zone and writes its curated tables."""

    raw_root: str
    curated_root: str
    database: str = DEFAULT_DATABASE

    def table_root(self, table: str) -> str:
        return f"{self.curated_root.rstrip('/')}/{table}"

    @property
    def database_location(self) -> str:
        """Where the catalog database is created when it does not exist yet."""
        return f"{self.curated_root.rstrip('/')}/_catalog/{self.database}.db"

    def publish(self, spark: SparkSession, table: str, path: str | Mapping[str, str]) -> str:
        return register_table(spark, self.database, table, path, self.database_location)


@dataclass(frozen=True)
class JobResult:
    dataset: str
    table: str
    path: str
    quarantine_path: str | None = None
    # Keys of a batch that was merged into a stored table; None if the table was written anew.
    merged_keys: int | None = None


def read_table(spark: SparkSession, warehouse: Warehouse, table: str, partitions: Collection[str] | None = None) -> DataFrame | None:
    """The current version of a curated table, or only some of its partitions; None if there is nothing to read."""
    live = live_partitions(spark, warehouse.table_root(table))
    folders = [folder for name, folder in live.items() if partitions is None or name in partitions]
    return spark.read.parquet(*folders) if folders else None


def divided(spec: DatasetSpec, df: DataFrame) -> DataFrame:
    """``df`` with the column that divides the table, and without what other columns tell again.

    That is the key text, and the partition within the column it is taken from:
    rows that are shuffled carry each of them once.
    """
    if spec.partition is None:
        return df
    df = (df.drop(spec.key_column) if spec.key_column else df).withColumns(spec.near)
    if spec.shortened is None:
        return df
    column, shorten, _ = spec.shortened
    return df.withColumn(column, shorten(column, spec.partition[0]))


def undivided(spec: DatasetSpec, df: DataFrame) -> DataFrame:
    """Put back what ``divided`` left out; the partition column stays."""
    if spec.partition is None:
        return df
    if spec.shortened is not None:
        column, _, restore = spec.shortened
        df = df.withColumn(column, restore(column, spec.partition[0]))
    return composite_key(df, spec.keys, spec.key_column) if spec.key_column else df


def divided_keys(spec: DatasetSpec) -> list[str]:
    """The record key of ``divided`` rows: the partition column is part of it."""
    return [spec.keys[0], *([spec.partition[0]] if spec.partition else []), *spec.keys[1:]]


def one_row_per_key(spec: DatasetSpec, cleaned: DataFrame) -> DataFrame:
    """The rows of a table's first version: one for each key, or all of a dataset without keys.

    Rows of a divided table come with its partition column.
    """
    if not spec.keys:
        return cleaned
    rows = divided(spec, reject_null_keys(cleaned, spec.keys))
    return undivided(spec, precombine_by_key(rows, divided_keys(spec), spec.order_by))


def sorted_rows(spec: DatasetSpec, df: DataFrame) -> DataFrame:
    """Each task's rows of a divided table by partition and key: files then hold like rows side by side and pack well."""
    return df.sortWithinPartitions(spec.partition[0], *spec.keys) if spec.partition and spec.keys else df


def write_curated(
    spark: SparkSession, spec: DatasetSpec, warehouse: Warehouse, cleaned: DataFrame, merge: bool, tag: str | None = None
) -> tuple[str, int | None]:
    """Write a cleaned batch as the table's new version, or merge it into the current one, and publish it.

    Returns the new folder and, after a merge by key, the number of the batch's keys.
    """
    keys = None
    root = warehouse.table_root(spec.table)
    live = live_partitions(spark, root) if merge else {}
    by = spec.partition[0] if spec.partition else None
    if not live:
        path = write_version(sorted_rows(spec, one_row_per_key(spec, cleaned)), root, tag, by)
    elif not spec.keys:
        # Many tasks would otherwise write a small file each.
        appended = cleaned.withColumn("batch", F.lit(tag or uuid.uuid4().hex)).hint("rebalance", "batch")
        path = write_version(appended, root, tag, "batch", MERGE)
    else:
        batch = prepare_batch(divided(spec, cleaned), divided_keys(spec), spec.order_by)
        keys = batch.key_count
        try:
            if by is None:
                path = write_version(merge_prepared(read_table(spark, warehouse, spec.table), batch, broadcast_limit(spark)), root, tag)
            else:
                touched = None
                if UNDIVIDED not in live:
                    # One name for each month at most, whatever the size of the batch.
                    touched = {f"{by}={row[0]}" for row in batch.rows.select(by).distinct().collect()}
                stored = read_table(spark, warehouse, spec.table, touched)
                others = None
                if stored is not None:
                    stored, others = split_by_batch(divided(spec, stored), batch, broadcast_limit(spark))
                merged = merge_gathered(stored, batch, [spec.keys[0], by])
                # Rows that the batch cannot replace are written from where they are read.
                merged = merged if others is None else merged.unionByName(others)
                path = write_version(sorted_rows(spec, undivided(spec, merged)), root, tag, by, WHOLE if touched is None else MERGE)
        finally:
            batch.release()
    warehouse.publish(spark, spec.table, live_partitions(spark, root))
    return path, keys


def quarantine_for(spec: DatasetSpec, raw: DataFrame, held: list | None = None) -> DataFrame:
    """The job's side output: raw rows it drops or damages, with the reason."""
    damaged = {c: (lambda col: lenient_int_cast(strip_currency(col, spec.money_symbol))) for c in spec.money_columns}
    return quarantine_rows(raw, spec.blank_key_column, damaged, dedupe=spec.dedupe, held=held, near=spec.near)


def run_etl(
    spark: SparkSession,
    spec: DatasetSpec,
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    quarantine: bool = True,
    replace: bool | None = None,
    tag: str | None = None,
) -> JobResult:
    """Run one dataset's job from its raw export to a registered curated table.

    Keyed datasets upsert into the current version (creating the table on
    the first run); keyless datasets write the whole cleaned export as the
    new version unless ``replace`` is False, which appends. With
    ``quarantine`` on, rows the job drops or damages are written to a side
    table ``<name>_quarantine`` next to the curated one (for datasets that
    keep repeats, only rows dropped for a blank key). ``tag`` names the new
    version, for callers that must know whether a batch has been written.
    """
    if raw is None:
        raw = scan_raw_csv(spark, warehouse.raw_root, spec.name, spec.columns)
    cleaned = spec.clean(raw, dedupe=False if spec.keys else None)
    appending = replace is False or (replace is None and bool(spec.keys))
    path, keys = write_curated(spark, spec, warehouse, cleaned, appending, tag)
    side = None
    if quarantine:
        held: list = []
        try:
            side = write_version(quarantine_for(spec, raw, held), warehouse.table_root(spec.quarantine_table))
        finally:
            for frame in held:
                frame.unpersist()
        warehouse.publish(spark, spec.quarantine_table, side)
    return JobResult(spec.name, f"{warehouse.database}.{spec.table}", path, side, keys)


def upsert_batch(spark: SparkSession, spec: DatasetSpec, warehouse: Warehouse, batch_raw: DataFrame) -> JobResult:
    """Merge a later raw batch, cleaned by the spec's rules, into the curated table.

    The merged table is written as a new version; the previous one stays
    readable until the new one is complete, then the catalog is repointed.
    """
    return run_etl(spark, spec, warehouse, raw=batch_raw, quarantine=False, replace=False)


def run_all(
    spark: SparkSession, specs: list[DatasetSpec], warehouse: Warehouse, quarantine: bool = True
) -> list[JobResult]:
    """Run the jobs of ``specs`` in order; a failing job stops the run before the next starts."""
    return [run_etl(spark, spec, warehouse, quarantine=quarantine) for spec in specs]
