"""Upsert by key without a table format: anti-join plus union, written as a new version.

The merged table holds every (reduced) batch row plus each stored row whose
key the batch does not carry, so an incoming row replaces the stored row of
its key entirely. Applying the same batch twice equals applying it once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.operators.keys import precombine_by_key

DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


def reject_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the job on a NULL key part; an anti-join can never match NULL.

    The check is part of the same projection (``coalesce`` with
    ``raise_error``), so it costs no extra scan, and Catalyst removes it for
    columns it knows cannot be NULL.
    """
    return df.withColumns(
        {
            k: F.coalesce(F.col(k), F.raise_error(F.lit(f"upsert rejects a NULL value in key column {k}")))
            for k in keys
        }
    )


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (``-1`` disables broadcasting)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_BROADCAST_BYTES))
    text = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(text[: -len(suffix)]) * units[suffix]
    return int(text)


@dataclass
class PreparedBatch:
    """A batch reduced to one row per key and persisted for its two uses."""

    rows: DataFrame
    keys: tuple[str, ...]
    key_count: int
    key_bytes: int
    held: list[DataFrame] = field(default_factory=list)

    def hold(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the batch is released."""
        self.held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return self.held[-1]

    def release(self) -> None:
        for frame in (*self.held, self.rows):
            frame.unpersist()


def prepare_batch(
    batch: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None, persist: bool = True
) -> PreparedBatch:
    """Reduce the batch to one row per key, persist it and measure its keys.

    The measurement is one aggregate over the reduced rows; it bounds the
    size of the key set the merge may broadcast. With ``persist`` the
    reduced rows are kept for the merge (release them after the write);
    without it the merge recomputes them.
    """
    rows = precombine_by_key(reject_null_keys(batch, keys), keys, order_by)
    if persist:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    width = sum((F.length(F.col(k).cast("string")) + F.lit(8) for k in keys), F.lit(0))
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return PreparedBatch(rows, tuple(keys), int(stats["n"]), int(stats["bytes"]))


def merge_prepared(target: DataFrame | None, batch: PreparedBatch, broadcast_bytes: int) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row.

    When the batch's keys fit under ``broadcast_bytes`` they are broadcast and
    the stored table is filtered map-side without being shuffled; otherwise
    both sides are shuffled on the key (sort-merge anti-join).
    """
    if target is None:
        return batch.rows
    keys = list(batch.keys)
    incoming_keys = batch.rows.select(*keys)
    if 0 <= batch.key_bytes <= broadcast_bytes:
        incoming_keys = F.broadcast(incoming_keys)
    kept = target.join(incoming_keys, keys, "left_anti")
    return kept.unionByName(batch.rows)


def merge_gathered(target: DataFrame | None, batch: PreparedBatch, near: Sequence[str]) -> DataFrame:
    """The rows of :func:`merge_prepared`, gathered by the columns ``near`` and sorted by them and the keys.

    The record key must determine ``near``. Stored and incoming rows share one
    shuffle, which a write that keeps such rows together needs anyway, so the
    merge itself moves nothing more, whatever the size of the batch.
    """
    incoming = batch.rows.withColumn("_incoming", F.lit(1))
    both = incoming if target is None else target.withColumn("_incoming", F.lit(0)).unionByName(incoming)
    by_key = Window.partitionBy(*[c for c in near if c not in batch.keys], *batch.keys)
    newest = both.repartition(*near).withColumn("_newest", F.max("_incoming").over(by_key))
    return newest.filter(F.col("_incoming") == F.col("_newest")).drop("_incoming", "_newest")


def split_by_batch(target: DataFrame, batch: PreparedBatch, broadcast_bytes: int) -> tuple[DataFrame, DataFrame | None]:
    """Stored rows that share their first key part with a batch row, and all others, which a merge leaves as they are.

    The first key parts of the batch are broadcast as 64-bit hashes: two that
    share a hash only put more rows on the first side. If even these exceed
    ``broadcast_bytes``, every row is on the first side and there is no other.
    """
    first = F.xxhash64(batch.keys[0])
    held = batch.hold(batch.rows.select(first.alias("_first")).distinct())
    if held.count() * 8 > broadcast_bytes:
        return target, None
    marked = target.withColumn("_first", first)
    touched, others = (marked.join(F.broadcast(held), "_first", how).drop("_first") for how in ("left_semi", "left_anti"))
    return touched, others


def upsert_by_key(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys`` (``target`` None: an empty table).

    Within the batch one row per key wins: the greatest by ``order_by`` and
    then by the other columns (descending, NULLs last). The returned frame is
    lazy and holds no cached data; jobs that write the result use
    :func:`prepare_batch` with ``persist`` to reduce the batch only once.
    """
    spark = batch.sparkSession
    prepared = prepare_batch(batch, keys, order_by, persist=False)
    limit = broadcast_limit(spark) if broadcast_bytes is None else broadcast_bytes
    return merge_prepared(target, prepared, limit)


def upsert_metrics(target: DataFrame, batch_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What a merge does, by key: inserted, replaced and kept keys, plus totals.

    The two key sets are tagged, unioned and grouped by key once (partial
    aggregation before the shuffle), then counted; nothing is collected.
    """
    tagged = target.select(*keys, F.lit(1).alias("_t"), F.lit(0).alias("_b")).unionByName(
        batch_rows.select(*keys, F.lit(0).alias("_t"), F.lit(1).alias("_b"))
    )
    per_key = tagged.groupBy(*keys).agg(F.max("_t").alias("_t"), F.max("_b").alias("_b"))
    in_t = F.col("_t") == 1
    in_b = F.col("_b") == 1
    return per_key.agg(
        F.count_if(in_t).alias("target_keys"),
        F.count_if(in_b).alias("batch_keys"),
        F.count_if(in_b & ~in_t).alias("inserted"),
        F.count_if(in_b & in_t).alias("replaced"),
        F.count_if(in_t & ~in_b).alias("kept"),
        F.count(F.lit(1)).alias("result_keys"),
    )
