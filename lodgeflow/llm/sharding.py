"""Balanced shards by longest-processing-time scheduling.

Documents with equal texts stay together. Every text is hashed into one of
``BUNDLES`` bundles, so the scheduler on the driver sees at most that many
units however large the collection is. The bundles, largest first, go to
the shard that holds the fewest bytes so far.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.columns import Shielded

#: The most units that the scheduler places.
BUNDLES = 65_536
#: Parts of a shard that are numbered side by side.
NUMBERED_PARTS = 1_024


def longest_first(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each unit: units by falling size, each to the least-loaded shard (ties: smaller number)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def with_shards(docs: DataFrame, shards: int, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with a column ``shard`` from 0 (one of that name is replaced).

    Sizes are UTF-8 lengths plus 1; a NULL text counts as an empty one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    bundle = F.pmod(F.xxhash64(text), F.lit(BUNDLES)).cast("int")
    totals = docs.select(bundle.alias("bundle"), F.octet_length(text).alias("size")).groupBy("bundle").agg(F.sum(F.col("size") + F.lit(1).cast("long")).alias("size"))
    sizes = {r.bundle: r.size for r in totals.collect()}
    plan = docs.sparkSession.createDataFrame(sorted(longest_first(sizes, shards).items()), "_bundle int, shard int")
    own = Shielded(docs, (text_column,))
    return own.restored(own.table.withColumn("_bundle", bundle).join(F.broadcast(plan), "_bundle"), ("shard",))


def balanced_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``slot`` numbers the rows of a shard from 0 without gaps. An empty table
    gives no rows; repeated rows each get a slot of their own.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    placed = with_shards(docs.select(F.col(id_column).alias("doc_id"), text.alias("text")), shards).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"), "shard",
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(NUMBERED_PARTS)).cast("int").alias("part"),
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("rank", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank")).alias("slot"))
    )
