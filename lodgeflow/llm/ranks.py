"""Positions and running totals within sorted groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored

#: monotonically_increasing_id holds the partition above these bits and the row within it below.
_ROW_BITS = 33
#: Rows of a group that one window adds up.
RUN_ROWS = 4_096


def positioned(df: DataFrame, group: list[str], order: list[str | Column]) -> DataFrame:
    """``df`` with ``pos`` (from 0) and ``size`` (rows) within each group, rows in ``order``, NULL first.

    The rows are sorted over all tasks by group and order, so a group that
    holds most of the table is spread over many tasks; only the row counts of
    its parts meet in one. NULLs in ``group`` form a group. ``df`` is read
    twice, to find the ranges and to sort, so store it first if it is costly.
    """
    ranged = df.repartitionByRange(*group, *order)
    placed = stored(ranged.sortWithinPartitions(*group, *order).withColumn("_at", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("_part", F.shiftright("_at", _ROW_BITS))
    parts = placed.groupBy(*group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_part").alias("_p"), "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("size"),
    )
    same = F.col("_part") == F.col("_p")
    for i, name in enumerate(group):
        same &= F.col(name).eqNullSafe(F.col(f"_g{i}"))
    return placed.join(offsets, same).select(*df.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias("pos"), "size")


def running(df: DataFrame, group: list[str], at: str, totals: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with running totals: ``totals`` maps a new column to ("sum" or "bit_xor", column).

    ``at`` numbers the rows of a group from 0; numbers may be missing. Windows
    hold ``RUN_ROWS`` numbers at most; what came before is added from the
    totals of earlier windows, for longer groups only. ``df`` is read twice.
    """
    block = f"{at} div {RUN_ROWS}"
    window = Window.partitionBy(*group, F.expr(block)).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    added = df.withColumns({name: F.expr(f"{how}({column})").over(window) for name, (how, column) in totals.items()})
    longest = df.agg(F.max(at)).first()[0]
    if longest is None or longest < RUN_ROWS:
        return added
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*group, F.expr(block).alias("_block")).agg(*[F.expr(f"{how}({column})").alias(name) for name, (how, column) in totals.items()])
    before = sums.select(*group, "_block", *[F.expr(f"{how}({name})").over(earlier).alias(f"_{name}") for name, (how, _) in totals.items()]).filter("_block > 0")
    both = lambda name, how: F.expr(f"`{name}` {'+' if how == 'sum' else '^'} `_{name}`")
    later = added.filter(F.col(at) >= RUN_ROWS).withColumn("_block", F.expr(block)).join(before, [*group, "_block"])
    later = later.withColumns({name: both(name, how) for name, (how, _) in totals.items()})
    return added.filter(F.col(at) < RUN_ROWS).unionByName(later.select(added.columns))
