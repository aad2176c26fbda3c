"""Peeking operators: ordered previews, one probe row, value existence.

None of them collects a column: ordered limits plan as a per-partition top-k
(``TakeOrderedAndProject``), and existence probes run as pushed-down filters
with a limit of one row each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given (ascending, NULLs first)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def nth_row(df: DataFrame, order_by: Sequence[str], index: int = 1) -> DataFrame:
    """The row at position ``index`` (0-based) of ``order_by``, ascending with NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).offset(index).limit(1)


def value_exists(spark: SparkSession, df: DataFrame, probes: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per ``(column, value)`` probe with ``found`` = some row holds exactly that value.

    Each probe is a filter the scan can push down, stopped after one hit; the
    hits (at most one row per probe) are joined back to the probe list.
    """
    if not probes:
        raise ValueError("value_exists needs at least one probe")
    hits = reduce(
        DataFrame.union,
        [
            df.filter(F.col(c) == F.lit(v)).select(F.lit(i).alias("probe_id")).limit(1)
            for i, (c, v) in enumerate(probes)
        ],
    )
    wanted = spark.createDataFrame(
        [(i, c, v) for i, (c, v) in enumerate(probes)], "probe_id int, column_name string, value string"
    )
    return (
        wanted.join(F.broadcast(hits.withColumn("hit", F.lit(True))), "probe_id", "left")
        .select("column_name", "value", F.coalesce("hit", F.lit(False)).alias("found"))
    )
