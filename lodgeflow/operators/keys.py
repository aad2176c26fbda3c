"""Key-level operators: counts, repeated keys, one row per key, estimates.

All of them aggregate with partial (map-side) aggregation or a partial window
limit before the shuffle, so a key holding a large share of the rows is
reduced inside each map task and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.text import is_blank


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (every row counted)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.union, parts)


def duplicate_key_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with ``row_count``. NULL forms a group of its own."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def precombine_order(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> list[Column]:
    """The deterministic winner order: ``order_by`` first, then every other
    non-key column in schema order, all descending with NULLs last."""
    first = list(order_by or [])
    rest = [c for c in df.columns if c not in keys and c not in first]
    return [F.col(c).desc_nulls_last() for c in first + rest]


def precombine_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key, the greatest by ``order_by`` (then by the other columns).

    ``row_number() == 1`` is planned with a partial ``WindowGroupLimit`` under
    the shuffle: each map task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*precombine_order(df, keys, order_by))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def key_present(keys: Sequence[str]) -> Column:
    """True where no key part is NULL or ``''``."""
    return reduce(lambda a, b: a & b, [~is_blank(k) for k in keys])


def null_marked_row(columns: Sequence[str]) -> Column:
    """A struct that tells NULL apart from every value in every position.

    Hashing skips NULL fields, so ``(NULL, 'a')`` and ``('a', NULL)`` would
    hash alike; a leading integer NULL bitmap keeps them apart.
    """
    return F.struct(null_mask(columns).alias("_nulls"), *[F.col(c) for c in columns])


def null_mask(columns: Sequence[str]) -> Column:
    """A bitmap with bit ``i`` set where column ``i`` is NULL."""
    return reduce(
        lambda a, b: a + b,
        [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, c in enumerate(columns)],
    )


def row_fingerprint(columns: Sequence[str]) -> Column:
    """A 64-bit hash of the columns taken together, NULL told apart from every value."""
    return F.xxhash64(null_mask(columns), *[F.col(c) for c in columns])


# HyperLogLog sketch size: 2^14 buckets, a relative standard error of about 0.8%.
SKETCH_LG_K = 14


def approx_distinct(value: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Sketch estimate of distinct non-NULL values of ``value``.

    The sketch is one object per group (no wide aggregation buffer) and
    sketches from map tasks merge before the final estimate.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_distinct_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per table: exact ``row_count`` and an estimate of distinct non-blank keys, in one scan each."""
    parts = []
    for name, (df, keys) in tables.items():
        keyed = F.when(key_present(keys), row_fingerprint(keys))
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                approx_distinct(keyed, lg_k).alias("approx_distinct_keys"),
            ).select(F.lit(name).alias("table_name"), "row_count", "approx_distinct_keys")
        )
    return reduce(DataFrame.union, parts)


def approx_distinct_rows(tables: Mapping[str, DataFrame], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per table: exact ``row_count`` and an estimate of distinct whole rows (NULL equals NULL)."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            approx_distinct(row_fingerprint(df.columns), lg_k).alias("approx_distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "approx_distinct_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, parts)

