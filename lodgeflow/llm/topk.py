"""Exact top-k inner products through tiled matrix products.

Candidates are packed into shards and queries into blocks. Each pair of a
block and a shard is one tile: a matrix product whose best scores are kept
for each query. Ranked windows then merge the tiles' lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard and in a block of queries.
SHARD_ROWS = 2_048
BLOCK_ROWS = 1_024
#: float64 holds every integer below this exactly.
EXACT = 2.0**53


def quantized(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))


def usable(vector: str) -> Column:
    """True for a vector without NULL, NaN or infinite components."""
    odd = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(odd, F.lit(True))


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all rows, exact for any 64-bit components."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if most < EXACT:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return np.clip(queries.astype(object) @ rows.T.astype(object), -(2**63), 2**63 - 1).astype(np.int64)


def tile_best(ids: np.ndarray, keys: np.ndarray, found: np.ndarray, k: int) -> list[np.ndarray]:
    """Positions of each query's best k rows, its own row (same key) left out, ties to the smaller id."""
    out = []
    for key, line in zip(keys, found):
        keep = np.flatnonzero(ids[1] != key)
        values = line[keep]
        if len(keep) > k:
            least = np.partition(values, len(values) - k)[len(values) - k]
            keep = keep[values >= least]
            values = line[keep]
        out.append(keep[np.lexsort((ids[0][keep], -values))[:k]])
    return out


def packed(df: DataFrame, rows: int, group: str) -> DataFrame:
    """Rows of (key, vec_id, ints) packed into groups of about ``rows``, one binary block each."""
    total = df.count()
    groups = max(1, -(-total // rows))
    dealt = df.withColumn(group, F.pmod(F.xxhash64("key"), F.lit(groups)).cast("int"))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        block = np.array(pdf["ints"].tolist(), np.int64)
        return pd.DataFrame({group: [pdf[group].iloc[0]], "dim": [pdf["dim"].iloc[0]], "keys": [pdf["key"].to_numpy(np.int64).tobytes()],
                             "ids": [pdf["vec_id"].to_numpy(np.int64).tobytes()], "block": [block.tobytes()]})

    return dealt.groupBy(group, "dim").applyInPandas(pack, f"{group} int, dim int, keys binary, ids binary, block binary"), groups


def exact_top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's k best rows by integer inner product: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``queries`` says which rows ask. A
    row never finds itself, but an equal copy of it counts as another row.
    Vectors that are NULL, or hold NULL or non-finite components, and rows
    without an id take no part; vectors of different lengths never meet.
    Fewer than k candidates give fewer rows, an empty table none.
    """
    ints = (
        vectors.filter(usable("embedding") & F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long").alias("vec_id"), quantized("embedding", scale).alias("ints"), queries.alias("asks"))
        .withColumn("dim", F.size("ints"))
    )
    same = Window.partitionBy("vec_id", "ints").orderBy("asks")
    keyed = ints.withColumn("copy", F.row_number().over(same)).withColumn("key", F.xxhash64("vec_id", "ints", "copy"))
    shards, n_shards = packed(keyed, SHARD_ROWS, "shard")
    blocks, _ = packed(keyed.filter("asks"), BLOCK_ROWS, "part")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    asked = blocks.select("dim", F.col("keys").alias("q_keys"), F.col("ids").alias("q_ids"), F.col("block").alias("q_block"), every_shard.alias("shard"))

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for tile in pdf.itertuples():
                shape = -1, tile.dim
                ids = np.frombuffer(tile.ids, np.int64), np.frombuffer(tile.keys, np.int64)
                asking = np.frombuffer(tile.q_block, np.int64).reshape(shape)
                found = scores(asking, np.frombuffer(tile.block, np.int64).reshape(shape))
                q_keys = np.frombuffer(tile.q_keys, np.int64)
                best = tile_best(ids, q_keys, found, k)
                sizes = [len(x) for x in best]
                at = np.concatenate(best)
                line = np.repeat(np.arange(len(best)), sizes)
                yield pd.DataFrame({"query_key": q_keys[line], "query_id": np.frombuffer(tile.q_ids, np.int64)[line],
                                    "vec_id": ids[0][at], "score": found[line, at]})

    lists = asked.join(shards, ["shard", "dim"]).mapInPandas(tiles, "query_key long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
