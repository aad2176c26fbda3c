"""Near-duplicate vectors of one label, found through 8-bit tile products.

Vectors are scaled to length one and rounded to 8 bits; what rounding takes
from each is known exactly, which bounds the error of every product. Blocks of
vectors meet as matrix products of the 8-bit forms. Only pairs that may reach
the threshold, but need not, are computed again in full precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import components
from lodgeflow.llm.ranks import positioned
from lodgeflow.llm.storage import stored
from lodgeflow.llm.topk import usable

#: Vectors in a block. A tile needs about 10 bytes for each pair of its two blocks.
BLOCK_ROWS = 2_048
#: Pairs that are computed in full precision at once.
_PAIRS = 1 << 16
#: Rounding of double and single precision sums, far below any quantisation error.
_ROUNDING = 1e-6


def unit(rows: np.ndarray) -> np.ndarray:
    """Vectors of length one, also from very large or very small components."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Block:
    """Vectors of a block: exact, rounded to 8 bits, and the length that rounding took from each."""

    def __init__(self, ids: bytes, copies: bytes, data: bytes, dim: int):
        self.ids, self.copies = np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64)
        self.exact = unit(np.frombuffer(data, np.float32 if len(data) == 4 * dim * len(self.ids) else np.float64).reshape(-1, dim))
        self.scale = np.abs(self.exact).max(axis=1) / 127
        self.bits = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        self.lost = np.linalg.norm(self.exact - self.bits * self.scale[:, None], axis=1)


def links(a: Block, b: Block, least: float) -> np.ndarray:
    """Which rows of ``a`` (down) and ``b`` (across) have a cosine of at least ``least``."""
    # float32 holds the sums of up to 1,040 products of 8-bit numbers exactly.
    kind = np.float32 if a.bits.shape[1] * 127**2 < 2**24 else np.float64
    about = (a.bits.astype(kind) @ b.bits.astype(kind).T) * a.scale[:, None].astype(kind) * b.scale.astype(kind)
    error = (a.lost[:, None] + b.lost * (1 + a.lost[:, None]) + _ROUNDING).astype(kind)
    found = about - error >= least
    left, right = np.nonzero((about + error >= least) & ~found)
    for start in range(0, len(left), _PAIRS):
        i, j = left[start : start + _PAIRS], right[start : start + _PAIRS]
        found[i, j] = np.einsum("ij,ij->i", a.exact[i], b.exact[j]) >= least
    return found


def tied(found: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest group number that each row and each column of ``found`` is connected with.

    ``group`` numbers the rows' groups so far; columns without a link get ``len(group)``.
    """
    rows, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
    across, part = np.full(found.shape[1], len(group)), found[np.ix_(rows, columns)]
    while len(rows):
        least = np.where(part, group[rows][:, None], len(group)).min(axis=0)
        reached = np.where(part, least, len(group)).min(axis=1)
        across[columns] = least
        if (reached >= group[rows]).all():
            break
        lower = np.arange(len(group))
        np.minimum.at(lower, group[rows], reached)
        group = lower[group]
    return group, across


def _blocks(distinct: DataFrame, block_rows: int) -> DataFrame:
    """One row for each block of a label, and for each block that it meets (itself and those before it)."""
    placed = positioned(distinct, ["label", "dim"], ["vec_id"]).withColumn("block", F.expr(f"pos div {block_rows}"))
    kind = np.float32 if dict(distinct.dtypes)["embedding"] == "array<float>" else np.float64

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        column = lambda name, of: [rows[name].to_numpy(of).tobytes()]
        data = np.array(rows["embedding"].tolist(), kind)
        return pd.DataFrame({"label": rows["label"].iloc[:1], "dim": rows["dim"].iloc[:1], "block": rows["block"].iloc[:1],
                             "ids": column("vec_id", np.int64), "copies": column("copies", np.int64), "data": [data.tobytes()]})

    label = distinct.schema["label"].dataType.simpleString()
    packed = placed.groupBy("label", "dim", "block").applyInPandas(pack, f"label {label}, dim int, block long, ids binary, copies binary, data binary")
    return packed.withColumn("meets", F.explode(F.sequence(F.lit(0).cast("long"), "block")))


def _linked(blocks: DataFrame, least: float) -> DataFrame:
    """Rows (vec_id, links, other): links to vectors of one block, and a vector of the same component."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own, total, group = None, None, None, None
        row = lambda ids, n, other: pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, n, other)], names=["vec_id", "links", "other"])

        def finished() -> pa.RecordBatch:
            some = np.flatnonzero((total > 0) | (group != np.arange(len(group))))
            return row(own.ids[some], total[some], own.ids[group[some]])

        for batch in batches:
            for tile in batch.to_pylist():
                block = Block(tile["ids"], tile["copies"], tile["data"], tile["dim"])
                if (tile["label"], tile["dim"], tile["meets"]) != key:
                    if own is not None:
                        yield finished()
                    key, own = (tile["label"], tile["dim"], tile["meets"]), block
                    total, group = np.zeros(len(own.ids), np.int64), np.arange(len(own.ids))
                    found = links(own, own, least)
                    np.fill_diagonal(found, False)
                    total += found @ own.copies
                    np.fill_diagonal(found, True)  # here a column is the same vector as its row
                    group, _ = tied(found, group)
                    continue
                found = links(own, block, least)
                total += found @ block.copies
                group, across = tied(found, group)
                some = np.flatnonzero(across < len(group))
                yield row(block.ids[some], own.copies @ found[:, some], own.ids[across[some]])
        if own is not None:
            yield finished()

    order = ["label", "dim", "meets"]
    return blocks.repartition(*order).sortWithinPartitions(*order, "block").mapInArrow(match, "vec_id long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: vec_id, label, n_links, component_id and kept.

    Two vectors of one label link when their cosine is at least ``least``;
    copies link with one another and with all that one of them links with.
    ``component_id`` is the smallest vec_id that links lead to. Vectors that
    are NULL, empty, zero or hold NULL or non-finite components, and those
    without a label or vec_id, link with nothing and stay; so do vectors of
    different lengths among each other. Rows with one vec_id share a component.
    An empty table gives no rows; other columns are ignored.

    Equal vectors are compared once. The tiles of a label still grow with the
    square of its different vectors, but each task holds two blocks only and
    returns at most one row for each vector and block.
    """
    able = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    hashes = [F.when(able, F.xxhash64(F.lit(salt), "embedding", F.lit(salt))) for salt in (1, 2)]
    ids = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", hashes[0].alias("x"), hashes[1].alias("y"), F.when(able, F.col("embedding")).alias("embedding")), "vectors")
    same = ["label", "x", "y"]
    distinct = ids.filter("x IS NOT NULL").groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = stored(distinct.withColumn("dim", F.size("embedding")), "distinct-vectors")
    found = stored(_linked(_blocks(distinct.drop("x", "y"), block_rows), least), "vector-links")
    roots = components(found.filter("vec_id <> other").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = distinct.select(*same, "vec_id", "copies").join(counts, "vec_id", "left").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    groups = groups.select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    every = ids.drop("embedding").join(stored(groups, "vector-groups"), same, "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select("vec_id", "label", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
