"""Near-duplicate documents by an exact join in the Jaccard metric space.

Unrelated texts are all at distance 1 from each other, so documents first
meet in groups that share a region key (see ``shingles.region_keys``); no two
documents within the distance miss each other there. In each group pivots
are chosen, the most central document first. Every document belongs to the
region of the pivot that shares most keys with it, and its distance to that
pivot is measured, or bounded from below where it is large. Documents of
different components are then compared around further pivots, level by level,
but only within the window that the triangle inequality leaves: two documents
within the distance cannot differ by more in their distances to a common
pivot. Shingles that only one of them has narrow this further, so the many
altered copies of one text are not all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.columns import Shielded
from lodgeflow.llm.components import components
from lodgeflow.llm.shingles import fingerprint, parity_sketch, region_keys, shingle_sets, sketch_difference
from lodgeflow.llm.storage import stored
from lodgeflow.llm.textbytes import pieces

#: Two documents link when their distance, 1 - intersection / union, is at most this.
DISTANCE = 0.2
#: Bits of the filter that spares the sets of documents without candidates. A full filter spares none; results never depend on it.
FILTER_BITS = 1 << 25
#: Up to this number, the documents to be compared are named to every task (4 MB); more are joined.
BROADCAST_NODES = 500_000


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found, nodes, seen = [], [], set()
        for shingles in shingle_sets(batch.column("text")):
            node = fingerprint(shingles)
            if len(shingles) and node not in seen:
                seen.add(node)
                found.append(region_keys(shingles))
                nodes.append(np.full(len(found[-1][0]), node))
        if found:
            keys, cuts, spare = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(np.concatenate(nodes)), pa.array(cuts), pa.array(spare)], names=["key", "node", "cut", "spare"])


def _profiles(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sizes, nodes, sketches, sets, seen = [], [], [], [], set()
        for shingles in shingle_sets(batch.column("text")):
            node = fingerprint(shingles)
            bit = node % FILTER_BITS
            take = len(shingles) and node not in seen and int(wanted[bit >> 6]) >> (bit & 63) & 1
            seen.add(node)
            sizes.append(len(shingles))
            nodes.append(node)
            sketches.append(parity_sketch(shingles) if take else None)
            sets.append(shingles.tobytes() if take else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary()), pa.array(sets, pa.binary())],
            names=["doc_id", "text_key", "n_shingles", "node", "sketch", "shingles"])


def _filter_of(nodes: DataFrame) -> np.ndarray:
    bit = F.pmod("node", F.lit(FILTER_BITS)).cast("int")
    words = nodes.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(node, {FILTER_BITS}) as int) & 63)")).alias("bits"))
    table, out = words.toArrow(), np.zeros(FILTER_BITS >> 6, np.uint64)
    out[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return out


def _differing(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many shingles only one of two sets holds."""
    def one(x: bytes, y: bytes) -> int:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        return len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True))
    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype="int64")


def _side_by_side(pairs: DataFrame, profiles: DataFrame, part: str) -> DataFrame:
    """``pairs`` with set sizes and one part of both sets; only the sets of documents in pairs are moved."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    if nodes.count() <= BROADCAST_NODES:
        nodes = F.broadcast(nodes)
    held = profiles.filter(F.col(part).isNotNull()).select("node", "n_shingles", part).join(nodes, "node", "left_semi")
    sets = held.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first(part).alias("set"))
    of = lambda side: sets.select(F.col("node").alias(side), F.col("n").alias(f"{side}_n"), F.col("set").alias(f"{side}_set"))
    return pairs.join(of("a"), "a").join(of("b"), "b")


def _bits_apart(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([sketch_difference(x, y) for x, y in zip(a, b)], dtype="int64")


def _measured(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with bounds ``low`` and ``high`` of their distance, equal where it can be a link.

    The sizes and the parity sketches of two sets tell how many shingles
    differ at least. Only where that is few enough, the sets themselves are compared.
    """
    distance = 2 * F.col("differ") / (F.col("together") + F.col("differ"))
    together = (F.col("a_n") + F.col("b_n")).alias("together")
    least = F.greatest(F.pandas_udf(_bits_apart, "long")("a_set", "b_set"), F.abs(F.col("a_n") - F.col("b_n")))
    rough = _side_by_side(stored(pairs, "pairs"), profiles, "sketch").select("a", "b", together, least.alias("differ"))
    rough = stored(rough.select("a", "b", distance.alias("low")), "bounds")
    close = _side_by_side(rough.filter(F.col("low") <= DISTANCE).select("a", "b"), profiles, "shingles")
    close = close.select("a", "b", together, F.pandas_udf(_differing, "long")("a_set", "b_set").alias("differ"))
    return rough.filter(F.col("low") > DISTANCE).select("a", "b", "low", F.lit(1.0).alias("high")).union(
        close.select("a", "b", distance.alias("low"), distance.alias("high")))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "shingles"):
        sets = batch.column("shingles").to_pylist()
        nodes = np.repeat(batch.column("node").to_numpy(), [len(s) // 8 for s in sets])
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(sets), np.int64)), pa.array(nodes)], names=["shingle", "node"])


def _reaches(nodes: DataFrame, profiles: DataFrame) -> DataFrame:
    """The set size ``n`` of each of ``nodes`` and its ``reach``: the size of the largest other one that it can link with.

    A shingle that no other node has differs in every pair. With u of them, a
    set of n shingles and one of m differ in at least 2 u + m - n, and they
    link only if that is at most (n + m) / 9.
    """
    held = profiles.filter(F.col("shingles").isNotNull()).join(nodes, "node", "left_semi")
    owners = held.select("node", "shingles").mapInArrow(_members, "shingle long, node long").groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other"))
    own = owners.filter("node = other").groupBy("node").agg(F.count("*").alias("own"))
    sizes = held.groupBy("node").agg(F.first("n_shingles").alias("n"))
    return sizes.join(own, "node", "left").select("node", "n", F.expr("(5 * n - 9 * coalesce(own, 0)) div 4").alias("reach"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, node, root and component_id of every document.

    Texts link when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest doc_id
    reachable by links. A text without words links with nothing, whatever
    else is equal, and is its own component. Repeated rows stay. ``node``
    identifies the set, ``text_key`` (an MD5) the text, and ``root`` the
    component, also where a doc_id is NULL or stands for several texts.
    """
    texts = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    everyone = Window.partitionBy("key")
    shared = (
        texts.select("text").mapInArrow(_keys, "key long, node long, cut int, spare int")
        .withColumn("low", F.min("node").over(everyone)).withColumn("high", F.max("node").over(everyone)).withColumn("size", F.count("*").over(everyone))
        .filter("low < high").select("key", "node", "cut", "spare", "size").distinct()
    )
    commonest = Window.partitionBy("node", "cut").orderBy(F.desc("size"), "key")
    shared = shared.withColumn("rank", F.row_number().over(commonest)).filter("rank > spare").select("key", "node", "size")
    shared = stored(shared, "regions")
    central = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    order = Window.partitionBy("key").orderBy(F.desc("weight"), "node")
    regions = stored(shared.select("key", "node").join(central, "node").select("key", "node", F.row_number().over(order).alias("place")), "regions")
    profiles = stored(texts.mapInArrow(partial(_profiles, wanted=_filter_of(central)), "doc_id long, text_key string, n_shingles long, node long, sketch binary, shingles binary"), "profiles")

    pivots = regions.filter("place = 1").select("key", F.col("node").alias("b"))
    votes = regions.filter("place > 1").select("key", F.col("node").alias("a")).join(pivots, "key").groupBy("a", "b").agg(F.count("*").alias("n"))
    nearest = votes.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    near = stored(_measured(nearest, profiles), "distances")
    roots = components(near.filter(F.col("high") <= DISTANCE).select("a", "b"))
    window = near.select(F.col("a").alias("node"), F.col("b").alias("pivot"), "low", "high").union(
        near.select(F.col("b").alias("node"), F.col("b").alias("pivot"), F.lit(0.0).alias("low"), F.lit(0.0).alias("high")).distinct())
    window = stored(window.groupBy("node").agg(F.min(F.struct("low", "high", "pivot")).alias("nearest")).select("node", "nearest.*"), "distances")

    hubs, ends = 4, Window.partitionBy("key")
    unlike = lambda rows: rows.withColumn("low", F.min("root").over(ends)).withColumn("high", F.max("root").over(ends)).filter("low < high").drop("low", "high")
    while True:
        open_ = stored(unlike(regions.join(roots, "node", "left").select("key", "node", "place", F.coalesce("root", "node").alias("root"))), "regions")
        if open_.isEmpty():
            break
        sized = open_.join(_reaches(open_.select("node").distinct(), profiles), "node")
        sized = sized.withColumn("smallest", F.min("n").over(ends)).withColumn("farthest", F.max("reach").over(ends)).filter("smallest <= reach and n <= farthest")
        left = stored(unlike(sized).withColumn("place", F.row_number().over(ends.orderBy("place"))).drop("smallest", "farthest"), "regions")
        placed = left.join(window, "node", "left")
        hub = placed.filter(F.col("place") <= hubs).select("key", *[F.col(c).alias("h_" + c) for c in ("node", "place", "root", "n", "reach", "pivot", "low", "high")])
        apart = (F.col("h_pivot") == F.col("pivot")) & (F.greatest(F.col("h_low") - F.col("high"), F.col("low") - F.col("h_high")) > DISTANCE + 1e-9)
        fitting = (F.col("n") <= F.col("h_reach")) & (F.col("h_n") <= F.col("reach"))
        pairs = (
            placed.join(hub, "key").filter((F.col("place") > F.col("h_place")) & (F.col("root") != F.col("h_root")) & fitting & ~F.coalesce(apart, F.lit(False)))
            .select(F.least("node", "h_node").alias("a"), F.greatest("node", "h_node").alias("b")).distinct()
        )
        links = stored(_measured(pairs, profiles).filter(F.col("high") <= DISTANCE).select("a", "b"), "links")
        if not links.isEmpty():
            roots = components(links.union(roots.select("node", "root")))
        regions = left.filter(F.col("place") > hubs).select("key", "node", "place")
        hubs *= 8

    known = profiles.drop("sketch", "shingles").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return known.join(smallest, "root", "left").select(
        "doc_id", "text_key", "n_shingles", "node", "root", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` without near duplicates: of each component the smallest doc_id stays.

    Texts without words all stay. Where the smallest doc_id has several texts
    in a component, the one of smallest MD5 stays; a NULL doc_id comes last.
    Unlike texts never replace each other, whatever their doc_ids.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("_first"), F.col("text_key").alias("_text")))
    chosen = near_duplicates(docs).filter("n_shingles > 0").groupBy("root").agg(first.alias("one")).select("one._first", "one._text")
    own = Shielded(docs)
    keyed = own.table.withColumn("_key", F.md5(F.coalesce("text", F.lit("")))).withColumn("_id", F.col("doc_id"))
    wordy = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = keyed.filter(wordy).join(chosen, F.col("_id").eqNullSafe(F.col("_first")) & (F.col("_key") == F.col("_text")), "left_semi")
    return own.restored(kept.dropDuplicates(["_id", "_key"])).union(docs.filter(~wordy))
