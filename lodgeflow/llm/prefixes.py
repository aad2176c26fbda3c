"""The prefix trie of conversations, and what training on shared prefixes once would save.

Every sequence of first turns has a digest. A count-min sketch of all digests
proves most of them to occur once: from there on a conversation is alone, and
its nodes are written where they are. Only prefixes that may be shared are
shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.countmin import may_repeat, repeated_cells
from lodgeflow.llm.ranks import positioned, running
from lodgeflow.llm.storage import stored

_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NO_ENDS = hashlib.sha256().hexdigest()


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row per turn: its prefix's digest (x, y), that of the prefix before it (px, py), and the turn's size.

    A digest joins the hashes of all its turns, each with its position, by
    exclusive or, so windows over parts of a long conversation can be combined.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv"), "turn", said.alias("said"), F.octet_length(text).alias("bytes"))
    placed = positioned(stored(rows, "turns"), ["conv"], ["turn", "said"])
    hashed = stored(placed.withColumns({"hx": F.xxhash64(F.lit(1), "pos", "said"), "hy": F.xxhash64("said", "pos", F.lit(2))}).drop("said", "turn"), "turn-hashes")
    chained = running(hashed, ["conv"], "pos", {"x": ("bit_xor", "hx"), "y": ("bit_xor", "hy")})
    return chained.select("conv", (F.col("pos") + 1).alias("depth"), "size", "x", "y", F.expr("x ^ hx").alias("px"), F.expr("y ^ hy").alias("py"), "bytes")


def _screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``shared`` and ``parent_shared``, false from where the sketch proves a single owner."""
    sketch = repeated_cells(prefixes, ["x", "y"])
    names = prefixes.columns
    x, y = names.index("x"), names.index("y")

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            single = ~may_repeat(sketch, [batch.column(x), batch.column(y)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(single.astype("int64"))], names=[*names, "single"])

    found = stored(prefixes.mapInArrow(screen, prefixes.withColumn("single", F.lit(1).cast("long")).schema), "estimates")
    alone = running(found.withColumn("at", F.col("depth") - 1), ["conv"], "at", {"alone": ("sum", "single")})
    return alone.select(*names, (F.col("alone") == 0).alias("shared"), (F.col("alone") == F.col("single")).alias("parent_shared"))


def _ends(finished: DataFrame) -> DataFrame:
    """For each (x, y): SHA-256 of the comma-joined ascending conv ids. One task reads a node's ids as a stream."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            keys, done = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), []
            for key, conv in zip(keys, batch.column(2).to_pylist()):
                if key == node:
                    state.update(b",%d" % conv)
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(b"%d" % conv)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["x", "y", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], names=["x", "y", "ends_sha256"])

    rows = finished.select("x", "y", "conv").repartition("x", "y").sortWithinPartitions("x", "y", "conv")
    return rows.mapInArrow(digest, "x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; a conversation's rows count in
    the order of ``turn`` (NULL first, ties in a fixed order), NULL roles and
    texts as empty, rows without conv_id not at all. ``conversations`` may name
    further conv_ids, which have no turns. A node's columns: conv_id (its
    smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes below it or itself), saved_tokens (UTF-8 bytes of
    last texts in its subtree that members repeat) and ends_sha256 (of the ids
    of the members that end there). No conversation, no rows.
    """
    prefixes = stored(_screened(stored(_prefixes(turns), "prefixes")), "screened")
    ids = prefixes.filter("depth = 1").select("conv")
    silent = None
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv")).filter("conv IS NOT NULL").distinct()
        silent = stored(named.join(ids, "conv", "left_anti"), "silent")
        ids = ids.union(silent)
    first, n_convs = ids.agg(F.min("conv"), F.count("*")).first()

    is_end, alone = F.col("depth") == F.col("size"), F.sha2(F.col("conv").cast("string"), 256)
    single = prefixes.filter("NOT shared").select(
        F.col("conv").alias("conv_id"), "depth", "px", "py", "parent_shared", F.lit(1).cast("long").alias("n_convs"), F.when(is_end, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), F.when(is_end, alone).otherwise(_NO_ENDS).alias("ends_sha256"))
    tails = single.filter("NOT parent_shared").withColumn("parent_conv_id", F.col("conv_id"))
    heads = single.filter("parent_shared")

    rows = prefixes.filter("shared")
    grouped = rows.groupBy("x", "y", "px", "py", "depth", "bytes").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"))
    grouped = stored(grouped, "shared-prefixes")
    children = grouped.select("px", "py").union(heads.select("px", "py")).groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = grouped.join(children, ["x", "y"], "left").fillna(0, ["n_children"])
    nodes = stored(nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("bytes")), "shared-nodes")

    # A node's sums are those of its members, each of which owns the nodes where it is the smallest.
    owned = nodes.select(F.col("conv_id").alias("conv"), "depth", "own", F.expr("CAST(n_children = 0 AS long)").alias("leaf"))
    known = rows.select("conv", "depth", "size", "x", "y").join(owned, ["conv", "depth"], "left")
    last = prefixes.filter("NOT shared AND parent_shared").select("conv", "depth", "size", F.lit(None).cast("long").alias("x"), F.lit(None).cast("long").alias("y"),
                                                               F.lit(0).cast("long").alias("own"), F.lit(1).cast("long").alias("leaf"))
    upward = stored(known.unionByName(last).fillna(0, ["own", "leaf"]).withColumn("up", F.col("size") - F.col("depth")), "owned")
    summed = running(upward, ["conv"], "up", {"saved_tokens": ("sum", "own"), "n_leaves": ("sum", "leaf")})
    sums = summed.filter("x IS NOT NULL").groupBy("x", "y").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    finished = rows.filter(is_end).select("x", "y", "conv")
    if silent is not None:
        finished = finished.union(silent.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv"))
    ends = stored(_ends(finished), "ends")
    whole = nodes.join(sums, ["x", "y"]).join(ends, ["x", "y"], "left").fillna(_NO_ENDS, ["ends_sha256"])
    columns = [c for c in _NODE if c != "parent_conv_id"]
    below = whole.select("px", "py", *columns).unionByName(heads.select("px", "py", *columns))
    parents = nodes.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    deep = below.filter("depth > 1").join(parents, ["px", "py"])
    top = below.filter("depth = 1").withColumn("parent_conv_id", F.lit(first).cast("long"))

    own, leaves, upper = nodes.agg(F.sum("own"), F.count_if(F.col("n_children") == 0), F.count_if(F.col("depth") == 1)).first()
    tops, starts = heads.agg(F.count("*"), F.count_if(F.col("depth") == 1)).first()
    silence = ends.filter("x = 0 AND y = 0").first()
    root = [(first, 0, None, n_convs, upper + starts, max(leaves + tops, 1), own or 0, silence.ends_sha256 if silence else _NO_ENDS)]
    shape = ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in _NODE)
    found = turns.sparkSession.createDataFrame(root if n_convs else [], shape)
    return found.unionByName(top.select(_NODE)).unionByName(deep.select(_NODE)).unionByName(tails.select(_NODE))
