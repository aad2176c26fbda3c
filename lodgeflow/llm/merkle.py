"""A Merkle manifest of a dataset: one digest for the whole, and a proof for every row.

Every row is a leaf. The leaves of a group, in order, form a tree in which up
to three neighbours share a parent, and the groups' roots form one more tree.
Lag and lead columns at fixed offsets supply a node's siblings. A window never
holds more than ``3 ** LEVELS`` rows, whatever the size of a group: it climbs
that many levels, and its tops are the rows of the next pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.ranks import positioned
from lodgeflow.llm.storage import stored

FANOUT = 3
#: Levels that one window climbs.
LEVELS = 6
BLOCK = FANOUT**LEVELS

_PROOF = "array<struct<before: string, after: string>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as ``-`` if NULL, else its UTF-8 byte count, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def _climbed(nodes: DataFrame) -> DataFrame:
    """``LEVELS`` levels of every tree: each node's ``steps`` and, in the first row of a block, its ``top``.

    ``nodes`` has tree, pos and size (of the tree), node, and whatever else is to be kept.
    """
    window = Window.partitionBy("tree", F.expr(f"pos div {BLOCK}")).orderBy("pos")
    climbed, fill = nodes.withColumn("top", F.col("node")), []
    for level in range(LEVELS):
        step = FANOUT**level
        index, count = f"(pos div {step})", f"((size + {step - 1}) div {step})"
        slot = F.expr(f"{index} % {FANOUT}")
        to_come = F.expr(f"{count} - 1 - {index}")
        inner = F.expr(f"pos % {step} = 0 and {count} > 1")
        near = {k: (F.lag("top", -k * step) if k < 0 else F.lead("top", k * step)).over(window) for k in (-2, -1, 1, 2)}
        climbed = climbed.withColumns({f"near{k}": v for k, v in near.items()})
        masked = lambda k, there: F.when(there, F.col(f"near{k}")).otherwise("")
        before = F.concat(masked(-2, slot == 2), masked(-1, slot >= 1))
        after = F.concat(masked(1, (slot <= 1) & (to_come >= 1)), masked(2, (slot == 0) & (to_come >= 2)))
        climbed = climbed.withColumn(f"step{level}", F.when(inner, F.struct(before.alias("before"), after.alias("after"))))
        parent = F.sha2(F.concat("top", f"step{level}.after"), 256)
        climbed = climbed.withColumn("top", F.when(inner & (slot == 0), parent).when(F.expr(f"{count} = 1"), F.col("top")))
        climbed = climbed.drop(*[f"near{k}" for k in near])
        # Only the first leaf below a node has its step; the leaves after it take it over.
        fill.append(F.last(f"step{level}", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0)))
    return climbed.select(*nodes.columns, "top", F.array_compact(F.array(*fill)).cast(_PROOF).alias("steps"))


def _proven(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with what ``finish`` adds to the single top of each tree, and ``proof`` up to there and on."""
    climbed = stored(_climbed(nodes), "merkle")
    tops = climbed.filter(F.col("pos") % BLOCK == 0)
    tops = tops.select("tree", F.expr(f"pos div {BLOCK}").alias("pos"), F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"), F.col("top").alias("node"))
    most = tops.agg(F.max("size")).first()[0]
    above = _proven(tops, finish) if most and most > 1 else finish(tops)
    above = above.select(F.col("tree").alias("_tree"), F.col("pos").alias("_block"), F.col("proof").alias("_rest"),
                         *[c for c in above.columns if c not in ("tree", "pos", "size", "node", "proof")])
    joined = climbed.join(above, (F.col("tree") == F.col("_tree")) & (F.expr(f"pos div {BLOCK}") == F.col("_block")))
    return joined.withColumn("proof", F.concat("steps", "_rest")).drop("_tree", "_block", "_rest", "steps", "top")


def _joined_trees(tops: DataFrame) -> DataFrame:
    """The tops of all trees as the leaves of one more: adds subroot, root and the proof between them."""
    leaves = positioned(stored(tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node"), "subroots"), [], ["of"])
    end = lambda top: top.select("tree", "pos", F.col("node").alias("root"), F.array().cast(_PROOF).alias("proof"))
    return _proven(leaves, end).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("node").alias("subroot"), "root", "proof")


def merkle_manifest(docs: DataFrame, fields: list[str], group: str, order: str, received: Mapping[str, str] | None = None) -> DataFrame:
    """One row per document: ``order``, ``group``, leaf, subroot, root and proof.

    A leaf is the digest of ``fields``. Leaves of a group ascend by ``order``
    (NULL first, ties by leaf, so equal rows may stand in any order without
    changing a digest); groups ascend by name, NULL first. ``proof`` lists for
    each level the digests before and after the node, so that ``folded(leaf,
    proof)`` gives the root again. An empty table gives no rows; columns that
    are not named are ignored, texts may have any length.

    ``received`` names columns that hold what arrived in place of a field. It
    adds ``folded_root``, the root that the row as received gives with its
    original siblings, and ``verified``, whether that is the root.
    """
    column = {name: F.col(f"`{name}`") for name in fields}
    arrived = {**column, **{name: F.col(f"`{other}`") for name, other in (received or {}).items()}}
    leaves = docs.select(
        # A NULL group and an empty name stay apart, and NULL comes first.
        F.coalesce(F.concat(F.lit("."), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"),
        row_digest([*column.values()]).alias("node"), *([row_digest([*arrived.values()]).alias("arrived")] if received else []),
    )
    proven = _proven(positioned(stored(leaves, "leaves"), ["tree"], ["order", "node"]), _joined_trees)
    found = [F.col("order").alias(order), F.col("group").alias(group), F.col("node").alias("leaf"), "subroot", "root", "proof"]
    if not received:
        return proven.select(*found)
    return proven.withColumn("folded_root", folded("arrived", "proof")).select(*found, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
