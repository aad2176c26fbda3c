import hashlib
import random

import pytest

from lodgeflow.llm import countmin, ranks
from lodgeflow.llm.prefixes import prefix_trie

SHAPE = "conv_id long, turn long, role string, text string, depth int"


def trie(turns, silent=()):
    """The trie as a plain dictionary of prefixes."""
    talks = {c: () for c in silent}
    for conv, turn, role, text, _ in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[conv] = (*talks.get(conv, ()), (role or "", text or ""))
    members = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(conv)
    below = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}
    leaves, saved, out = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in below[p]) or 1
        saved[p] = sum(saved[q] for q in below[p]) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
        ends = ",".join(str(c) for c in sorted(members[p]) if len(talks[c]) == len(p))
        out.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(below[p]), leaves[p], saved[p],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("cells, run", [(26, 4_096), (3, 2)])
def test_equals_a_plain_trie(spark, monkeypatch, cells, run):
    """Also with a sketch so small that it proves nothing, and windows of two rows."""
    monkeypatch.setattr(countmin, "MOST_BITS", max(cells, 3))
    monkeypatch.setattr(countmin, "LEAST_BITS", 3)
    monkeypatch.setattr(countmin, "_PIECE", 8)
    monkeypatch.setattr(ranks, "RUN_ROWS", run)
    draw = random.Random(5)
    # made-up chat turns, few enough that many conversations share a beginning
    turns = [(c, t, draw.choice(["user", "assistant"]), draw.choice(["hi", "né", ""]), 1) for c in range(60) for t in range(draw.randrange(1, 7))]
    turns += [(c, t, "user", f"line {t}", 1) for c in (100, 101, 102) for t in range(11)] + [(103, None, None, None, 1), (103, 0, "user", "hi", 1), (None, 1, "user", "hi", 1)]
    got = prefix_trie(spark.createDataFrame(turns, SHAPE), spark.createDataFrame([(7,), (200,), (201,)], "conv_id long")).collect()
    assert sorted((tuple(r) for r in got), key=repr) == trie(turns, [200, 201])


def test_no_conversation_gives_no_row(spark):
    assert prefix_trie(spark.createDataFrame([], SHAPE)).count() == 0


def test_long_texts_and_equal_conversations(spark):
    turns = [(c, 1, "user", "long " * 100_000, 0) for c in (3, 2, 9)]
    root, only = sorted(prefix_trie(spark.createDataFrame(turns, SHAPE)).collect(), key=lambda r: r.depth)
    assert (root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (3, 1, 1, 1_000_000)
    assert (only.conv_id, only.ends_sha256) == (2, hashlib.sha256(b"2,3,9").hexdigest())
