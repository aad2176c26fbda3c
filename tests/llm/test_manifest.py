import hashlib

import pytest

from lodgeflow.llm import merkle
from lodgeflow.llm.merkle import folded, merkle_manifest, proof_digest

FIELDS = ["doc_id", "source", "text"]
SHAPE = "doc_id long, source string, text string, received string, root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def expected_roots(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))):
        groups.setdefault(row[1], []).append(leaf(*row[:3]))
    subroots = {k: tree_root(v) for k, v in groups.items()}
    return subroots, tree_root([subroots[k] for k in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])


@pytest.fixture(params=[1, 6])
def levels(request, monkeypatch):
    """One level a window makes many passes of a small table, six make one."""
    monkeypatch.setattr(merkle, "LEVELS", request.param)
    monkeypatch.setattr(merkle, "BLOCK", 3**request.param)


def test_roots_equal_those_of_plain_trees(spark, levels):
    sizes = {"a": 1, "b": 3, "é": 4, "": 2, None: 28}
    rows = [(i, source, f"text {i}\n" * (i % 4), None, 7) for source, n in sizes.items() for i in range(len(source or "xyz") * 100, len(source or "xyz") * 100 + n)]
    rows += [(None, "b", None, None, None), (1, "b", "same", None, 1), (1, "b", "same", None, 1), (5, "b", "long " * 50_000, None, 1)]
    subroots, root = expected_roots(rows)
    got = merkle_manifest(spark.createDataFrame(rows, SHAPE), FIELDS, "source", "doc_id").withColumn("again", folded("leaf", "proof")).collect()
    assert len(got) == len(rows)
    assert {r.leaf for r in got} == {leaf(*r[:3]) for r in rows}
    assert all(r.subroot == subroots[r.source] and r.root == root == r.again for r in got)


def test_proofs_find_changed_texts(spark):
    rows = [(i, "s", "one\ntwo", "one\ntwo" if i % 2 else "onetwo", 0) for i in range(5)]
    found = merkle_manifest(spark.createDataFrame(rows, SHAPE), FIELDS, "source", "doc_id", {"text": "received"}).collect()
    assert {r.doc_id: r.verified for r in found} == {i: bool(i % 2) for i in range(5)}


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, "s", "x", None, 0)], SHAPE)
    row = merkle_manifest(one, FIELDS, "source", "doc_id").withColumn("siblings", proof_digest("proof")).first()
    assert row.root == row.subroot == row.leaf == leaf(1, "s", "x") and row.siblings == digest()
    assert merkle_manifest(one.limit(0), FIELDS, "source", "doc_id").count() == 0
