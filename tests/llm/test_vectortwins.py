import numpy as np
import pytest

from lodgeflow.llm.vectortwins import near_duplicate_vectors

SHAPE = "vec_id long, embedding array<float>, label int, n_links string"


def groups(rows, least=0.98):
    """Links and components from all pairs, in double precision."""
    able = [r for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for a in able:
        for b in able:
            if a[0] >= b[0] or a[2] != b[2] or len(a[1]) != len(b[1]):
                continue
            x, y = np.array(a[1], np.float32).astype(float), np.array(b[1], np.float32).astype(float)
            if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[a[0]] += 1
                links[b[0]] += 1
                low, high = sorted((root[a[0]], root[b[0]]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {k: (links[k], root[k], root[k] == k) for k in root}


@pytest.mark.parametrize("block_rows", [2_048, 7])
def test_equals_all_pairs(spark, block_rows):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 16))
    # close to the threshold on both sides, so that chains form
    near = [centres[i % 6] + draw.normal(size=16) * 0.13 for i in range(120)]
    rows = [(1_000 - i, [float(x) for x in v * 10.0 ** (i % 9 - 4)], i % 2, "") for i, v in enumerate(near)]
    rows += [(2_000 + i, rows[0][1], rows[0][2], "") for i in range(4)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(3_000 + i, v, 0, None) for i, v in enumerate(odd)] + [(4_000 + i, rows[0][1], None, None) for i in range(2)]
    want = groups(rows)
    assert max(n for n, _, _ in want.values()) > 4 and len({c for _, c, _ in want.values()}) < len(rows) - 20
    got = near_duplicate_vectors(spark.createDataFrame(rows, SHAPE), block_rows=block_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want and len(got) == len(rows)


def test_empty_table_and_missing_id(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SHAPE)).count() == 0
    row = near_duplicate_vectors(spark.createDataFrame([(None, [1.0, 0.0], 1, "")], SHAPE)).first()
    assert (row.vec_id, row.n_links, row.component_id, row.kept) == (None, 0, None, True)
