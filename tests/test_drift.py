from lodgeflow.operators.drift import column_drift


def test_shift_and_unseen_rows(spark):
    earlier = spark.createDataFrame([("a", None), ("a", "x"), ("b", ""), ("b", "x")], "k string, v string")
    later = spark.createDataFrame([("a", "y"), ("c", "z")], "k string, v string")
    got = {r.column_name: tuple(r)[1:] for r in column_drift(earlier, later, ["k", "v"]).collect()}
    assert got == {"k": (2, 2, 1, 0.5), "v": (2, 2, 2, 1.0)}
    assert all(r.shift == 0 and r.unseen_rows == 0 for r in column_drift(earlier, earlier.union(earlier), ["k", "v"]).collect())
    assert all(r.shift is None and r.later_values == 0 for r in column_drift(earlier, later.limit(0), ["k", "v"]).collect())
