import pytest
from conftest import rows

from lodgeflow.operators.upsert import upsert_by_key, upsert_metrics

SCHEMA = "id string, version int, name string"
TARGET = [("1", 1, "a"), ("2", 5, "b")]
BATCH = [("2", 2, "c"), ("2", 3, "d"), ("3", 1, "e")]
RESULT = [("1", 1, "a"), ("2", 3, "d"), ("3", 1, "e")]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**9])
def test_upsert_replaces_whole_rows_and_inserts(spark, broadcast_bytes):
    target = spark.createDataFrame(TARGET, SCHEMA)
    batch = spark.createDataFrame(BATCH, SCHEMA)
    merged = upsert_by_key(target, batch, ["id"], ["version"], broadcast_bytes=broadcast_bytes)
    assert rows(merged) == RESULT


def test_upsert_twice_equals_once_and_empty_batch_changes_nothing(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    batch = spark.createDataFrame(BATCH, SCHEMA)
    once = upsert_by_key(target, batch, ["id"], ["version"])
    twice = upsert_by_key(spark.createDataFrame(rows(once), SCHEMA), batch, ["id"], ["version"])
    assert rows(twice) == RESULT
    empty = upsert_by_key(target, spark.createDataFrame([], SCHEMA), ["id"], ["version"])
    assert rows(empty) == sorted(TARGET, key=repr)


def test_upsert_into_no_table_reduces_the_batch(spark):
    assert rows(upsert_by_key(None, spark.createDataFrame(BATCH, SCHEMA), ["id"], ["version"])) == [
        ("2", 3, "d"), ("3", 1, "e")]


def test_upsert_rejects_null_keys(spark):
    batch = spark.createDataFrame([(None, 1, "x")], SCHEMA)
    with pytest.raises(Exception, match="NULL"):
        upsert_by_key(spark.createDataFrame(TARGET, SCHEMA), batch, ["id"]).collect()


def test_small_batches_broadcast_their_keys(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    merged = upsert_by_key(target, spark.createDataFrame(BATCH, SCHEMA), ["id"], broadcast_bytes=10**6)
    assert "BroadcastHashJoin" in merged._jdf.queryExecution().executedPlan().toString()


def test_merge_metrics_laws(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    batch = spark.createDataFrame(BATCH, SCHEMA)
    m = upsert_metrics(target, batch, ["id"]).first()
    assert (m.target_keys, m.batch_keys, m.inserted, m.replaced, m.kept, m.result_keys) == (2, 2, 1, 1, 1, 3)
