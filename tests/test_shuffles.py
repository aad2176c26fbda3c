"""How much the jobs move and write: rows travel once, beside rows like them."""

import re

from conftest import rows
from pyspark.sql import functions as F

from lodgeflow.operators.profiles import quarantine_rows
from lodgeflow.operators.upsert import merge_gathered, merge_prepared, prepare_batch, split_by_batch
from lodgeflow.plans.etl import divided, one_row_per_key, undivided
from lodgeflow.plans.specs import CALENDAR

SHAPE = ", ".join(f"{c} string" for c in CALENDAR.columns)


def nights(spark, *days, price="$10.00"):
    return spark.createDataFrame([(home, day, "t", price, price, "", "30") for home, day in days], SHAPE)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_divided_table_is_gathered_by_the_shuffle_that_reduces_its_keys(spark):
    days = nights(spark, ("1", "2026-10-01"), ("1", "2026-10-01"), ("1", "2026-11-01"), ("2", "soon"))
    table = one_row_per_key(CALENDAR, CALENDAR.clean(days, dedupe=False))
    assert len(re.findall(r"Exchange hashpartitioning\(listing_id#\d+, month#\d+", plan(table))) == plan(table).count("Exchange") == 1
    assert rows(table.select("month", "key")) == [("2026-10", "12026-10-01"), ("2026-11", "12026-11-01"), ("other", "2soon")]


def test_a_merge_moves_stored_and_incoming_rows_once(spark):
    month = lambda df: df.withColumn("month", F.substring("date", 1, 7))
    stored = month(nights(spark, ("1", "2026-10-01"), ("1", "2026-10-02"), ("2", "2026-11-01")))
    batch = prepare_batch(month(nights(spark, ("1", "2026-10-02"), ("3", "2026-11-01"), price="$7.00")), CALENDAR.keys)
    merged = merge_gathered(stored, batch, ["listing_id", "month"])
    assert rows(merged) == rows(merge_prepared(stored, batch, 0))
    assert "Join" not in plan(merged) and plan(merged.drop("month")).count("REPARTITION_BY_COL") == 1
    assert rows(merge_gathered(None, batch, ["listing_id", "month"])) == rows(batch.rows)
    batch.release()


def test_repeated_rows_are_found_alike_when_gathered(spark):
    raw = nights(spark, *[("1", "2026-10-01")] * 3, ("1", "2026-11-01"), ("", "soon"), ("", "soon"))
    gathered = quarantine_rows(raw, "listing_id", broadcast_bytes=0, near=CALENDAR.near)
    assert rows(gathered) == rows(quarantine_rows(raw, "listing_id", broadcast_bytes=10**9))
    assert re.search(r"hashpartitioning\(listing_id#\d+, month#\d+", plan(gathered))


def test_only_rows_that_may_repeat_are_grouped_however_many_do(spark):
    single = [(str(home), "2026-10-01") for home in range(2000)]
    raw = nights(spark, *single, *[(str(home), "2026-10-02") for home in range(40)] * 2, ("", "soon"))
    found = quarantine_rows(raw, "listing_id", broadcast_bytes=320)  # 40 repeated rows, places for 1,280
    assert rows(found) == rows(quarantine_rows(raw, "listing_id", broadcast_bytes=0)) and found.count() == 41
    assert "BroadcastHashJoin" in plan(found)


def test_a_merge_leaves_rows_of_other_listings_where_they_are(spark):
    stored = nights(spark, ("1", "2026-10-01"), ("1", "2026-10-02"), ("2", "2026-11-01"), ("3", "soon"))
    batch = prepare_batch(nights(spark, ("1", "2026-10-02"), ("4", "2026-10-02"), price="$7.00"), CALENDAR.keys)
    near, others = split_by_batch(stored, batch, 1000)
    assert rows(near.select("listing_id", "date")) == [("1", "2026-10-01"), ("1", "2026-10-02")]
    assert rows(others.select("listing_id", "date")) == [("2", "2026-11-01"), ("3", "soon")]
    assert "hashpartitioning" not in plan(others).split("InMemoryRelation")[0]
    assert rows(merge_gathered(near, batch, ["listing_id"]).unionByName(others)) == rows(merge_prepared(stored, batch, 0))
    whole, none = split_by_batch(stored, batch, 8)  # two listings take 16 bytes
    assert none is None and rows(whole) == rows(stored)
    batch.release()


def test_shuffled_rows_carry_the_month_once(spark):
    days = nights(spark, *[("1", day) for day in ("2026-10-14", "-14", "other", "other-14", "", "2026-10", "2026-10-14 ")])
    table = CALENDAR.clean(days, dedupe=False)
    short = divided(CALENDAR, table)
    assert ("2026-10", "-14") in rows(short.select("month", "date")) and ("other", "-14") in rows(short.select("month", "date"))
    assert rows(undivided(CALENDAR, short).select(*table.columns)) == rows(table)
