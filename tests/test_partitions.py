"""Merges that touch a part of a table leave the rest of it alone."""

import os

from conftest import rows

from lodgeflow.plans.etl import Warehouse, read_table, run_etl
from lodgeflow.plans.specs import CALENDAR, REVIEWS
from lodgeflow.sources.tables import live_partitions

SHAPE = ", ".join(f"{c} string" for c in CALENDAR.columns)


def night(listing, date, price="$10.00"):
    return (listing, date, "t", price, price, "1", "30")


def files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names}


def test_a_months_batch_leaves_other_months_files(spark, scratch):
    house = Warehouse(f"{scratch}/raw", f"{scratch}/curated", "lf_months")
    first = [night("1", "2026-10-01"), night("1", "2026-11-01"), night("2", "2026-11-02"), night("2", "soon"), night("3", "2026-12-01")]
    run_etl(spark, CALENDAR, house, raw=spark.createDataFrame(first, SHAPE))
    before = files(house.table_root(CALENDAR.table))
    held = live_partitions(spark, house.table_root(CALENDAR.table))
    assert set(held) == {"month=2026-10", "month=2026-11", "month=2026-12", "month=other"}
    old = spark.table(f"lf_months.{CALENDAR.table}")

    batch = [night("1", "2026-11-01", "$99.00"), night("4", "2026-11-30")]
    run_etl(spark, CALENDAR, house, raw=spark.createDataFrame(batch, SHAPE), quarantine=False)
    now = live_partitions(spark, house.table_root(CALENDAR.table))
    assert {k for k in now if now[k] != held[k]} == {"month=2026-11"}
    after = files(house.table_root(CALENDAR.table))
    assert all(after[name] == changed for name, changed in before.items())
    want = sorted([("1", "2026-10-01", 10), ("1", "2026-11-01", 99), ("2", "2026-11-02", 10), ("2", "soon", 10), ("3", "2026-12-01", 10), ("4", "2026-11-30", 10)])
    for table in (read_table(spark, house, CALENDAR.table), spark.table(f"lf_months.{CALENDAR.table}")):
        assert table.columns == [*CALENDAR.columns, "key"]
        assert sorted((r.listing_id, r.date, r.price) for r in table.collect()) == want
    assert old.count() == 5  # a query that began before the merge still reads its version


def test_a_stopped_merge_is_never_seen(spark, scratch):
    house = Warehouse(f"{scratch}/raw", f"{scratch}/curated", "lf_stopped")
    run_etl(spark, CALENDAR, house, raw=spark.createDataFrame([night("1", "2026-10-01")], SHAPE))
    before = rows(read_table(spark, house, CALENDAR.table))
    merged = run_etl(spark, CALENDAR, house, raw=spark.createDataFrame([night("1", "2026-10-01", "$5.00")], SHAPE), quarantine=False).path
    os.remove(f"{merged}/_SUCCESS")
    assert rows(read_table(spark, house, CALENDAR.table)) == before


def test_appended_rows_leave_earlier_files(spark, scratch):
    house = Warehouse(f"{scratch}/raw", f"{scratch}/curated", "lf_append")
    shape = ", ".join(f"{c} string" for c in REVIEWS.columns)
    review = lambda i: ("1", i, "2026-01-01", "7", "Ana", "made-up comment")
    for i in "abc":
        run_etl(spark, REVIEWS, house, raw=spark.createDataFrame([review(i)], shape), replace=False)
    assert len(live_partitions(spark, house.table_root(REVIEWS.table))) == 3
    assert rows(spark.table(f"lf_append.{REVIEWS.table}")) == [review(i) for i in "abc"]


def test_empty_table_keeps_its_columns(spark, scratch):
    house = Warehouse(f"{scratch}/raw", f"{scratch}/curated", "lf_empty")
    for batch, n in (([], 0), ([night("1", "2026-10-01")], 1), ([], 1)):
        run_etl(spark, CALENDAR, house, raw=spark.createDataFrame(batch, SHAPE))
        assert read_table(spark, house, CALENDAR.table).count() == n == spark.table(f"lf_empty.{CALENDAR.table}").count()
