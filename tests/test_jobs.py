import os

from conftest import rows
from pyspark.sql import functions as F

from lodgeflow.operators.rows import blanks_to_empty
from lodgeflow.plans.etl import Warehouse, read_table, run_etl, upsert_batch
from lodgeflow.plans.specs import CALENDAR, LISTINGS, LISTINGS_TEXT, REVIEWS
from lodgeflow.sources.csv import land_raw_csv, scan_raw_csv
from lodgeflow.sources.tables import complete_versions


def _warehouse(scratch):
    return Warehouse(raw_root=f"{scratch}/raw", curated_root=f"{scratch}/curated", database="lf_jobs")


def _land(spark, folder, warehouse, *names):
    for n in names:
        land_raw_csv(spark.read.parquet(f"{folder}/{n}.parquet"), warehouse.raw_root, n)


def test_listings_job_laws(spark, odd, scratch):
    wh = _warehouse(scratch)
    _land(spark, odd, wh, "listings")
    run_etl(spark, LISTINGS, wh)
    first = read_table(spark, wh, LISTINGS.table)
    assert first.count() == first.select("id").distinct().count()
    for c in LISTINGS_TEXT:
        assert first.filter(~F.col(c).rlike("^([a-z0-9]([a-z0-9 ]*[a-z0-9])?)?$")).count() == 0
    assert first.filter(F.col("id") == "").count() == 0
    assert all(first.filter(F.col(c).isNull()).count() == 0 for c in first.columns)
    before = rows(first)
    run_etl(spark, LISTINGS, wh)
    assert rows(read_table(spark, wh, LISTINGS.table)) == before
    assert rows(spark.table(f"lf_jobs.{LISTINGS.table}")) == before


def test_calendar_job_one_row_per_pair_and_types(spark, odd, scratch):
    wh = _warehouse(scratch)
    _land(spark, odd, wh, "calendar")
    run_etl(spark, CALENDAR, wh)
    table = read_table(spark, wh, CALENDAR.table)
    assert dict(table.dtypes) == {"listing_id": "string", "date": "string", "available": "string", "price": "int",
                                  "adjusted_price": "int", "minimum_nights": "string",
                                  "maximum_nights": "string", "key": "string"}
    assert table.count() == table.select("listing_id", "date").distinct().count()
    raw = blanks_to_empty(spark.read.parquet(f"{odd}/calendar.parquet")).filter(F.col("listing_id") != "")
    assert table.count() == raw.select("listing_id", "date").distinct().count()
    assert table.filter((F.col("minimum_nights") == "") | F.col("minimum_nights").isNull()).count() == 0
    assert table.filter(F.col("key") != F.concat("listing_id", "date")).count() == 0


def test_reviews_job_keeps_repeats(spark, odd, scratch):
    wh = _warehouse(scratch)
    _land(spark, odd, wh, "reviews")
    run_etl(spark, REVIEWS, wh)
    table = read_table(spark, wh, REVIEWS.table)
    source = blanks_to_empty(spark.read.parquet(f"{odd}/reviews.parquet")).filter(F.col("listing_id") != "")
    assert table.exceptAll(source).count() == 0 and source.exceptAll(table).count() == 0


def test_quarantine_accounts_for_every_dropped_row(spark, odd, scratch):
    wh = _warehouse(scratch)
    _land(spark, odd, wh, "calendar")
    result = run_etl(spark, CALENDAR, wh)
    side = spark.read.parquet(result.quarantine_path)
    raw = scan_raw_csv(spark, wh.raw_root, "calendar", CALENDAR.columns, multiline=False)
    distinct = raw.dropDuplicates()
    counts = {r.reason: r["count"] for r in side.groupBy("reason").count().collect()}
    assert counts.get("repeated_row", 0) == raw.count() - distinct.count()
    assert counts.get("blank_key", 0) == distinct.filter(F.col("listing_id") == "").count()


def test_upsert_batch_replaces_and_inserts(spark, odd, scratch):
    wh = _warehouse(scratch)
    _land(spark, odd, wh, "listings", "listings_updates")
    run_etl(spark, LISTINGS, wh)
    before = read_table(spark, wh, LISTINGS.table)
    batch_raw = scan_raw_csv(spark, wh.raw_root, "listings_updates", LISTINGS.columns)
    upsert_batch(spark, LISTINGS, wh, batch_raw)
    after = read_table(spark, wh, LISTINGS.table)
    batch_ids = LISTINGS.clean(batch_raw, dedupe=False).select("id").distinct()
    kept = before.join(batch_ids, "id", "left_anti")
    assert after.count() == kept.count() + batch_ids.count()
    assert after.join(batch_ids, "id", "left_semi").count() == batch_ids.count()
    assert rows(after.join(batch_ids, "id", "left_anti")) == rows(kept)
    snapshot = rows(after)
    upsert_batch(spark, LISTINGS, wh, batch_raw)
    assert rows(read_table(spark, wh, LISTINGS.table)) == snapshot
    assert len(complete_versions(spark, wh.table_root(LISTINGS.table))) == 3


def test_partial_version_is_invisible(spark, small, scratch):
    wh = _warehouse(scratch)
    _land(spark, small, wh, "calendar")
    run_etl(spark, CALENDAR, wh, quarantine=False)
    good = rows(read_table(spark, wh, CALENDAR.table))
    stray = f"{wh.table_root(CALENDAR.table)}/v99999999999999999999-partial"
    os.makedirs(stray)
    spark.range(3).write.mode("append").parquet(stray)
    os.remove(f"{stray}/_SUCCESS")
    assert rows(read_table(spark, wh, CALENDAR.table)) == good


def test_quarantine_same_with_and_without_fingerprint_prefilter(spark, odd):
    from lodgeflow.operators.profiles import quarantine_rows

    raw = spark.read.parquet(f"{odd}/calendar.parquet")
    damaged = {c: (lambda col: col.try_cast("int")) for c in ("price",)}
    a = quarantine_rows(raw, "listing_id", damaged, broadcast_bytes=10**9)
    b = quarantine_rows(raw, "listing_id", damaged, broadcast_bytes=0)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.filter("reason = 'repeated_row'").count() == raw.count() - raw.na.fill("").dropDuplicates().count()


def test_heavily_repeated_row_expands_to_every_copy(spark):
    from lodgeflow.operators.profiles import quarantine_rows

    df = spark.range(10050).selectExpr("'7316' AS listing_id", "'2026-09-14' AS date")
    got = quarantine_rows(df, "listing_id").groupBy("reason").count().collect()
    assert [(r.reason, r["count"]) for r in got] == [("repeated_row", 10049)]


def test_calendar_job_only_money_may_be_null(spark, odd, scratch):
    wh = _warehouse(scratch)
    _land(spark, odd, wh, "calendar")
    run_etl(spark, CALENDAR, wh, quarantine=False)
    table = read_table(spark, wh, CALENDAR.table)
    for c in table.columns:
        nulls = table.filter(F.col(c).isNull()).count()
        assert nulls == 0 or c in ("price", "adjusted_price"), c
    assert table.filter(F.col("price").isNull()).count() > 0


def test_a_key_with_a_third_of_the_rows_reduces_to_one(spark, scratch):
    from lodgeflow.operators.keys import precombine_by_key

    hot = spark.range(30000).selectExpr("'7316' AS listing_id", "'2026-09-14' AS date",
                                        "cast(id % 997 AS string) AS price")
    rest = spark.range(60000).selectExpr("cast(id AS string) AS listing_id", "'2026-09-14' AS date",
                                         "'1' AS price")
    got = precombine_by_key(hot.unionByName(rest).repartition(8), ["listing_id", "date"])
    assert got.count() == 60000
    assert [tuple(r) for r in got.filter("listing_id = '7316'").collect()] == [("7316", "2026-09-14", "996")]


def test_run_all_stops_at_the_first_failure(spark, small, scratch):
    import pytest

    from lodgeflow.plans.etl import run_all

    wh = _warehouse(scratch)
    _land(spark, small, wh, "calendar")
    with pytest.raises(Exception):
        run_all(spark, [LISTINGS, CALENDAR], wh)
    assert read_table(spark, wh, CALENDAR.table) is None
