import duckdb
from conftest import rows

from lodgeflow.operators.keys import (
    approx_distinct_keys,
    approx_distinct_rows,
    duplicate_key_groups,
    precombine_by_key,
    row_counts,
)

SCHEMA = "k string, d string, v string"


def test_duplicate_key_groups_keep_null_apart_from_empty(spark):
    df = spark.createDataFrame(
        [(None, "1", "a"), (None, "1", "b"), ("", "1", "c"), ("", "1", "c"), ("x", "1", "d"), ("X", "1", "e")], SCHEMA
    )
    assert rows(duplicate_key_groups(df, ["k", "d"])) == [("", "1", 2), (None, "1", 2)]


def test_precombine_keeps_greatest_ordering_value(spark):
    df = spark.createDataFrame(
        [("1", "2026-01-01", "a"), ("1", "2026-03-01", "b"), ("1", "2026-02-01", "c"), (None, "2026-01-01", "n"),
         (None, "2026-05-01", "m"), ("", "2026-01-01", "e")], SCHEMA)
    got = rows(precombine_by_key(df, ["k"], ["d"]))
    assert got == [("", "2026-01-01", "e"), ("1", "2026-03-01", "b"), (None, "2026-05-01", "m")]


def test_precombine_breaks_ties_on_remaining_columns_with_nulls_last(spark):
    df = spark.createDataFrame([("1", "d", None), ("1", "d", "a"), ("1", "d", "b")], SCHEMA)
    assert rows(precombine_by_key(df, ["k"], ["d"])) == [("1", "d", "b")]


def test_precombine_reduces_before_the_shuffle(spark):
    df = spark.createDataFrame([("1", "d", "v")], SCHEMA)
    plan = precombine_by_key(df, ["k"], ["d"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_precombine_result_independent_of_partitioning(spark):
    data = [(str(i % 37), str(i % 11), str(i)) for i in range(2000)]
    a = precombine_by_key(spark.createDataFrame(data, SCHEMA).repartition(1), ["k"], ["d"])
    b = precombine_by_key(spark.createDataFrame(data, SCHEMA).repartition(13), ["k"], ["d"])
    assert rows(a) == rows(b)


def test_row_counts_count_everything(spark, odd):
    tables = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in ("listings", "reviews")}
    got = {r.table_name: r.row_count for r in row_counts(tables).collect()}
    assert got == {n: df.count() for n, df in tables.items()}


def test_estimates_within_five_percent(spark, odd):
    con = duckdb.connect()
    listings = spark.read.parquet(f"{odd}/listings.parquet")
    calendar = spark.read.parquet(f"{odd}/calendar.parquet")
    keys = {r.table_name: r for r in approx_distinct_keys(
        {"listings": (listings, ["id"]), "calendar": (calendar, ["listing_id", "date"])}).collect()}
    exact_listings = con.execute(
        f"SELECT count(DISTINCT id) FROM '{odd}/listings.parquet' WHERE id IS NOT NULL AND id <> ''").fetchone()[0]
    exact_calendar = con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT listing_id, date FROM '{odd}/calendar.parquet' "
        "WHERE listing_id IS NOT NULL AND listing_id <> '' AND date <> '')").fetchone()[0]
    assert abs(keys["listings"].approx_distinct_keys - exact_listings) <= 0.05 * exact_listings
    assert abs(keys["calendar"].approx_distinct_keys - exact_calendar) <= 0.05 * exact_calendar
    distinct = approx_distinct_rows({"calendar": calendar}).first()
    exact_rows = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{odd}/calendar.parquet')").fetchone()[0]
    assert abs(distinct.approx_distinct_rows - exact_rows) <= 0.05 * exact_rows
    assert distinct.row_count == calendar.count()


def test_estimate_tells_null_positions_apart(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), (None, None), ("", "")], "x string, y string")
    assert approx_distinct_rows({"t": df}).first().approx_distinct_rows == 4.0
