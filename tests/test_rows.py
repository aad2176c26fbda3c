from conftest import rows

from lodgeflow.operators import limits
from lodgeflow.operators.rows import (
    blanks_to_empty,
    composite_key,
    drop_blank_key,
    drop_duplicate_rows,
    fill_blank_default,
    payload_columns,
    union_all,
)

SCHEMA = "a string, b string"


def test_repeats_compare_null_as_equal_but_not_to_empty(spark):
    df = spark.createDataFrame([("x", None), ("x", None), ("x", ""), ("X", ""), ("x ", "")], SCHEMA)
    assert rows(drop_duplicate_rows(df)) == rows(spark.createDataFrame(
        [("x", None), ("x", ""), ("X", ""), ("x ", "")], SCHEMA))


def test_repeat_switch_off_returns_input(spark):
    df = spark.createDataFrame([("x", "1"), ("x", "1")], SCHEMA)
    assert drop_duplicate_rows(df, enabled=False).count() == 2


def test_blank_key_drops_empty_and_null_only(spark):
    df = spark.createDataFrame([("", "1"), (None, "2"), (" ", "3"), (" 7", "4"), ("7", "5"), ("7", "5")], SCHEMA)
    assert rows(drop_blank_key(df)) == [(" ", "3"), (" 7", "4"), ("7", "5"), ("7", "5")]


def test_fill_default_only_where_blank(spark):
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", " "), ("d", "3")], SCHEMA)
    assert rows(fill_blank_default(df, {"b": "1"})) == [("a", "1"), ("b", "1"), ("c", " "), ("d", "3")]


def test_composite_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("7316", "2026-09-14"), (None, "d"), ("", "d"), ("12", "3x")], SCHEMA)
    got = [r.key for r in composite_key(df, ["a", "b"]).collect()]
    assert got == ["73162026-09-14", None, "d", "123x"]


def test_payload_columns_drops_metadata_anywhere(spark):
    df = spark.createDataFrame([(1, "x", 2, "y", "k")], "_hoodie_commit_time int, a string, _hoodie_x int, b string, key string")
    assert payload_columns(df).columns == ["a", "b"]


def test_union_all_matches_by_position(spark):
    one = spark.createDataFrame([("1", "2")], SCHEMA)
    two = spark.createDataFrame([("3", "4"), ("3", "4")], "c string, d string")
    assert rows(union_all([one, two])) == [("1", "2"), ("3", "4"), ("3", "4")]


def test_blanks_to_empty_leaves_other_types(spark):
    df = spark.createDataFrame([(None, None)], "s string, n int")
    assert tuple(blanks_to_empty(df).first()) == ("", None)


def test_preview_and_nth_row_follow_the_stated_order(spark):
    df = spark.createDataFrame([("b", "1"), (None, "9"), ("a", "2"), ("a", "1"), ("B", "0")], SCHEMA)
    assert [tuple(r) for r in limits.preview_rows(df, 3, ["a", "b"]).collect()] == [(None, "9"), ("B", "0"), ("a", "1")]
    assert [tuple(r) for r in limits.nth_row(df, ["a", "b"], 1).collect()] == [("B", "0")]


def test_nth_row_of_identical_leading_rows(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2")], SCHEMA)
    assert [tuple(r) for r in limits.nth_row(df, ["a", "b"], 1).collect()] == [("a", "1")]


def test_value_exists_is_exact(spark):
    df = spark.createDataFrame([("7316", "$150.00"), ("1", None)], "listing_id string, price string")
    probes = [("listing_id", "7316"), ("price", "150"), ("price", "$150.00"), ("listing_id", " 7316")]
    got = {(r.column_name, r.value): r.found for r in limits.value_exists(spark, df, probes).collect()}
    assert got == {("listing_id", "7316"): True, ("price", "150"): False, ("price", "$150.00"): True,
                   ("listing_id", " 7316"): False}


def test_ordered_limits_do_not_sort_globally(spark):
    df = spark.range(1000).selectExpr("cast(id as string) as a", "'x' as b")
    plan = limits.nth_row(df, ["a", "b"], 1)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
