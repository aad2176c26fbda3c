"""Values and keys that are easily taken for one another."""

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import lenient_int_cast
from lodgeflow.operators.profiles import rows_of_repeated_keys, stated_count_mismatches
from lodgeflow.plans.etl import Warehouse, read_table, run_etl
from lodgeflow.plans.specs import REVIEWS
from lodgeflow.sources.parquet import scan_curated_parquet
from lodgeflow.streaming.clean import run_clean_stream
from lodgeflow.streaming.sources import arrival_stream, land_arrivals


@pytest.mark.parametrize("text", ["150\n", "150.00\r", "150.00\u0085", "150 "])
def test_amount_with_a_line_break_is_no_number(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(lenient_int_cast("v")).first()[0] is None


@pytest.mark.parametrize("limit", ["-1", "100m"])
def test_only_rows_of_repeated_keys_whatever_the_join(spark, limit):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        assert sorted(r.v for r in rows_of_repeated_keys(df, ["k"]).collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_blank_groups_have_no_stated_count(spark):
    df = spark.createDataFrame([("", "1", "5"), ("h", "2", "3")], "host string, id string, stated string")
    assert [r.host for r in stated_count_mismatches(df, "host", "id", "stated").collect()] == ["h"]


def test_reviews_of_batch_and_stream_share_one_table(spark, small, scratch):
    source = spark.read.parquet(f"{small}/reviews.parquet")
    first, second = source.filter(F.col("id") % 2 == 0), source.filter(F.col("id") % 2 == 1)
    warehouse = Warehouse(f"{scratch}/raw", f"{scratch}/curated", "lf_shared")
    run_etl(spark, REVIEWS, warehouse, raw=first, quarantine=False)
    land_arrivals(second, f"{scratch}/arrivals")
    for _ in range(2):  # the second run finds nothing new
        run_clean_stream(spark, REVIEWS, warehouse, arrival_stream(spark, f"{scratch}/arrivals", source.schema), f"{scratch}/progress")
    expected = source.filter("listing_id <> ''").count()
    assert read_table(spark, warehouse, REVIEWS.table).count() == expected
    assert scan_curated_parquet(spark, warehouse.table_root(REVIEWS.table)).count() == expected
    assert spark.table(f"lf_shared.{REVIEWS.table}").count() == expected
