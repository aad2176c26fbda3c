import duckdb
from conftest import rows
from pyspark.sql import functions as F

from lodgeflow.operators.rows import blanks_to_empty
from lodgeflow.plans.etl import Warehouse, read_table
from lodgeflow.plans.specs import CALENDAR, REVIEWS
from lodgeflow.sources.parquet import scan_curated_parquet
from lodgeflow.streaming.audit import read_audit_counts, start_audit_counts
from lodgeflow.streaming.clean import run_clean_stream
from lodgeflow.streaming.sources import arrival_stream, land_arrivals


def _split(df, parts):
    return [df.filter(F.abs(F.xxhash64(*df.columns)) % parts == i) for i in range(parts)]


def test_calendar_stream_resumes_and_matches_batch_keys(spark, small, scratch):
    source = spark.read.parquet(f"{small}/calendar.parquet")
    first, second = _split(source, 2)
    arrivals = f"{scratch}/arrivals"
    land_arrivals(first, arrivals, 3)
    wh = Warehouse(f"{scratch}/arrivals", f"{scratch}/curated", "lf_stream")
    run_clean_stream(spark, CALENDAR, wh, arrival_stream(spark, arrivals, source.schema), f"{scratch}/progress")
    partial = read_table(spark, wh, CALENDAR.table).count()
    second.repartition(2).write.mode("append").parquet(arrivals)
    run_clean_stream(spark, CALENDAR, wh, arrival_stream(spark, arrivals, source.schema), f"{scratch}/progress")
    table = read_table(spark, wh, CALENDAR.table)
    cleaned = CALENDAR.clean(source, dedupe=False)
    assert partial <= table.count()
    assert table.count() == table.select("listing_id", "date").distinct().count()
    assert rows(table.select("listing_id", "date")) == rows(cleaned.select("listing_id", "date").distinct())
    assert table.exceptAll(cleaned.dropDuplicates()).count() == 0


def test_reviews_stream_appends_each_row_once(spark, small, scratch):
    source = spark.read.parquet(f"{small}/reviews.parquet")
    arrivals = f"{scratch}/arrivals"
    land_arrivals(source, arrivals, 4)
    wh = Warehouse(f"{scratch}/arrivals", f"{scratch}/curated", "lf_stream")
    stream = arrival_stream(spark, arrivals, source.schema)
    run_clean_stream(spark, REVIEWS, wh, stream, f"{scratch}/progress")
    run_clean_stream(spark, REVIEWS, wh, arrival_stream(spark, arrivals, source.schema), f"{scratch}/progress")
    got = scan_curated_parquet(spark, wh.table_root(REVIEWS.table))
    want = blanks_to_empty(source).filter(F.col("listing_id") != "")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_audit_counts_do_not_depend_on_batching(spark, small, scratch):
    source = spark.read.parquet(f"{small}/calendar.parquet")
    results = []
    for files, per_batch in ((1, 1), (5, 2)):
        base = f"{scratch}/{files}"
        land_arrivals(source, f"{base}/arrivals", files)
        stream = arrival_stream(spark, f"{base}/arrivals", source.schema, per_batch)
        for query in start_audit_counts(stream, f"{base}/out", f"{base}/progress"):
            query.awaitTermination()
        results.append(tuple(read_audit_counts(spark, f"{base}/out").first()))
    assert results[0] == results[1]
    exact = duckdb.connect().execute(
        f"SELECT count(*), (SELECT count(*) FROM (SELECT listing_id, date FROM '{small}/calendar.parquet' "
        f"GROUP BY ALL HAVING count(*) > 1)) FROM '{small}/calendar.parquet'").fetchone()
    assert (results[0][0], results[0][5]) == exact
