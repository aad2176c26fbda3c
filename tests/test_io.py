import os

import pytest
from conftest import rows
from pyspark.sql import functions as F

from lodgeflow.operators.rows import blanks_to_empty
from lodgeflow.plans.specs import CALENDAR, REVIEWS
from lodgeflow.sources.catalog import register_table
from lodgeflow.sources.csv import land_raw_csv, landing_record, scan_raw_csv
from lodgeflow.sources.parquet import data_file_manifest, scan_curated_parquet
from lodgeflow.sources.tables import current_version, write_version

FIXTURE_CSV = 'id,name,n\n1,,3\n,"",\n2,"a ""q"", b\nline2",4\n'


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_reads_quotes_newlines_and_empty_fields(spark, scratch):
    _write(f"{scratch}/demo/part-0.csv", FIXTURE_CSV)
    got = rows(scan_raw_csv(spark, scratch, "demo", ["id", "name", "n"]))
    assert got == sorted([("1", "", "3"), ("", "", ""), ("2", 'a "q", b\nline2', "4")], key=repr)


def test_scan_rejects_a_different_header(spark, scratch):
    _write(f"{scratch}/demo/part-0.csv", FIXTURE_CSV)
    with pytest.raises(ValueError):
        scan_raw_csv(spark, scratch, "demo", ["id", "title", "n"])
    with pytest.raises(ValueError):
        scan_raw_csv(spark, scratch, "demo", ["name", "id", "n"])


def test_landing_round_trip_is_lossless(spark, odd, scratch):
    source = spark.read.parquet(f"{odd}/reviews.parquet")
    land_raw_csv(source, scratch, "reviews")
    back = scan_raw_csv(spark, scratch, "reviews", REVIEWS.columns)
    filled = blanks_to_empty(source)
    assert back.count() == source.count()
    assert filled.exceptAll(back).count() == 0 and back.exceptAll(filled).count() == 0


def test_landing_keeps_padding_and_carriage_returns(spark, scratch):
    # made-up review text for the test
    data = [("1", "  padded  ", 'say "hi"\r\nthen, bye'), ("2", "", None), ("3", " ", "<br/>x\n"),
            ("4", "a\rb", "\r"), ("5", "#hash", 'back\\slash\\"q'), ("6", "comma,", "\n"), ("7", "é z", "\ttab")]
    df = spark.createDataFrame(data, "id string, name string, comments string")
    land_raw_csv(df, scratch, "r")
    back = scan_raw_csv(spark, scratch, "r", ["id", "name", "comments"])
    assert rows(back) == rows(blanks_to_empty(df))


def test_landing_never_overwrites(spark, scratch):
    df = spark.createDataFrame([("1",)], "id string")
    land_raw_csv(df, scratch, "x")
    with pytest.raises(Exception):
        land_raw_csv(df, scratch, "x")


def test_curated_scan_ignores_non_data_files(spark, scratch):
    df = spark.createDataFrame([("1", 2), ("3", 4)], "a string, b int")
    version = write_version(df, f"{scratch}/t")
    _write(f"{version}/notes.txt", "not data")
    _write(f"{version}/.hidden", "x")
    _write(f"{version}/_marker", "x")
    assert rows(scan_curated_parquet(spark, f"{scratch}/t")) == [("1", 2), ("3", 4)]


def test_curated_scan_errors_name_the_folder(spark, scratch):
    with pytest.raises(FileNotFoundError, match="missing"):
        scan_curated_parquet(spark, f"{scratch}/missing")
    os.makedirs(f"{scratch}/empty")
    _write(f"{scratch}/empty/readme.txt", "x")
    with pytest.raises(FileNotFoundError, match="empty"):
        scan_curated_parquet(spark, f"{scratch}/empty")


def test_only_complete_versions_are_read(spark, scratch):
    first = write_version(spark.createDataFrame([("old",)], "a string"), f"{scratch}/t")
    partial = write_version(spark.createDataFrame([("new",)], "a string"), f"{scratch}/t")
    os.remove(f"{partial}/_SUCCESS")
    assert current_version(spark, f"{scratch}/t") == first
    assert rows(scan_curated_parquet(spark, f"{scratch}/t")) == [("old",)]


def test_manifest_counts_live_version_only(spark, scratch):
    write_version(spark.range(10).repartition(3), f"{scratch}/t")
    write_version(spark.range(4).repartition(2), f"{scratch}/t")
    got = data_file_manifest(spark, {"t": f"{scratch}/t"}).first()
    assert (got.table_name, got.file_count, got.row_count) == ("t", 2, 4)


def test_register_repoints_the_same_name(spark, scratch):
    one = write_version(spark.createDataFrame([("a",)], "v string"), f"{scratch}/t")
    register_table(spark, "lf_test", "tbl", one)
    assert rows(spark.sql("SELECT * FROM lf_test.tbl")) == [("a",)]
    two = write_version(spark.createDataFrame([("b",), ("c",)], "v string"), f"{scratch}/t")
    register_table(spark, "lf_test", "tbl", two)
    assert rows(spark.sql("SELECT * FROM lf_test.tbl")) == [("b",), ("c",)]


def test_single_line_scan_splits_a_large_file(spark, small, scratch):
    land_raw_csv(spark.read.parquet(f"{small}/calendar.parquet").coalesce(1), scratch, "calendar")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        split = scan_raw_csv(spark, scratch, "calendar", CALENDAR.columns, multiline=False)
        whole = scan_raw_csv(spark, scratch, "calendar", CALENDAR.columns, multiline=True)
        assert split.rdd.getNumPartitions() > 1 == whole.rdd.getNumPartitions()
        assert split.count() == whole.count() == spark.read.parquet(f"{small}/calendar.parquet").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_count_notices_swapped_columns_and_line_breaks(spark, scratch):
    _write(f"{scratch}/swapped/first.csv", "a,b\n" + "1,x\n" * 50)
    _write(f"{scratch}/swapped/second.csv", "b,a\ny,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        scan_raw_csv(spark, scratch, "swapped", ["a", "b"], multiline=False).count()
    land_raw_csv(spark.createDataFrame([("1", "two\nlines")], ["a", "b"]), scratch, "broken")
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_raw_csv(spark, scratch, "broken", ["a", "b"], multiline=False).count()


def test_a_later_header_in_other_case_is_rejected(spark, scratch):
    _write(f"{scratch}/t/first.csv", "id,name\n" + "1,x\n" * 50)
    _write(f"{scratch}/t/second.csv", "ID,NAME\n2,y\n")
    with pytest.raises(ValueError, match="ID"):
        scan_raw_csv(spark, scratch, "t", ["id", "name"]).count()


def test_line_breaks_in_any_dataset_come_back(spark, scratch):
    """Landed files carry a note; files from elsewhere are looked at."""
    night = ("1", "2026-09-14", "t", "$85.00", 'two\nlines, "quoted"', "1", "30")  # made up for the test
    df = spark.createDataFrame([night], ", ".join(f"{c} string" for c in CALENDAR.columns))
    folder = land_raw_csv(df, scratch, "calendar")
    assert landing_record(spark, folder) == {"columns": df.columns, "rows": 1, "line_breaks": True}
    df.write.options(header=True, escape='"').csv(f"{scratch}/given")
    for name in ("calendar", "given"):
        assert rows(scan_raw_csv(spark, scratch, name, CALENDAR.columns)) == [night]


def test_a_new_export_takes_the_place_of_the_last(spark, scratch):
    export = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id string")
    first = land_raw_csv(export("1", "2"), scratch, "t")
    later = land_raw_csv(export("3"), scratch, "t", replace=True)
    assert rows(scan_raw_csv(spark, scratch, "t", ["id"])) == [("3",)]
    os.remove(f"{later}/_SUCCESS")  # as if it had been stopped
    assert rows(scan_raw_csv(spark, scratch, "t", ["id"])) == [("1",), ("2",)]
    assert landing_record(spark, first)["line_breaks"] is False
    land_raw_csv(export().limit(0), scratch, "none")
    assert scan_raw_csv(spark, scratch, "none", ["id"]).count() == 0


def test_a_data_file_without_rows_counts_as_a_file(spark, scratch):
    version = write_version(spark.range(10).repartition(2), f"{scratch}/t")
    spark.range(0).coalesce(1).write.mode("append").parquet(version)
    got = data_file_manifest(spark, {"t": f"{scratch}/t"}).first()
    assert (got.file_count, got.row_count) == (3, 10)


def test_large_exports_land_compressed_in_several_files(spark, scratch):
    folder = land_raw_csv(spark.range(0, 300_000, 1, 1).select(F.col("id").cast("string")), scratch, "numbers", compress=True)
    files = [name for name in os.listdir(folder) if name.startswith("part-")]
    assert len(files) == 2 and all(name.endswith(".csv.gz") for name in files)
    assert scan_raw_csv(spark, scratch, "numbers", ["id"]).distinct().count() == 300_000
