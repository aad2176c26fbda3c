from lodgeflow.__main__ import main


def test_land_clean_audit_from_the_command_line(spark, small, scratch, capsys):
    raw, cur, report = f"{scratch}/raw", f"{scratch}/cur", f"{scratch}/report"
    assert main(["land", "--source", small, "--raw-root", raw, "--datasets", "listings", "calendar"], spark) == 0
    assert main(["clean", "--raw-root", raw, "--curated-root", cur, "--database", "lf_cli"], spark) == 0
    code = main(["audit", "--raw-root", raw, "--curated-root", cur, "--report", report], spark)
    out = capsys.readouterr().out
    assert "listings cleaning" in out and "calendar unit" in out
    gates = spark.read.parquet(f"{report}/gates")
    assert gates.count() == 6
    assert code == (1 if gates.filter("status = 1").count() else 0)


def test_csv_exports_land_and_later_ones_are_merged(spark, scratch):
    columns = ["listing_id", "date", "available", "price", "adjusted_price", "minimum_nights", "maximum_nights"]
    exports = {  # made up for the test
        "first": [("1", "2026-09-14", "t", "$1,250.00", "", "2", "30"), ("2", "2026-09-14", "f", "$80.00", "", "1", "30")],
        "later": [("1", "2026-09-14", "f", "$90.00", "", "2", "30"), ("3", "2026-09-15", "t", "$70.00", "", "1", "30")],
    }
    for name, lines in exports.items():
        spark.createDataFrame(lines, columns).write.option("header", True).csv(f"{scratch}/{name}/calendar.csv")
        raw = f"{scratch}/raw"
        assert main(["land", *(["--replace"] if name == "later" else []), "--source", f"{scratch}/{name}", "--raw-root", raw, "--format", "csv", "--datasets", "calendar"], spark) == 0
        assert main(["clean", "--raw-root", raw, "--curated-root", f"{scratch}/cur", "--database", "lf_later", "--datasets", "calendar"], spark) == 0
    got = spark.table("lf_later.calendar_transfo").select("listing_id", "available", "price")
    assert sorted(map(tuple, got.collect())) == [("1", "f", 90), ("2", "f", 80), ("3", "t", 70)]
