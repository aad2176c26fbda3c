"""Queries that run the jobs end to end: landing, cleaning, upserts, audit.

Each query lands the raw tables it needs as headered CSV in a fresh raw zone
below the session's shared folder, runs the jobs exactly as production
would (CSV in, versioned Parquet out, catalog table repointed) and returns
the written result as a DataFrame.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.text import is_blank
from lodgeflow.operators import checks
from lodgeflow.operators.keys import precombine_by_key
from lodgeflow.operators.rows import payload_columns
from lodgeflow.operators.upsert import upsert_by_key, upsert_metrics
from lodgeflow.plans import sqltext as q
from lodgeflow.plans.audit import run_audit, run_gates
from lodgeflow.plans.etl import Warehouse, read_table, run_all, run_etl, upsert_batch
from lodgeflow.plans.specs import (
    CALENDAR,
    CALENDAR_COLUMNS,
    LISTINGS,
    LISTINGS_COLUMNS,
    LISTINGS_TEXT,
    REVIEWS,
    DatasetSpec,
)
from lodgeflow.plans.table_queries import read_raw
from lodgeflow.session import fresh_folder
from lodgeflow.sources.csv import land_raw_csv, scan_raw_csv
from lodgeflow.sources.parquet import data_file_manifest, scan_curated_parquet


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse with a catalog database of its own."""
    base = fresh_folder(spark, label)
    database = re.sub(r"\W", "_", base.rsplit("/", 1)[-1])
    return Warehouse(raw_root=f"{base}/raw", curated_root=f"{base}/curated", database=database)


def landed(spark: SparkSession, folder: str, label: str, tables: Sequence[str]) -> Warehouse:
    """A fresh warehouse whose raw zone holds the named tables as headered CSV."""
    warehouse = fresh_warehouse(spark, label)
    for name in tables:
        land_raw_csv(read_raw(spark, folder, name), warehouse.raw_root, name, compress=True)
    return warehouse


def raw_export(
    spark: SparkSession, warehouse: Warehouse, spec: DatasetSpec, name: str | None = None, keep_nulls: bool = False
) -> DataFrame:
    return scan_raw_csv(
        spark, warehouse.raw_root, name or spec.name, spec.columns, keep_nulls=keep_nulls
    )


def curated(spark: SparkSession, warehouse: Warehouse, spec: DatasetSpec) -> DataFrame:
    df = read_table(spark, warehouse, spec.table)
    if df is None:
        raise FileNotFoundError(f"{spec.table} has no complete version yet")
    return df


# ------------------------------------------------------------ raw zone, scans


def landed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Land listings, calendar and reviews; rows written and rows read back per table."""
    specs = (LISTINGS, CALENDAR, REVIEWS)
    warehouse = landed(spark, folder, "land", [s.name for s in specs])
    return side_by_side(
        "dataset",
        [(s.name, "rows_written", read_raw(spark, folder, s.name)) for s in specs]
        + [(s.name, "rows_read_back", raw_export(spark, warehouse, s)) for s in specs],
    )


def side_by_side(label: str, counts: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Row counts of several tables as columns of one row per name.

    Each ``(name, column, df)`` contributes ``count(df)`` to ``column`` of
    the row for ``name``; the counts are unioned and grouped, not joined.
    """
    columns = list(dict.fromkeys(c for _, c, _ in counts))
    parts = [
        df.agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(name).alias(label), *[(F.col("_n") if c == column else F.lit(None).cast("long")).alias(c)
                                        for c in columns])
        for name, column, df in counts
    ]
    merged = reduce(DataFrame.unionByName, parts)
    order = list(dict.fromkeys(name for name, _, _ in counts))
    return (
        merged.groupBy(label).agg(*[F.max(c).cast("long").alias(c) for c in columns])
        .withColumn("_order", F.array_position(F.array(*[F.lit(n) for n in order]), F.col(label)))
        .orderBy("_order").drop("_order")
    )


LANDED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back "
    f"FROM {n}"
    for n in ("listings", "calendar", "reviews")
)


def landed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews landed as CSV and read back under the raw-zone rule."""
    warehouse = landed(spark, folder, "scan", ["reviews"])
    return raw_export(spark, warehouse, REVIEWS)


LANDED_REVIEWS_SQL = f"SELECT {q.filled_select(REVIEWS.columns)} FROM reviews"


def run_on_landed(
    spark: SparkSession, folder: str, label: str, specs: Sequence[DatasetSpec], quarantine: bool = False
) -> Warehouse:
    """Land the tables and run each dataset's job; the side output only when asked for."""
    warehouse = landed(spark, folder, label, [s.name for s in specs])
    for spec in specs:
        run_etl(spark, spec, warehouse, quarantine=quarantine)
    return warehouse


def curated_calendar_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The curated calendar read back from its table folder in one scan."""
    warehouse = run_on_landed(spark, folder, "scan_curated", [CALENDAR])
    return scan_curated_parquet(spark, warehouse.table_root(CALENDAR.table))


def curated_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Data files and rows of the curated listings and calendar tables."""
    warehouse = run_on_landed(spark, folder, "manifest", [LISTINGS, CALENDAR])
    return data_file_manifest(
        spark, {s.table: warehouse.table_root(s.table) for s in (LISTINGS, CALENDAR)}
    )


def curated_calendar_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The curated calendar without storage metadata and the appended key."""
    warehouse = run_on_landed(spark, folder, "payload", [CALENDAR])
    return payload_columns(curated(spark, warehouse, CALENDAR))


# ------------------------------------------------------------------ ETL jobs


def cleaned_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listings job's curated table."""
    warehouse = run_on_landed(spark, folder, "clean_listings", [LISTINGS])
    return spark.table(f"{warehouse.database}.{LISTINGS.table}")


def cleaned_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar job's curated table."""
    warehouse = run_on_landed(spark, folder, "clean_calendar", [CALENDAR])
    return curated(spark, warehouse, CALENDAR)


def cleaned_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The reviews job's curated table."""
    warehouse = run_on_landed(spark, folder, "clean_reviews", [REVIEWS])
    return curated(spark, warehouse, REVIEWS)


def cleaned_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the listings job, then the calendar job; input and written rows of each."""
    warehouse = landed(spark, folder, "clean_all", ["listings", "calendar"])
    run_all(spark, [LISTINGS, CALENDAR], warehouse, quarantine=False)
    counts = []
    for spec in (LISTINGS, CALENDAR):
        counts.append((spec.name, "raw_rows", read_raw(spark, folder, spec.name)))
        counts.append((spec.name, "curated_rows", curated(spark, warehouse, spec)))
    return side_by_side("dataset", counts)


def calendar_after_update(spark: SparkSession, folder: str) -> DataFrame:
    """The curated calendar after merging the later calendar scrape."""
    warehouse = run_on_landed(spark, folder, "upsert_calendar", [CALENDAR])
    land_raw_csv(read_raw(spark, folder, "calendar_updates"), warehouse.raw_root, "calendar_updates", compress=True)
    upsert_batch(spark, CALENDAR, warehouse, raw_export(spark, warehouse, CALENDAR, "calendar_updates"))
    return curated(spark, warehouse, CALENDAR)


def listings_after_update(spark: SparkSession, folder: str) -> DataFrame:
    """The curated listings after merging the later listings scrape."""
    warehouse = run_on_landed(spark, folder, "upsert_listings", [LISTINGS])
    land_raw_csv(read_raw(spark, folder, "listings_updates"), warehouse.raw_root, "listings_updates", compress=True)
    upsert_batch(spark, LISTINGS, warehouse, raw_export(spark, warehouse, LISTINGS, "listings_updates"))
    return curated(spark, warehouse, LISTINGS)


def published_listings(spark: SparkSession, folder: str) -> DataFrame:
    """What SQL readers of the catalog table see after the listings update is published."""
    warehouse = run_on_landed(spark, folder, "register", [LISTINGS])
    name = f"{warehouse.database}.{LISTINGS.table}"
    spark.table(name).count()
    land_raw_csv(read_raw(spark, folder, "listings_updates"), warehouse.raw_root, "listings_updates", compress=True)
    upsert_batch(spark, LISTINGS, warehouse, raw_export(spark, warehouse, LISTINGS, "listings_updates"))
    return spark.sql(f"SELECT * FROM {name}")


def calendar_update_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Keys inserted, replaced and kept by merging the later calendar scrape."""
    warehouse = run_on_landed(spark, folder, "upsert_metrics", [CALENDAR])
    land_raw_csv(read_raw(spark, folder, "calendar_updates"), warehouse.raw_root, "calendar_updates", compress=True)
    batch = CALENDAR.clean(raw_export(spark, warehouse, CALENDAR, "calendar_updates"), dedupe=False)
    return upsert_metrics(curated(spark, warehouse, CALENDAR), batch, CALENDAR.keys)


def listings_update_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Keys inserted, replaced and kept by merging the later listings scrape."""
    warehouse = run_on_landed(spark, folder, "upsert_listings_metrics", [LISTINGS])
    land_raw_csv(read_raw(spark, folder, "listings_updates"), warehouse.raw_root, "listings_updates", compress=True)
    batch = LISTINGS.clean(raw_export(spark, warehouse, LISTINGS, "listings_updates"), dedupe=False)
    return upsert_metrics(curated(spark, warehouse, LISTINGS), batch, LISTINGS.keys)


def merged_raw_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The raw calendar merged with its later scrape by (listing, date), no cleaning."""
    keys = list(CALENDAR.keys)
    target = read_raw(spark, folder, "calendar").filter(~is_blank("listing_id"))
    batch = read_raw(spark, folder, "calendar_updates").filter(~is_blank("listing_id"))
    return upsert_by_key(precombine_by_key(target, keys), batch, keys)


# ----------------------------------------------------------- side outputs


def quarantined_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar job's side table of dropped or damaged raw rows."""
    warehouse = run_on_landed(spark, folder, "quarantine_calendar", [CALENDAR], quarantine=True)
    return read_table(spark, warehouse, CALENDAR.quarantine_table)


def quarantined_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listings job's side table of dropped raw rows."""
    warehouse = run_on_landed(spark, folder, "quarantine_listings", [LISTINGS], quarantine=True)
    return read_table(spark, warehouse, LISTINGS.quarantine_table)


# -------------------------------------------------------------------- audit


def _audited(
    spark: SparkSession, folder: str, label: str, specs: Sequence[DatasetSpec] = (LISTINGS, CALENDAR)
) -> tuple[Warehouse, list]:
    warehouse = run_on_landed(spark, folder, label, specs)
    pairs = [
        (s, raw_export(spark, warehouse, s), curated(spark, warehouse, s), raw_export(spark, warehouse, s, keep_nulls=True))
        for s in specs
    ]
    return warehouse, pairs


def audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every check's raw count, curated count and status for listings and calendar."""
    _, pairs = _audited(spark, folder, "audit")
    return run_audit(spark, pairs)


def audit_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning, quality and unit verdicts of the audit."""
    _, pairs = _audited(spark, folder, "gates")
    return run_gates(run_audit(spark, pairs))


def _one_check(spark: SparkSession, folder: str, label: str, build, specs: Sequence[DatasetSpec] = (LISTINGS, CALENDAR)) -> DataFrame:
    _, pairs = _audited(spark, folder, label, specs)
    parts = [part for spec, raw, cur, _ in pairs if (part := build(spec, raw, cur)) is not None]
    return checks.union_reports(parts)


def blank_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a NULL or empty record key, raw and curated, for listings and calendar."""
    return _one_check(spark, folder, "check_blank_key",
                      lambda s, r, c: checks.check_blank_key(s.name, r, c, s.blank_key_column))


def forbidden_chars_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per checked column, values still holding characters the cleaning removes, raw and curated."""
    return _one_check(spark, folder, "check_forbidden_chars",
                      lambda s, r, c: checks.check_forbidden_chars(s.name, r, c, s.forbidden_patterns))


def uppercase_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing text column, values holding an ASCII capital letter, raw and curated."""
    return _one_check(spark, folder, "check_uppercase",
                      lambda s, r, c: checks.check_uppercase(s.name, r, c, s.uppercase_columns)
                      if s.uppercase_columns else None, [LISTINGS])


def default_filled_report(spark: SparkSession, folder: str) -> DataFrame:
    """Blank minimum stays in the raw and curated calendar."""
    return _one_check(spark, folder, "check_default_filled",
                      lambda s, r, c: checks.check_default_filled(s.name, r, c, tuple(s.defaults))
                      if s.defaults else None, [CALENDAR])


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Record keys held by two or more rows, raw and curated, for listings and calendar."""
    _, pairs = _audited(spark, folder, "check_duplicate_keys")
    return checks.union_reports([checks.check_duplicate_keys(s.name, exact, cur, s.keys, s.near) for s, _, cur, exact in pairs])


def row_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and curated row counts against each dataset's expected loss."""
    return _one_check(spark, folder, "check_row_count",
                      lambda s, r, c: checks.check_row_count(s.name, r, c, s.expected_loss))


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types of raw and curated compared by position against the expected type changes.

    The jobs run on exports without rows, and the schemas of the tables they
    write are read back.
    """
    warehouse, parts = fresh_warehouse(spark, "check_schema"), []
    for spec in (LISTINGS, CALENDAR):
        raw = read_raw(spark, folder, spec.name).select(*spec.columns)
        run_etl(spark, spec, warehouse, raw=raw.limit(0), quarantine=False)
        parts.append(checks.check_schema(spark, spec.name, raw, curated(spark, warehouse, spec), spec.expected_type_changes))
    return checks.union_reports(parts)


def value_roundtrip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values recomputed the audit's way and counted when absent from the curated column."""
    return _one_check(spark, folder, "check_value_roundtrip",
                      lambda s, r, c: checks.check_value_roundtrip(s.name, r, c, s.probe.column, s.probe.expected))


# ------------------------------------------------------- reference SQL text

_LST_FILLED = f"SELECT {q.filled_select(LISTINGS_COLUMNS)} FROM listings"
_CAL_FILLED = f"SELECT {q.filled_select(CALENDAR_COLUMNS)} FROM calendar"
_LST_CLEAN = ", ".join(q.normalize(c) + f" AS {c}" if c in LISTINGS_TEXT else c for c in LISTINGS_COLUMNS)
_CAL_CLEAN = (
    "listing_id, date, available, "
    f"{q.money_int('price')} AS price, {q.money_int('adjusted_price')} AS adjusted_price, "
    "CASE WHEN minimum_nights = '' THEN '1' ELSE minimum_nights END AS minimum_nights, maximum_nights, "
    "listing_id || date AS key"
)


def cleaned_listings_sql(source: str = "listings", reduce: bool = True) -> str:
    filled = f"SELECT {q.filled_select(LISTINGS_COLUMNS)} FROM {source}"
    cleaned = f"(SELECT {_LST_CLEAN} FROM ({filled}) WHERE id <> '')"
    return q.first_per_key(cleaned, ["id"], LISTINGS_COLUMNS[1:]) if reduce else cleaned


def cleaned_calendar_versions_sql(source: str = "calendar") -> str:
    filled = f"SELECT {q.filled_select(CALENDAR_COLUMNS)} FROM {source}"
    return f"(SELECT {_CAL_CLEAN} FROM ({filled}) WHERE listing_id <> '')"


def cleaned_calendar_sql(source: str = "calendar") -> str:
    return q.first_per_key(cleaned_calendar_versions_sql(source), ["listing_id", "date"], ["available", "price", "adjusted_price",
                                                              "minimum_nights", "maximum_nights", "key"])


CLEANED_LISTINGS_SQL = cleaned_listings_sql()
CLEANED_CALENDAR_SQL = cleaned_calendar_sql()
CURATED_CALENDAR_SCAN_SQL = CLEANED_CALENDAR_SQL
CURATED_CALENDAR_PAYLOAD_SQL = f"SELECT * EXCLUDE (key) FROM ({CLEANED_CALENDAR_SQL})"
CLEANED_REVIEWS_SQL = f"SELECT * FROM (SELECT {q.filled_select(REVIEWS.columns)} FROM reviews) WHERE listing_id <> ''"

CLEANED_ROW_COUNTS_SQL = (
    f"SELECT 'listings' AS dataset, (SELECT CAST(count(*) AS BIGINT) FROM listings) AS raw_rows, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({CLEANED_LISTINGS_SQL})) AS curated_rows "
    f"UNION ALL SELECT 'calendar', (SELECT CAST(count(*) AS BIGINT) FROM calendar), "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({CLEANED_CALENDAR_SQL}))"
)


def _merged_sql(target: str, batch: str, keys: Sequence[str]) -> str:
    on = " AND ".join(f"t.{k} = b.{k}" for k in keys)
    return (
        f"WITH t AS ({target}), b AS ({batch}) "
        f"SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE {on}) UNION ALL SELECT * FROM b"
    )


LISTINGS_AFTER_UPDATE_SQL = _merged_sql(CLEANED_LISTINGS_SQL, cleaned_listings_sql("listings_updates"), ["id"])
PUBLISHED_LISTINGS_SQL = LISTINGS_AFTER_UPDATE_SQL
CALENDAR_AFTER_UPDATE_SQL = _merged_sql(
    CLEANED_CALENDAR_SQL, cleaned_calendar_sql("calendar_updates"), ["listing_id", "date"]
)

CALENDAR_UPDATE_METRICS_SQL = (
    f"WITH t AS (SELECT DISTINCT listing_id, date FROM ({CLEANED_CALENDAR_SQL})), "
    f"b AS (SELECT DISTINCT listing_id, date FROM ({cleaned_calendar_sql('calendar_updates')})), "
    "j AS (SELECT t.listing_id AS tl, b.listing_id AS bl FROM t FULL OUTER JOIN b "
    "ON t.listing_id = b.listing_id AND t.date = b.date) "
    "SELECT CAST(count(tl) AS BIGINT) AS target_keys, CAST(count(bl) AS BIGINT) AS batch_keys, "
    "CAST(count_if(bl IS NOT NULL AND tl IS NULL) AS BIGINT) AS inserted, "
    "CAST(count_if(bl IS NOT NULL AND tl IS NOT NULL) AS BIGINT) AS replaced, "
    "CAST(count_if(tl IS NOT NULL AND bl IS NULL) AS BIGINT) AS kept, CAST(count(*) AS BIGINT) AS result_keys FROM j"
)

LISTINGS_UPDATE_METRICS_SQL = (
    f"WITH t AS (SELECT DISTINCT id FROM ({CLEANED_LISTINGS_SQL})), "
    f"b AS (SELECT DISTINCT id FROM ({cleaned_listings_sql('listings_updates')})), "
    "j AS (SELECT t.id AS tl, b.id AS bl FROM t FULL OUTER JOIN b ON t.id = b.id) "
    "SELECT CAST(count(tl) AS BIGINT) AS target_keys, CAST(count(bl) AS BIGINT) AS batch_keys, "
    "CAST(count_if(bl IS NOT NULL AND tl IS NULL) AS BIGINT) AS inserted, "
    "CAST(count_if(bl IS NOT NULL AND tl IS NOT NULL) AS BIGINT) AS replaced, "
    "CAST(count_if(tl IS NOT NULL AND bl IS NULL) AS BIGINT) AS kept, CAST(count(*) AS BIGINT) AS result_keys FROM j"
)

_RAW_CAL_ORDER = ["available", "price", "adjusted_price", "minimum_nights", "maximum_nights"]
MERGED_RAW_CALENDAR_SQL = _merged_sql(
    q.first_per_key("(SELECT * FROM calendar WHERE NOT " + q.blank("listing_id") + ")", ["listing_id", "date"],
                    _RAW_CAL_ORDER),
    q.first_per_key("(SELECT * FROM calendar_updates WHERE NOT " + q.blank("listing_id") + ")",
                    ["listing_id", "date"], _RAW_CAL_ORDER),
    ["listing_id", "date"],
)


def _quarantine_sql(filled: str, columns: Sequence[str], key: str, damaged: Sequence[str]) -> str:
    cols = ", ".join(columns)
    parts = [
        f"SELECT {cols}, 'repeated_row' AS reason FROM (SELECT *, row_number() OVER (PARTITION BY {cols}) AS _copy "
        f"FROM f) WHERE _copy > 1",
        f"SELECT {cols}, 'blank_key' AS reason FROM d WHERE {key} = ''",
    ]
    for c in damaged:
        parts.append(f"SELECT {cols}, 'bad_{c}' AS reason FROM d WHERE {key} <> '' AND {c} <> '' "
                     f"AND {q.money_int(c)} IS NULL")
    return f"WITH f AS ({filled}), d AS (SELECT DISTINCT * FROM f) " + " UNION ALL ".join(parts)


QUARANTINED_CALENDAR_SQL = _quarantine_sql(_CAL_FILLED, CALENDAR_COLUMNS, "listing_id", ("price", "adjusted_price"))
QUARANTINED_LISTINGS_SQL = _quarantine_sql(_LST_FILLED, LISTINGS_COLUMNS, "id", ())


def _side_counts(dataset: str, check: str, column: str, raw_expr: str, cur_expr: str, raw_src: str, cur_src: str,
                 status: str = "cur > 0") -> str:
    return (
        f"SELECT '{dataset}' AS dataset, '{check}' AS check_name, '{column}' AS column_name, "
        f"CAST(raw AS BIGINT) AS raw_value, CAST(cur AS BIGINT) AS curated_value, "
        f"CAST(CASE WHEN {status} THEN 1 ELSE 0 END AS INTEGER) AS status FROM "
        f"(SELECT (SELECT {raw_expr} FROM {raw_src}) AS raw, (SELECT {cur_expr} FROM {cur_src}) AS cur)"
    )


_SIDES = {
    "listings": ("(" + _LST_FILLED + ")", "(" + CLEANED_LISTINGS_SQL + ")", "id", ("id",)),
    "calendar": ("(" + _CAL_FILLED + ")", "(" + CLEANED_CALENDAR_SQL + ")", "listing_id", ("listing_id", "date")),
}


def _blank_key_sql() -> str:
    return " UNION ALL ".join(
        _side_counts(d, "check_blank_key", k, f"count_if({q.blank(k)})", f"count_if({q.blank(k)})", r, c)
        for d, (r, c, k, _) in _SIDES.items()
    )


def _forbidden_sql() -> str:
    parts = []
    for d, (r, c, _, _) in _SIDES.items():
        spec = LISTINGS if d == "listings" else CALENDAR
        for col, pattern in spec.forbidden_patterns.items():
            expr = f"count_if(coalesce(regexp_matches(CAST({col} AS VARCHAR), '{pattern}'), false))"
            parts.append(_side_counts(d, "check_forbidden_chars", col, expr, expr, r, c))
    return " UNION ALL ".join(parts)


def _uppercase_sql() -> str:
    r, c, _, _ = _SIDES["listings"]
    return " UNION ALL ".join(
        _side_counts("listings", "check_uppercase", col, f"count_if(regexp_matches({col}, '[A-Z]'))",
                     f"count_if(regexp_matches({col}, '[A-Z]'))", r, c)
        for col in LISTINGS_TEXT
    )


def _default_filled_sql() -> str:
    r, c, _, _ = _SIDES["calendar"]
    expr = f"count_if({q.blank('minimum_nights')})"
    return _side_counts("calendar", "check_default_filled", "minimum_nights", expr, expr, r, c)


def _duplicate_keys_sql() -> str:
    parts = []
    for d, (r, c, _, keys) in _SIDES.items():
        cols = ", ".join(keys)
        expr = f"count(*) FROM (SELECT {cols} FROM {{src}} GROUP BY ALL HAVING count(*) > 1)"
        r = d  # the table itself, where NULL and '' are two values
        parts.append(
            f"SELECT '{d}' AS dataset, 'check_duplicate_keys' AS check_name, '{','.join(keys)}' AS column_name, "
            f"CAST(raw AS BIGINT) AS raw_value, CAST(cur AS BIGINT) AS curated_value, "
            f"CAST(CASE WHEN cur > 0 THEN 1 ELSE 0 END AS INTEGER) AS status FROM "
            f"(SELECT (SELECT {expr.format(src=r)}) AS raw, (SELECT {expr.format(src=c)}) AS cur)"
        )
    return " UNION ALL ".join(parts)


def _row_count_sql() -> str:
    parts = []
    for d, (r, c, _, _) in _SIDES.items():
        loss = LISTINGS.expected_loss if d == "listings" else CALENDAR.expected_loss
        parts.append(_side_counts(d, "check_row_count", "*", "count(*)", "count(*)", r, c, f"raw - cur <> {loss}"))
    return " UNION ALL ".join(parts)


SCHEMA_REPORT_SQL = (
    "SELECT 'listings' AS dataset, 'check_schema' AS check_name, '*' AS column_name, CAST(0 AS BIGINT) AS raw_value, "
    "CAST(0 AS BIGINT) AS curated_value, CAST(0 AS INTEGER) AS status UNION ALL "
    "SELECT 'calendar', 'check_schema', '*', CAST(2 AS BIGINT), CAST(2 AS BIGINT), CAST(0 AS INTEGER)"
)


def _roundtrip_sql() -> str:
    lr, lc, _, _ = _SIDES["listings"]
    cr, cc, _, _ = _SIDES["calendar"]
    listings = (
        f"WITH p AS (SELECT {q.probe_text('name')} AS v FROM {lr}), n AS (SELECT DISTINCT name AS v FROM {lc}) "
        "SELECT 'listings' AS dataset, 'check_value_roundtrip' AS check_name, 'name' AS column_name, "
        "CAST(count(*) AS BIGINT) AS raw_value, CAST(count_if(v NOT IN (SELECT v FROM n)) AS BIGINT) AS curated_value, "
        "CAST(CASE WHEN count_if(v NOT IN (SELECT v FROM n)) > 0 THEN 1 ELSE 0 END AS INTEGER) AS status FROM p"
    )
    calendar = (
        f"WITH p AS (SELECT {q.audit_units('price')} AS v FROM {cr}), "
        f"n AS (SELECT DISTINCT CAST(price AS BIGINT) AS v FROM {cc} WHERE price IS NOT NULL) "
        "SELECT 'calendar', 'check_value_roundtrip', 'price', CAST(count(*) AS BIGINT), "
        "CAST(count_if(v NOT IN (SELECT v FROM n)) AS BIGINT), "
        "CAST(CASE WHEN count_if(v NOT IN (SELECT v FROM n)) > 0 THEN 1 ELSE 0 END AS INTEGER) FROM p WHERE v IS NOT NULL"
    )
    return f"SELECT * FROM ({listings}) UNION ALL SELECT * FROM ({calendar})"


BLANK_KEY_REPORT_SQL = _blank_key_sql()
FORBIDDEN_CHARS_REPORT_SQL = _forbidden_sql()
UPPERCASE_REPORT_SQL = _uppercase_sql()
DEFAULT_FILLED_REPORT_SQL = _default_filled_sql()
DUPLICATE_KEYS_REPORT_SQL = _duplicate_keys_sql()
ROW_COUNT_REPORT_SQL = _row_count_sql()
VALUE_ROUNDTRIP_REPORT_SQL = _roundtrip_sql()

AUDIT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({s})"
    for s in (BLANK_KEY_REPORT_SQL, FORBIDDEN_CHARS_REPORT_SQL, UPPERCASE_REPORT_SQL, DEFAULT_FILLED_REPORT_SQL,
              DUPLICATE_KEYS_REPORT_SQL, ROW_COUNT_REPORT_SQL, SCHEMA_REPORT_SQL, VALUE_ROUNDTRIP_REPORT_SQL)
)

_GATE_CASE = " ".join(
    f"WHEN check_name IN ({', '.join(repr(c) for c in members)}) THEN '{gate}'"
    for gate, members in checks.DEFAULT_GATES.items()
)

AUDIT_VERDICTS_SQL = (
    f"WITH r AS ({AUDIT_REPORT_SQL}), g AS (SELECT dataset, CASE {_GATE_CASE} END AS gate, status FROM r), "
    "d AS (SELECT dataset, unnest(['cleaning', 'quality', 'unit']) AS gate FROM (SELECT DISTINCT dataset FROM r)) "
    "SELECT d.dataset, d.gate, CAST(CASE WHEN count_if(g.status = 1) > 0 THEN 1 ELSE 0 END AS INTEGER) AS status, "
    "CAST(count_if(g.status = 1) AS BIGINT) AS failed_checks FROM d "
    "LEFT JOIN g ON g.dataset = d.dataset AND g.gate = d.gate GROUP BY d.dataset, d.gate"
)
