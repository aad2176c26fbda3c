"""Queries over the raw tables: column rules, row operators, key reports, profiles.

Each query takes a session and the folder holding the raw tables as
``<name>.parquet`` and returns a lazy DataFrame. Where the result can be
stated exactly in SQL, a ``*_SQL`` constant beside the query restates it for
DuckDB over the same tables (registered as views under their names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import (
    delete_special_chars,
    lenient_int_cast,
    lower_text,
    money_to_units,
    normalize_text,
    replace_special_chars,
    strip_currency,
    trim_text,
)
from lodgeflow.operators import keys as key_ops
from lodgeflow.operators import limits, profiles, rows
from lodgeflow.plans import sqltext as q
from lodgeflow.plans.specs import (
    CALENDAR,
    CALENDAR_COLUMNS,
    LISTINGS,
    LISTINGS_COLUMNS,
    LISTINGS_TEXT,
    REVIEWS_COLUMNS,
)

RAW_TABLES = ("listings", "listings_updates", "calendar", "calendar_updates", "reviews")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- text rules


def trimmed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Listing titles with leading and trailing spaces stripped."""
    return read_raw(spark, folder, "listings").select("id", trim_text("name").alias("name"))


TRIMMED_NAMES_SQL = "SELECT id, trim(name, ' ') AS name FROM listings"


def names_with_special_chars_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Listing titles with every character outside ``[a-zA-Z0-9 ]`` turned into a space."""
    return read_raw(spark, folder, "listings").select("id", replace_special_chars("name").alias("name"))


NAMES_WITH_SPECIAL_CHARS_REPLACED_SQL = (
    "SELECT id, regexp_replace(name, '[^a-zA-Z0-9 ]', ' ', 'g') AS name FROM listings"
)


def lowered_host_names(spark: SparkSession, folder: str) -> DataFrame:
    """Host names lower-cased by the Unicode case mapping."""
    return read_raw(spark, folder, "listings").select("id", lower_text("host_name").alias("host_name"))


LOWERED_HOST_NAMES_SQL = "SELECT id, lower(host_name) AS host_name FROM listings"


def normalized_listing_text(spark: SparkSession, folder: str) -> DataFrame:
    """The five listing text columns as the listings job normalises them."""
    df = read_raw(spark, folder, "listings")
    return df.select("id", *[normalize_text(c).alias(c) for c in LISTINGS_TEXT])


NORMALIZED_LISTING_TEXT_SQL = "SELECT id, " + ", ".join(f"{q.normalize(c)} AS {c}" for c in LISTINGS_TEXT) + " FROM listings"


def probe_form_names(spark: SparkSession, folder: str) -> DataFrame:
    """Listing titles in the audit's probe form, beside the original."""
    df = read_raw(spark, folder, "listings")
    return df.select("id", "name", delete_special_chars("name").alias("probe"))


PROBE_FORM_NAMES_SQL = f"SELECT id, name, {q.probe_text('name')} AS probe FROM listings"


# --------------------------------------------------------------- money rules


def prices_without_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar prices with every dollar sign deleted."""
    df = read_raw(spark, folder, "calendar")
    return df.select("listing_id", "date", strip_currency("price").alias("price"),
                     strip_currency("adjusted_price").alias("adjusted_price"))


PRICES_WITHOUT_CURRENCY_SQL = (
    "SELECT listing_id, date, replace(price, '$', '') AS price, "
    "replace(adjusted_price, '$', '') AS adjusted_price FROM calendar"
)


def integer_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar prices as the calendar job's lenient 32-bit integer."""
    df = read_raw(spark, folder, "calendar")
    return df.select("listing_id", "date", "price", lenient_int_cast(strip_currency("price")).alias("price_int"))


INTEGER_PRICES_SQL = f"SELECT listing_id, date, price, {q.money_int('price')} AS price_int FROM calendar"


def audit_price_units(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar prices read the audit's way, as whole currency units."""
    df = read_raw(spark, folder, "calendar")
    return df.select("listing_id", "date", "price", money_to_units("price").alias("units"))


AUDIT_PRICE_UNITS_SQL = f"SELECT listing_id, date, price, {q.audit_units('price')} AS units FROM calendar"


# -------------------------------------------------------------- row operators


def distinct_calendar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct calendar row once."""
    return rows.drop_duplicate_rows(read_raw(spark, folder, "calendar"))


DISTINCT_CALENDAR_ROWS_SQL = "SELECT DISTINCT * FROM calendar"


def keyed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews without the rows whose listing id is NULL or empty."""
    return rows.drop_blank_key(read_raw(spark, folder, "reviews"))


KEYED_REVIEWS_SQL = f"SELECT * FROM reviews WHERE NOT {q.blank('listing_id')}"


def calendar_with_default_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows with a blank minimum stay set to ``'1'``."""
    return rows.fill_blank_default(read_raw(spark, folder, "calendar"), {"minimum_nights": "1"})


CALENDAR_WITH_DEFAULT_STAY_SQL = (
    "SELECT * REPLACE (CASE WHEN " + q.blank("minimum_nights") + " THEN '1' ELSE minimum_nights END AS minimum_nights) "
    "FROM calendar"
)


def calendar_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar record key: listing id followed directly by date."""
    df = rows.composite_key(read_raw(spark, folder, "calendar"), ["listing_id", "date"])
    return df.select("listing_id", "date", "key")


CALENDAR_RECORD_KEYS_SQL = "SELECT listing_id, date, listing_id || date AS key FROM calendar"


def all_calendar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar followed by its later scrape, matched by position."""
    return rows.union_all([read_raw(spark, folder, "calendar"), read_raw(spark, folder, "calendar_updates")])


ALL_CALENDAR_ROWS_SQL = "SELECT * FROM calendar UNION ALL SELECT * FROM calendar_updates"


# ------------------------------------------------------------------- limits


def first_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The first five listings in full column order."""
    return limits.preview_rows(read_raw(spark, folder, "listings"), 5, LISTINGS_COLUMNS)


FIRST_LISTINGS_SQL = (
    "SELECT * FROM listings ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in LISTINGS_COLUMNS) + " LIMIT 5"
)


def second_calendar_row(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar row at index 1 of the full column order."""
    return limits.nth_row(read_raw(spark, folder, "calendar"), CALENDAR_COLUMNS, 1)


SECOND_CALENDAR_ROW_SQL = (
    "SELECT * FROM calendar ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in CALENDAR_COLUMNS)
    + " LIMIT 1 OFFSET 1"
)

# Probes of the calendar: (column, exact value).
CALENDAR_PROBES = (
    ("listing_id", "7316"),
    ("price", "$150.00"),
    ("price", "150"),
    ("available", "T"),
    ("minimum_nights", "1"),
)


def calendar_value_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the calendar holds each probe value in its column."""
    return limits.value_exists(spark, read_raw(spark, folder, "calendar"), CALENDAR_PROBES)


CALENDAR_VALUE_PROBES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{v}' AS value, EXISTS (SELECT 1 FROM calendar WHERE {c} = '{v}') AS found"
    for c, v in CALENDAR_PROBES
)


# -------------------------------------------------------------- key reports


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each raw table, every row counted."""
    return key_ops.row_counts({n: read_raw(spark, folder, n) for n in RAW_TABLES})


RAW_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}" for n in RAW_TABLES
)


def repeated_calendar_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar (listing, date) keys held by two or more rows."""
    return key_ops.duplicate_key_groups(read_raw(spark, folder, "calendar"), ["listing_id", "date"])


REPEATED_CALENDAR_KEYS_SQL = (
    "SELECT listing_id, date, CAST(count(*) AS BIGINT) AS row_count FROM calendar "
    "GROUP BY listing_id, date HAVING count(*) > 1"
)


def latest_update_per_listing(spark: SparkSession, folder: str) -> DataFrame:
    """One calendar update per listing: its latest date wins."""
    return key_ops.precombine_by_key(read_raw(spark, folder, "calendar_updates"), ["listing_id"], ["date"])


LATEST_UPDATE_PER_LISTING_SQL = q.first_per_key("calendar_updates", ["listing_id"], CALENDAR_COLUMNS[1:])

KEY_COLUMNS = {"listings": ("id",), "calendar": ("listing_id", "date"), "reviews": ("id",)}


def estimated_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and estimated distinct non-blank keys of the keyed raw tables."""
    return key_ops.approx_distinct_keys({n: (read_raw(spark, folder, n), k) for n, k in KEY_COLUMNS.items()})


def estimated_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and estimated distinct whole rows of every raw table."""
    return key_ops.approx_distinct_rows({n: read_raw(spark, folder, n) for n in RAW_TABLES})


# ------------------------------------------------------------------ profiles


def raw_blank_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and column: rows, empty strings and NULLs."""
    return profiles.blank_profile({n: read_raw(spark, folder, n) for n in RAW_TABLES})


def calendar_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Separator-free calendar key texts produced by more than one (listing, date) pair."""
    return profiles.composite_key_collisions(read_raw(spark, folder, "calendar"), ["listing_id", "date"])


CALENDAR_KEY_COLLISIONS_SQL = (
    "SELECT key, CAST(count(*) AS BIGINT) AS pairs FROM (SELECT DISTINCT listing_id || date AS key, listing_id, date "
    "FROM calendar WHERE listing_id IS NOT NULL AND date IS NOT NULL) GROUP BY key HAVING count(*) > 1"
)


def calendar_price_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank calendar amounts the cleaning turns into NULL, with the audit's reading."""
    return profiles.cast_losses(
        read_raw(spark, folder, "calendar"),
        CALENDAR.blank_key_column,
        ["listing_id", "date"],
        {c: (lambda col: lenient_int_cast(strip_currency(col))) for c in CALENDAR.money_columns},
        money_to_units,
    )


def calendar_conflicting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days with two or more distinct rows after cleaning."""
    return profiles.conflicting_key_rows(
        read_raw(spark, folder, "calendar"), CALENDAR.keys, CALENDAR.blank_key_column, CALENDAR.clean_values
    )


def listings_merged_by_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose distinct raw rows become identical only after text normalisation."""
    return profiles.post_clean_duplicate_rows(
        read_raw(spark, folder, "listings"), LISTINGS.keys, LISTINGS.blank_key_column, LISTINGS.clean_values
    )


def _blank_profile_sql() -> str:
    columns = {
        "listings": LISTINGS_COLUMNS,
        "listings_updates": LISTINGS_COLUMNS,
        "calendar": CALENDAR_COLUMNS,
        "calendar_updates": CALENDAR_COLUMNS,
        "reviews": REVIEWS_COLUMNS,
    }
    parts = []
    for table, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count_if({c} = '') AS BIGINT) AS empty_count, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count "
                f"FROM {table}"
            )
    return " UNION ALL ".join(parts)


RAW_BLANK_PROFILE_SQL = _blank_profile_sql()

_CAL_FILLED = f"SELECT {q.filled_select(CALENDAR_COLUMNS)} FROM calendar"

CALENDAR_PRICE_LOSSES_SQL = (
    f"WITH kept AS (SELECT DISTINCT * FROM ({_CAL_FILLED}) WHERE listing_id <> '') "
    + " UNION ALL ".join(
        f"SELECT listing_id, date, '{c}' AS column_name, {c} AS raw_value, {q.audit_units(c)} AS units "
        f"FROM kept WHERE {c} <> '' AND {q.money_int(c)} IS NULL"
        for c in ("price", "adjusted_price")
    )
)

_CAL_CLEAN_COLUMNS = (
    "listing_id, date, available, "
    + f"{q.money_int('price')} AS price, {q.money_int('adjusted_price')} AS adjusted_price, "
    + "CASE WHEN minimum_nights = '' THEN '1' ELSE minimum_nights END AS minimum_nights, maximum_nights, "
    + "listing_id || date AS key"
)

CALENDAR_CONFLICTING_VERSIONS_SQL = (
    f"WITH raw AS (SELECT DISTINCT * FROM ({_CAL_FILLED}) WHERE listing_id <> ''), "
    f"clean AS (SELECT {_CAL_CLEAN_COLUMNS} FROM raw), "
    "r AS (SELECT listing_id, date, count(*) AS raw_versions FROM raw GROUP BY ALL), "
    "c AS (SELECT listing_id, date, count(*) AS clean_versions FROM (SELECT DISTINCT * FROM clean) GROUP BY ALL) "
    "SELECT r.listing_id, r.date, CAST(raw_versions AS BIGINT) AS raw_versions, "
    "CAST(clean_versions AS BIGINT) AS clean_versions FROM r JOIN c USING (listing_id, date) WHERE clean_versions >= 2"
)

_LST_FILLED = f"SELECT {q.filled_select(LISTINGS_COLUMNS)} FROM listings"
_LST_CLEAN_COLUMNS = ", ".join(q.normalize(c) + f" AS {c}" if c in LISTINGS_TEXT else c for c in LISTINGS_COLUMNS)

LISTINGS_MERGED_BY_CLEANING_SQL = (
    f"WITH raw AS (SELECT DISTINCT * FROM ({_LST_FILLED}) WHERE id <> ''), "
    f"clean AS (SELECT DISTINCT {_LST_CLEAN_COLUMNS} FROM raw), "
    "r AS (SELECT id, count(*) AS raw_versions FROM raw GROUP BY id), "
    "c AS (SELECT id, count(*) AS clean_versions FROM clean GROUP BY id) "
    "SELECT id, CAST(raw_versions AS BIGINT) AS raw_versions, CAST(clean_versions AS BIGINT) AS clean_versions "
    "FROM r JOIN c USING (id) WHERE clean_versions < raw_versions"
)



def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Listing ids that have reviews but no row in listings, with their review counts."""
    return profiles.orphan_references(
        read_raw(spark, folder, "reviews"), "listing_id", read_raw(spark, folder, "listings"), "id"
    ).withColumnRenamed("rows", "reviews")


ORPHAN_REVIEWS_SQL = (
    "SELECT listing_id, CAST(count(*) AS BIGINT) AS reviews FROM reviews WHERE NOT " + q.blank("listing_id")
    + " AND listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL) GROUP BY listing_id"
)


def host_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts whose stated listing count disagrees with the listings they actually have."""
    return profiles.stated_count_mismatches(
        read_raw(spark, folder, "listings"), "host_id", "id", "calculated_host_listings_count"
    ).withColumnRenamed("members", "listings")


HOST_LISTING_COUNTS_SQL = (
    f"WITH kept AS (SELECT DISTINCT * FROM ({_LST_FILLED}) WHERE id <> '' AND host_id <> ''), "
    "g AS (SELECT host_id, CAST(count(DISTINCT id) AS BIGINT) AS listings, "
    "min(TRY_CAST(calculated_host_listings_count AS BIGINT)) AS stated_min, "
    "max(TRY_CAST(calculated_host_listings_count AS BIGINT)) AS stated_max FROM kept GROUP BY host_id) "
    "SELECT * FROM g WHERE stated_min <> stated_max OR stated_max <> listings OR stated_min IS NULL"
)


def reviews_per_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: reviews, and the first and last review date, over the reviews the reviews job keeps.

    These are the figures a listing's ``number_of_reviews`` and
    ``last_review`` summarise. Partial aggregation keeps a listing with a
    large share of the reviews from landing whole on one task.
    """
    kept = rows.drop_blank_key(rows.blanks_to_empty(read_raw(spark, folder, "reviews")), "listing_id")
    return kept.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
    )


REVIEWS_PER_LISTING_SQL = (
    "SELECT listing_id, CAST(count(*) AS BIGINT) AS reviews, min(date) AS first_review, max(date) AS last_review "
    f"FROM (SELECT {q.filled_select(REVIEWS_COLUMNS)} FROM reviews) WHERE listing_id <> '' GROUP BY listing_id"
)
