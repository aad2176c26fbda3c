"""Dataset specs: the only place that knows what each raw export holds.

A spec names the expected header, the record key, which cleaning stages run
and what the audit checks. Operators never branch on a dataset name; the
listings, calendar and reviews jobs are three specs run by one runner.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import (
    delete_special_chars,
    lenient_int_cast,
    money_to_units,
    normalize_text,
    strip_currency,
)
from lodgeflow.operators.rows import (
    blanks_to_empty,
    composite_key,
    drop_blank_key,
    drop_duplicate_rows,
    fill_blank_default,
)

# Column lists of the raw exports, in header order.
LISTINGS_COLUMNS = (
    "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude",
    "longitude", "room_type", "price", "minimum_nights", "number_of_reviews", "last_review",
    "reviews_per_month", "calculated_host_listings_count", "availability_365", "number_of_reviews_ltm",
)
CALENDAR_COLUMNS = (
    "listing_id", "date", "available", "price", "adjusted_price", "minimum_nights", "maximum_nights",
)
REVIEWS_COLUMNS = ("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments")

# The five free-text listing columns the cleaning normalises.
LISTINGS_TEXT = ("name", "host_name", "neighbourhood_group", "neighbourhood", "room_type")
# The two calendar money columns turned into integers.
CALENDAR_MONEY = ("price", "adjusted_price")


#: The month of texts that are not a date.
NO_MONTH = "other"


def month_of(column: str) -> Column:
    """The month of a date text (``2026-10``); ``other`` for anything but a date."""
    day = F.col(column)
    return F.coalesce(F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.substring(day, 1, 7)), F.lit(NO_MONTH))


def without_month(column: str, month: str) -> Column:
    """What a date text says beside its month (``-14``); other texts whole."""
    return F.when(F.col(month) == NO_MONTH, F.col(column)).otherwise(F.substring(column, 8, 3))


def with_month(column: str, month: str) -> Column:
    """The text that ``without_month`` shortened."""
    return F.when(F.col(month) == NO_MONTH, F.col(column)).otherwise(F.concat(month, column))


@dataclass(frozen=True)
class ValueProbe:
    """How the audit recomputes a raw value and where it looks for it in curated."""

    column: str
    expected: Callable[[Column], Column]


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...] = ()
    dedupe: bool = True
    text_columns: tuple[str, ...] = ()
    money_columns: tuple[str, ...] = ()
    money_symbol: str = "$"
    defaults: Mapping[str, str] = field(default_factory=dict)
    key_column: str | None = None
    order_by: tuple[str, ...] = ()
    # Divides the curated table: a column name and its value, which the record key determines.
    partition: tuple[str, Callable[[], Column]] | None = None
    # The column that the partition is taken from, and how to leave the partition out of it and put it back.
    shortened: tuple[str, Callable[[str, str], Column], Callable[[str, str], Column]] | None = None
    # audit settings
    forbidden_patterns: Mapping[str, str] = field(default_factory=dict)
    uppercase_columns: tuple[str, ...] = ()
    expected_loss: int = 0
    expected_type_changes: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    probe: ValueProbe | None = None

    @property
    def table(self) -> str:
        return f"{self.name}_transfo"

    @property
    def quarantine_table(self) -> str:
        return f"{self.name}_quarantine"

    @property
    def blank_key_column(self) -> str:
        return self.columns[0]

    @property
    def near(self) -> dict[str, Column]:
        """The partition column and its value; empty for an undivided table."""
        return {self.partition[0]: self.partition[1]()} if self.partition else {}

    def clean_values(self, df: DataFrame) -> DataFrame:
        """Value-level cleaning of rows that survived the row filters."""
        out = df
        if self.text_columns:
            out = out.withColumns({c: normalize_text(c) for c in self.text_columns})
        if self.money_columns:
            out = out.withColumns(
                {c: lenient_int_cast(strip_currency(c, self.money_symbol)) for c in self.money_columns}
            )
        if self.defaults:
            out = fill_blank_default(out, self.defaults)
        if self.key_column:
            out = composite_key(out, self.keys, self.key_column)
        return out

    def clean(self, raw: DataFrame, dedupe: bool | None = None) -> DataFrame:
        """All cleaning stages before the write, as one chain of lazy transforms.

        ``dedupe`` overrides the spec's repeat removal; the keyed jobs skip it
        because reducing to one row per key already keeps a single copy of
        rows that are equal in every column.
        """
        keep_repeats = not (self.dedupe if dedupe is None else dedupe)
        return (
            raw.transform(blanks_to_empty)
            .transform(lambda d: drop_duplicate_rows(d, enabled=not keep_repeats))
            .transform(lambda d: drop_blank_key(d, self.blank_key_column))
            .transform(self.clean_values)
        )


LISTINGS = DatasetSpec(
    name="listings",
    columns=LISTINGS_COLUMNS,
    keys=("id",),
    text_columns=LISTINGS_TEXT,
    forbidden_patterns={c: "[^a-zA-Z0-9 ]" for c in LISTINGS_TEXT},
    uppercase_columns=LISTINGS_TEXT,
    expected_loss=1,
    probe=ValueProbe("name", delete_special_chars),
)

CALENDAR = DatasetSpec(
    name="calendar",
    columns=CALENDAR_COLUMNS,
    keys=("listing_id", "date"),
    money_columns=CALENDAR_MONEY,
    defaults={"minimum_nights": "1"},
    key_column="key",
    partition=("month", lambda: month_of("date")),
    shortened=("date", without_month, with_month),
    forbidden_patterns={c: "[$]" for c in CALENDAR_MONEY},
    expected_loss=0,
    expected_type_changes={c: ("string", "int") for c in CALENDAR_MONEY},
    probe=ValueProbe("price", money_to_units),
)

REVIEWS = DatasetSpec(
    name="reviews",
    columns=REVIEWS_COLUMNS,
    dedupe=False,
)

SPECS = {s.name: s for s in (LISTINGS, CALENDAR, REVIEWS)}

