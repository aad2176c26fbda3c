"""Text expressions: trimming, character classes and case.

All functions take a column name or a ``Column`` and return a ``Column`` built
from Spark's own string functions, so they stay inside whole-stage codegen.
Java regular expressions match whole code points, so an emoji or any other
character outside the Basic Multilingual Plane counts as one character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the cleaning keeps: ASCII letters, digits and the space.
CLEAN_TEXT_CLASS = "[^a-zA-Z0-9 ]"

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_WHITESPACE = " \\t\\n\\r\\f\\x0B"

# Characters the audit's probe form keeps: lower-case ASCII letters, digits and ASCII white space.
PROBE_TEXT_CLASS = f"[^a-z0-9{ASCII_WHITESPACE}]"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True where the value is NULL or the empty string; values of spaces are not blank.

    The value is compared as text, so the test also works on numeric columns.
    """
    col = as_column(c)
    return col.isNull() | (col.cast("string") == F.lit(""))


def trim_text(c: str | Column) -> Column:
    """Strip leading and trailing spaces (U+0020 only); tabs and line breaks stay."""
    return F.trim(as_column(c))


def replace_special_chars(c: str | Column, replacement: str = " ") -> Column:
    """Replace every code point outside ASCII letters, digits and space by ``replacement``.

    Runs are not collapsed and nothing is trimmed: ``'Cozy, sunny & quiet!'``
    becomes ``'Cozy  sunny   quiet '``.
    """
    return F.regexp_replace(as_column(c), CLEAN_TEXT_CLASS, replacement)


def lower_text(c: str | Column) -> Column:
    """Lower-case by the Unicode case mapping; accented capitals change too."""
    return F.lower(as_column(c))


def normalize_text(c: str | Column) -> Column:
    """Trim, replace special characters by spaces, lower-case and trim again.

    The output holds only ``[a-z0-9 ]`` and never starts or ends with a space.
    Replacement maps spaces to spaces, so the leading trim cannot change the
    result and only the final one is needed. The function is idempotent.
    """
    return F.trim(F.lower(replace_special_chars(as_column(c))))


def delete_special_chars(c: str | Column) -> Column:
    """The audit's probe form of a text: lower-case, then delete everything but
    ``a-z``, ``0-9`` and ASCII white space. Nothing is trimmed."""
    return F.regexp_replace(F.lower(as_column(c)), PROBE_TEXT_CLASS, "")
