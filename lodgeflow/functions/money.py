"""Money expressions: currency stripping, lenient integer cast, audit units.

Spark 4 runs with ANSI mode on, where ``cast('150.00' as int)`` raises. The
lenient cast below validates the text with a pattern first and casts the
integer part with ``try_cast``, so it never raises, never rounds and needs no
change to the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.text import ASCII_WHITESPACE, as_column

# Accepted by the lenient cast: optional spaces, optional sign, digits with at
# most one dot and at least one digit, optional spaces. \z, unlike $, does not
# pass over a final line break.
LENIENT_NUMBER = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *\z"

# Characters the audit deletes before reading an amount: all but ASCII letters,
# digits and ASCII white space.
AUDIT_MONEY_DELETE = f"[^a-zA-Z0-9{ASCII_WHITESPACE}]"


def strip_currency(c: str | Column, symbol: str = "$") -> Column:
    """Delete every occurrence of ``symbol``; commas, dots, signs and spaces stay."""
    return F.replace(as_column(c), F.lit(symbol), F.lit(""))


def lenient_int_cast(c: str | Column) -> Column:
    """Text to a 32-bit int, truncating toward zero; anything malformed gives NULL.

    ``'150.00'`` -> 150, ``' 75.50 '`` -> 75, ``'-5.99'`` -> -5, ``'.50'`` -> 0,
    ``'+7'`` -> 7; ``'1,250.00'``, ``'1e3'``, ``'.'``, ``''``, NULL and values
    outside the 32-bit range give NULL.

    One pattern test validates the text; the integer part is then the text
    before the dot, cast exactly (``try_cast`` gives NULL past 32 bits), and
    an integer part without digits (``'.50'``, ``'-.5'``) is zero.
    """
    text = as_column(c)
    whole = F.substring_index(text, ".", 1)
    has_digits = F.translate(whole, "+- ", "") != ""
    value = F.when(has_digits, whole.try_cast("int")).otherwise(F.lit(0))
    return F.when(text.rlike(LENIENT_NUMBER), value)


def money_to_units(c: str | Column) -> Column:
    """Read money text the audit's way: delete punctuation, read the digits as
    cents and divide by 100, truncating. ``'$1,250.00'`` -> 1250, ``'-$5.99'`` -> 5.

    Two decimals are assumed and the sign is lost. NULL, ``''``, letters left
    over, inner white space or more than 64 bits give NULL. After the
    deletion only letters, digits and ASCII white space remain, and the cast
    itself ignores white space at both ends.
    """
    cents = F.regexp_replace(as_column(c), AUDIT_MONEY_DELETE, "").try_cast("long")
    return F.call_function("div", cents, F.lit(100).cast("long"))
