"""Column expressions used by the cleaning jobs and the audit."""

from lodgeflow.functions.money import lenient_int_cast, money_to_units, strip_currency
from lodgeflow.functions.text import (
    delete_special_chars,
    is_blank,
    lower_text,
    normalize_text,
    replace_special_chars,
    trim_text,
)

__all__ = [
    "delete_special_chars",
    "is_blank",
    "lenient_int_cast",
    "lower_text",
    "money_to_units",
    "normalize_text",
    "replace_special_chars",
    "strip_currency",
    "trim_text",
]
