"""SQL text of the cleaning rules, for reference queries written in plain SQL.

The reference queries restate what a job returns in SQL that DuckDB runs
over the same Parquet tables, so tests can compare the Spark result with an
independent engine. These helpers spell out the column rules once; each
query module builds its reference SQL from them as a top-level constant.
DuckDB differs from Spark in a few places: ``regexp_replace`` needs the
``'g'`` flag, ``concat`` skips NULLs (so ``||`` is used), and counts are
cast to BIGINT.
"""

from __future__ import annotations

from collections.abc import Sequence

WS = " \\t\\n\\r\\f\\x0B"


def blank(col: str) -> str:
    return f"({col} IS NULL OR CAST({col} AS VARCHAR) = '')"


def filled(col: str) -> str:
    return f"coalesce({col}, '')"


def filled_select(columns: Sequence[str]) -> str:
    return ", ".join(f"{filled(c)} AS {c}" for c in columns)


def normalize(col: str) -> str:
    return f"trim(lower(regexp_replace({col}, '[^a-zA-Z0-9 ]', ' ', 'g')), ' ')"


def probe_text(col: str) -> str:
    return f"regexp_replace(lower({col}), '[^a-z0-9{WS}]', '', 'g')"


def strip_dollar(col: str) -> str:
    return f"replace({col}, '$', '')"


def lenient_int(col: str) -> str:
    digits = f"regexp_extract({col}, '^ *[+-]?0*([0-9]*)', 1)"
    magnitude = f"coalesce(TRY_CAST(nullif({digits}, '') AS BIGINT), 0)"
    value = f"(CASE WHEN regexp_extract({col}, '^ *([+-]?)', 1) = '-' THEN -{magnitude} ELSE {magnitude} END)"
    return (
        f"(CASE WHEN regexp_matches({col}, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$') "
        f"AND length({digits}) <= 10 AND {value} BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({value} AS INTEGER) END)"
    )


def money_int(col: str) -> str:
    return lenient_int(strip_dollar(col))


def audit_units(col: str) -> str:
    kept = f"regexp_replace({col}, '[^a-zA-Z0-9{WS}]', '', 'g')"
    core = f"regexp_replace({kept}, '^[{WS}]+|[{WS}]+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({core}, '^[0-9]+$') THEN TRY_CAST({core} AS BIGINT) // 100 END)"


def first_per_key(source: str, keys: Sequence[str], order: Sequence[str]) -> str:
    """One row per key, the greatest by ``order`` (descending, NULLs last)."""
    part = ", ".join(keys)
    by = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (
        f"SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {by}) "
        f"AS _rank FROM {source}) WHERE _rank = 1"
    )
