"""Row-level operators: blank handling, repeats, defaults, keys and unions.

Each operator is a plain ``DataFrame -> DataFrame`` function (usable with
``DataFrame.transform``) and takes column names as parameters; none of them
branches on a dataset name.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions.text import is_blank


def blanks_to_empty(df: DataFrame) -> DataFrame:
    """Read every NULL string field as ``''``, as a headered CSV export delivers it."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.na.fill("", subset=strings) if strings else df


def drop_duplicate_rows(df: DataFrame, enabled: bool = True) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL here).

    Spark plans this as a partial and a final hash aggregate, so copies of a
    row collapse inside each map task before the shuffle. With ``enabled``
    off (as for reviews) the input is returned unchanged.
    """
    return df.dropDuplicates() if enabled else df


def drop_blank_key(df: DataFrame, column: str | None = None) -> DataFrame:
    """Drop rows whose key column (default: the first column) is NULL or ``''``.

    Values made only of spaces, and padded ids, are not blank and stay.
    """
    name = column or df.columns[0]
    return df.filter(~is_blank(name))


def fill_blank_default(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL or ``''`` in each named column by its default text."""
    return df.withColumns(
        {c: F.when(is_blank(c), F.lit(v)).otherwise(F.col(c)) for c, v in defaults.items()}
    )


def composite_key_column(columns: Sequence[str], sep: str = "") -> Column:
    """The parts joined by ``sep``; NULL when any part is NULL (``concat``, not ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(columns):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(F.col(c))
    return F.concat(*parts)


def composite_key(df: DataFrame, columns: Sequence[str], name: str = "key", sep: str = "") -> DataFrame:
    """Append ``name`` = the key columns joined by ``sep`` (none by default)."""
    return df.withColumn(name, composite_key_column(columns, sep))


def payload_columns(
    df: DataFrame, prefixes: Iterable[str] = ("_hoodie_",), extra: Iterable[str] = ("key",)
) -> DataFrame:
    """Drop storage metadata columns (by prefix) and appended columns (by name),
    wherever they stand, so a curated table lines up with its raw table."""
    prefixes = tuple(prefixes)
    extra = set(extra)
    return df.drop(*[c for c in df.columns if c.startswith(prefixes) or c in extra])


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column position, keeping every row."""
    if not dfs:
        raise ValueError("union_all needs at least one table")
    return reduce(DataFrame.union, dfs)
