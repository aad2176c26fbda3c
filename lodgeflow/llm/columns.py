"""Keeps the columns of a caller's table apart from those that an operator works with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Shielded:
    """A table whose columns, but for ``used``, have names that nothing else has.

    ``restored`` gives a result of work on ``table`` the names and the order of
    the caller's columns again, and leaves out what the work added.
    """

    def __init__(self, docs: DataFrame, used: tuple[str, ...] = ("doc_id", "text")):
        self.names = {c: c if c in used else f"column {i} of the input" for i, c in enumerate(docs.columns)}
        self.table = docs.withColumnsRenamed(self.names)

    def restored(self, df: DataFrame, added: tuple[str, ...] = ()) -> DataFrame:
        return df.select(*[F.col(f"`{now}`").alias(name) for name, now in self.names.items() if name not in added], *added)
