"""Publishing curated tables in Spark's catalog under stable names."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import SparkSession

from lodgeflow.sources.tables import UNDIVIDED

#: Divides a table's name from the number of one published version.
VERSION_MARK = "__v"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession, database: str, table: str, path: str | Mapping[str, str], database_location: str | None = None
) -> str:
    """Publish a folder, or the folders of all partitions, as ``<database>.<table>``.

    Each call describes the version in an external table of its own, whose
    partitions point to the folders where they are, and then replaces the view
    that bears the stable name. That is one step in the catalog: SQL readers
    see the old version or the new one, never some partitions of each. The
    version before stays described for queries that already run; older ones
    are removed from the catalog, their files stay. The first call creates the
    database (at ``database_location`` when given, so no folder lands on the
    local disk). Returns the qualified name.
    """
    parts = {UNDIVIDED: path} if isinstance(path, str) else dict(path)
    located = f" LOCATION {_literal(database_location)}" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{located}")
    version = f"{table}{VERSION_MARK}{time.time_ns():020d}"
    name, described = (f"{_ident(database)}.{_ident(t)}" for t in (table, version))
    columns = spark.read.parquet(next(iter(parts.values()))).schema
    shape = ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in columns)
    if list(parts) == [UNDIVIDED]:
        spark.sql(f"CREATE TABLE {described} ({shape}) USING parquet LOCATION {_literal(parts[UNDIVIDED])}")
    else:
        root = next(iter(parts.values())).rsplit("/", 2)[0]
        spark.sql(f"CREATE TABLE {described} ({shape}, _partition string) USING parquet PARTITIONED BY (_partition) LOCATION {_literal(root)}")
        added = " ".join(f"PARTITION (_partition = {_literal(part or 'all')}) LOCATION {_literal(folder)}" for part, folder in parts.items())
        spark.sql(f"ALTER TABLE {described} ADD {added}")
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(_ident(f.name) for f in columns)} FROM {described}")
    known = sorted(t.name for t in spark.catalog.listTables(database) if t.name.startswith(f"{table}{VERSION_MARK}".lower()) and not t.isTemporary)
    for old in known[:-2]:
        spark.sql(f"DROP TABLE IF EXISTS {_ident(database)}.{_ident(old)}")
    return f"{database}.{table}"
