"""Later exports compared with earlier ones, column by column, with the same result stated in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators.drift import column_drift
from lodgeflow.plans.specs import CALENDAR, LISTINGS, DatasetSpec
from lodgeflow.plans.table_queries import read_raw


def drift_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """How each column of the later listings and calendar exports differs from the earlier one."""
    parts = [
        column_drift(read_raw(spark, folder, s.name), read_raw(spark, folder, f"{s.name}_updates"), s.columns).select(F.lit(s.name).alias("dataset"), "*")
        for s in (LISTINGS, CALENDAR)
    ]
    return parts[0].unionByName(parts[1])


def _column_sql(spec: DatasetSpec, column: str) -> str:
    later = f"{spec.name}_updates"
    counted = lambda table: f"(SELECT coalesce({column}, '') AS v, count(*) AS n FROM {table} GROUP BY 1)"
    rows = lambda table: f"(SELECT count(*) FROM {table})"
    return (
        f"SELECT '{spec.name}' AS dataset, '{column}' AS column_name, count(a.n) AS earlier_values, count(b.n) AS later_values, "
        "CAST(coalesce(sum(b.n) FILTER (a.n IS NULL), 0) AS BIGINT) AS unseen_rows, "
        f"CAST(sum(abs(coalesce(a.n, 0) * {rows(later)} - coalesce(b.n, 0) * {rows(spec.name)})) AS DOUBLE) "
        f"/ (2.0::DOUBLE * {rows(spec.name)} * {rows(later)}) AS shift "
        f"FROM {counted(spec.name)} a FULL JOIN {counted(later)} b ON a.v = b.v"
    )


DRIFT_BY_COLUMN_SQL = " UNION ALL ".join(_column_sql(s, c) for s in (LISTINGS, CALENDAR) for c in s.columns)
