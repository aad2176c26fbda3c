"""Running raw-side audit counts over a calendar stream.

Two streaming queries share the source. One keeps a single aggregate row
(rows, blank keys, dollar amounts, blank minimum stays); its state is one
row whatever the volume. The other writes the rows per (listing, date) key
of each batch under the batch's number and keeps no state; readers add the
batches up. A batch that a restart hands over again is already written and
skipped. The result does not depend on how rows were batched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lodgeflow.functions.text import is_blank
from lodgeflow.sources.tables import complete_versions, current_version, has_version, write_version

COUNT_COLUMNS = (
    "rows",
    "blank_key_rows",
    "dollar_price_rows",
    "dollar_adjusted_price_rows",
    "blank_minimum_nights_rows",
)


def _dollar_rows(column: str):
    return F.count_if(F.coalesce(F.col(column).contains("$"), F.lit(False)))


def row_level_counts(stream: DataFrame) -> DataFrame:
    """One aggregate row over every arrived row; its state is that single row."""
    dollar = _dollar_rows
    return stream.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_blank("listing_id")).alias("blank_key_rows"),
        dollar("price").alias("dollar_price_rows"),
        dollar("adjusted_price").alias("dollar_adjusted_price_rows"),
        F.count_if(is_blank("minimum_nights")).alias("blank_minimum_nights_rows"),
    )


def start_audit_counts(
    stream: DataFrame, out_folder: str, checkpoint: str, keys: Sequence[str] = ("listing_id", "date")
) -> list[StreamingQuery]:
    """Start both counting queries; they stop once everything that arrived is counted."""
    totals_root = f"{out_folder}/totals"
    keys_root = f"{out_folder}/key_counts"

    def save_totals(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), totals_root)

    def save_key_counts(batch: DataFrame, batch_id: int) -> None:
        if not has_version(batch.sparkSession, keys_root, str(batch_id)):
            write_version(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), keys_root, str(batch_id))

    totals = (
        row_level_counts(stream).writeStream.outputMode("complete").foreachBatch(save_totals)
        .option("checkpointLocation", f"{checkpoint}/totals").trigger(availableNow=True).start()
    )
    per_key = (
        stream.writeStream.foreachBatch(save_key_counts)
        .option("checkpointLocation", f"{checkpoint}/key_counts").trigger(availableNow=True).start()
    )
    return [totals, per_key]


def read_audit_counts(spark: SparkSession, out_folder: str, keys: Sequence[str] = ("listing_id", "date")) -> DataFrame:
    """The latest running counts: one row, repeated-key groups included."""
    latest = current_version(spark, f"{out_folder}/totals")
    if latest is None:
        raise FileNotFoundError(f"no counts written under {out_folder} yet")
    totals = spark.read.parquet(latest).select(*COUNT_COLUMNS)
    schema = T.StructType([*[T.StructField(k, T.StringType()) for k in keys], T.StructField("n", T.LongType())])
    batches = complete_versions(spark, f"{out_folder}/key_counts")
    counted = spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)
    repeated = counted.groupBy(*keys).agg(F.sum("n").alias("n")).filter("n >= 2")
    groups = repeated.agg(F.count(F.lit(1)).cast("long").alias("duplicate_key_groups"))
    nothing = F.lit(None).cast("long")
    both = totals.select(*COUNT_COLUMNS, nothing.alias("duplicate_key_groups")).unionByName(
        groups.select(*[nothing.alias(c) for c in COUNT_COLUMNS], "duplicate_key_groups")
    )
    return both.agg(*[F.max(c).cast("long").alias(c) for c in (*COUNT_COLUMNS, "duplicate_key_groups")])
