"""How the values of a later export differ from those of the earlier one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_drift(earlier: DataFrame, later: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct values on each side, later rows with an unseen value, and the shift.

    ``shift`` is half the sum, over all values, of the difference between their
    shares of the rows: 0 for equal distributions, 1 if no value is shared, and
    NULL if a side has no rows. NULL fields count as ``''``. Values are counted
    inside each task first, so a frequent one is a single row in the shuffle.
    """

    def values(df: DataFrame, side: str) -> DataFrame:
        fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit("")).alias("value")) for c in columns])
        return df.select(F.inline(fields), *[F.lit(int(side == name)).cast("long").alias(name) for name in ("earlier", "later")])

    counts = values(earlier, "earlier").unionByName(values(later, "later")).groupBy("column_name", "value").agg(F.sum("earlier").alias("earlier"), F.sum("later").alias("later"))
    # Whole numbers up to the last division, so the order of the sum does not matter.
    whole = lambda x: x.cast("decimal(18,0)")
    all_earlier, all_later = earlier.count(), later.count()
    apart = F.abs(whole(F.col("earlier")) * whole(F.lit(all_later)) - whole(F.col("later")) * whole(F.lit(all_earlier)))
    shift = F.try_divide(F.sum(apart).cast("double"), F.lit(2.0 * all_earlier * all_later))
    return counts.groupBy("column_name").agg(
        F.count_if(F.col("earlier") > 0).alias("earlier_values"), F.count_if(F.col("later") > 0).alias("later_values"),
        F.sum(F.when(F.col("earlier") == 0, F.col("later")).otherwise(0)).alias("unseen_rows"), shift.alias("shift"),
    )
