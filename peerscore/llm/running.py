"""Running sums over a whole table in a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import stored


def in_order(df: DataFrame, order: list[str], weight: str | None = None) -> DataFrame:
    """``df`` sorted and stored, with the number of earlier rows as ``_before`` and of all rows as ``_total``.

    With a ``weight`` column both are sums of it instead. Rows are sorted into
    ranges, so that equal values may span several tasks; sums are taken per
    range, and then over the ranges.
    """
    rows = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    sums = rows.groupBy("_part").agg((F.sum(weight) if weight else F.count("*")).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"), F.sum("_sum").over(Window.partitionBy()).alias("_total"))
    inside = F.col("_at").bitwiseAND((1 << 33) - 1)
    if weight:
        inside = F.coalesce(F.sum(weight).over(Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = rows.join(F.broadcast(starts), "_part")  # one row per range
    return joined.withColumn("_before", F.col("_start") + inside).drop("_at", "_part", "_start")
