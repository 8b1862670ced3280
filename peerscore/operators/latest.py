"""Latest row per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_entity(
    rows: DataFrame, keys: list[str], date: str, value: str
) -> DataFrame:
    """For each entity, its latest non-NULL date and the value on that date.

    Ties on the date go to the greatest value (binary order, NULL lowest).
    ``row_number() ... = 1`` is planned as a group limit that keeps one row
    per entity on each map partition before the shuffle, so a hot entity
    costs one row per partition.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.col(date).desc_nulls_last(), F.col(value).desc_nulls_last()
    )
    return (
        rows.select(*keys, date, value)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
