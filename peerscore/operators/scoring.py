"""League-relative standardisation and weighted scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_stats(rows: DataFrame, stats: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Pair each row with its group's statistics row.

    Without ``by`` the statistics are exactly one row, so broadcasting them is
    safe at any input size. With ``by`` (e.g. seasons) there is one row per
    group and the plain join lets adaptive execution choose the strategy.
    """
    if not by:
        return rows.crossJoin(F.broadcast(stats))
    return rows.join(stats, list(by), "left")


def z_column(metric: str) -> Column:
    """(m - mean) / population deviation; NULL for NULL m or a 0/NULL deviation."""
    return F.try_divide(F.col(metric) - F.col(f"mean_{metric}"), F.col(f"stddev_{metric}"))


def weighted_sum(terms: list[tuple[Column, float]]) -> Column:
    """Left-to-right sum of weight * term; any NULL term makes it NULL."""
    total = None
    for col, w in terms:
        part = F.lit(float(w)) * col
        total = part if total is None else total + part
    return total
