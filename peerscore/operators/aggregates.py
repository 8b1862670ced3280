"""Per-entity aggregates of appearance rows.

All of them are plain ``groupBy().agg()`` with built-in functions, so Spark
combines partial sums on the map side before the shuffle: a hot entity
sends one partial row per input partition, not all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import r2, r3, safe_ratio
from ..preset import Metric, RatingModel


def _sum_name(col: str) -> str:
    return f"_sum_{col}"


def _needed_sums(m: Metric, exposure: str) -> list[tuple[str, Column]]:
    if m.kind == "sum":
        return [(_sum_name(m.num), F.sum(m.num))]
    if m.kind == "ratio":
        return [(_sum_name(m.num), F.sum(m.num)), (_sum_name(m.den), F.sum(m.den))]
    if m.kind == "rate":
        return [(_sum_name(m.num), F.sum(m.num)), (_sum_name(exposure), F.sum(exposure))]
    if m.kind == "diff":
        return [(_sum_name(m.num), F.sum(m.num)), (_sum_name(m.den), F.sum(m.den))]
    if m.kind == "wmean":
        w, x = F.col(m.den), F.col(m.num)
        return [(f"_wsum_{m.name}", F.sum(w * x)), (_sum_name(m.den), F.sum(m.den))]
    raise ValueError(f"unknown metric kind {m.kind!r}")


def metric_column(m: Metric, exposure: str) -> Column:
    """Expression of one fact metric over the summed columns.

    Ratios and rates are rounded to 3 places before scaling, the difference
    to 2 places.
    """
    if m.kind == "sum":
        return F.col(_sum_name(m.num))
    if m.kind == "ratio":
        return r3(safe_ratio(F.col(_sum_name(m.num)), F.col(_sum_name(m.den)))) * F.lit(m.scale)
    if m.kind == "rate":
        return r3(safe_ratio(F.col(_sum_name(m.num)), F.col(_sum_name(exposure)))) * F.lit(m.scale)
    if m.kind == "diff":
        return r2(F.col(_sum_name(m.num)) - F.col(_sum_name(m.den)))
    if m.kind == "wmean":
        return safe_ratio(F.col(f"_wsum_{m.name}"), F.col(_sum_name(m.den)))
    raise ValueError(f"unknown metric kind {m.kind!r}")


def sums_for(model: RatingModel, names: list[str] | None = None) -> dict[str, Column]:
    """The sums that the chosen fact metrics (default: all) are computed from."""
    sums: dict[str, Column] = {}
    for m in model.metrics:
        if names is None or m.name in names:
            for name, expr in _needed_sums(m, model.exposure):
                sums.setdefault(name, expr)
    return sums


def entity_aggregates(
    rows: DataFrame, model: RatingModel, by: list[str] | None = None, names: list[str] | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per entity: appearance count and the chosen fact metrics.

    The aggregate holds only counts and sums (fixed-width buffers, combined
    on the map side); the metrics are computed from them afterwards. ``extra``
    aggregates come right after the keys.
    """
    keys = list(by or model.key)
    aggs = [F.count(F.lit(1)).alias(model.count_name)]
    aggs += [expr.alias(name) for name, expr in (sums_for(model, names) | (extra or {})).items()]
    summed = rows.groupBy(*keys).agg(*aggs)
    return with_metrics(summed, model, [*keys, *(extra or {})], names)


def with_metrics(summed: DataFrame, model: RatingModel, front: list[str], names: list[str] | None = None) -> DataFrame:
    """``front``, the appearance count and the chosen fact metrics from their sums."""
    chosen = [m for m in model.metrics if names is None or m.name in names]
    return summed.select(*front, model.count_name, *[metric_column(m, model.exposure).alias(m.name) for m in chosen])


def group_stats(rows: DataFrame, metrics: list[str], by: list[str] | None = None) -> DataFrame:
    """Mean and population deviation of each metric over non-NULL values.

    Without ``by`` the result is exactly one row, even over no input rows.
    """
    aggs = []
    for m in metrics:
        aggs.append(F.avg(m).alias(f"mean_{m}"))
        aggs.append(F.stddev_pop(m).alias(f"stddev_{m}"))
    if by:
        return rows.groupBy(*by).agg(*aggs)
    return rows.agg(*aggs)
