"""Parsed match logs -> per-entity performance fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.aggregates import sums_for, with_metrics
from ..operators.latest import latest_per_entity
from ..preset import GOALKEEPER, LEAGUE_COMPETITION, RatingModel


def appearances(parsed: DataFrame, competition: str = LEAGUE_COMPETITION) -> DataFrame:
    """League appearances: positive minutes in the league competition."""
    return parsed.where(
        (F.col("minutes_played") > 0) & (F.col("competition") == F.lit(competition))
    )


def latest_team(apps: DataFrame, model: RatingModel = GOALKEEPER, by: list[str] | None = None) -> DataFrame:
    keys = list(by or model.key)
    return latest_per_entity(apps, keys, model.date_column, model.team_column)


def attach_latest(agg: DataFrame, latest: DataFrame, keys: list[str], team: str = "team") -> DataFrame:
    """Left join of aggregates to the latest team: keys, team, then the rest."""
    rest = [c for c in agg.columns if c not in keys]
    return agg.join(latest.select(*keys, team), keys, "left").select(*keys, team, *rest)


def performance_fact(
    parsed: DataFrame, model: RatingModel = GOALKEEPER, by: list[str] | None = None
) -> DataFrame:
    """One row per entity with an appearance: totals, rates and latest team.

    Appearances are summed per entity and team first, with the latest date of
    each team. Only these few rows per entity are put in order to find its
    latest team.
    """
    keys = list(by or model.key)
    sums = sums_for(model)
    per_team = appearances(parsed).groupBy(*keys, model.team_column).agg(
        F.count(F.lit(1)).alias(model.count_name), *[expr.alias(name) for name, expr in sums.items()], F.max(model.date_column).alias("_latest")
    )
    entity = Window.partitionBy(*keys)
    place = F.row_number().over(entity.orderBy(F.desc_nulls_last("_latest"), F.desc_nulls_last(model.team_column)))
    totals = [F.sum(name).over(entity).alias(name) for name in (model.count_name, *sums)]
    summed = per_team.select(*keys, model.team_column, place.alias("_place"), *totals).where("_place = 1")
    return with_metrics(summed, model, [*keys, model.team_column])


def fact_order(fact: DataFrame, key: str = "goalkeeper") -> list:
    """The fact table's order: most matches, then most clean sheets, then name."""
    return [
        F.col("matches_played").desc_nulls_last(),
        F.col("clean_sheets").desc_nulls_last(),
        F.col(key).asc_nulls_last(),
    ]
