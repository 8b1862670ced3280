"""Per-entity fact -> league-relative ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.aggregates import group_stats
from ..operators.ranking import long_percentiles, percent_from_rank, with_rank
from ..operators.scoring import attach_stats, weighted_sum, z_column
from ..storage import stored
from ..preset import GOALKEEPER, RatingModel


def rated_entities(fact: DataFrame, model: RatingModel = GOALKEEPER, by: list[str] | None = None) -> DataFrame:
    """Entities with enough appearances, with only the rated metrics."""
    keys = list(by or model.key)
    return fact.where(F.col(model.count_name) >= model.min_sample).select(
        *keys, model.team_column, *model.rated_metrics
    )


def league_stats(rated: DataFrame, model: RatingModel = GOALKEEPER, groups: list[str] | None = None) -> DataFrame:
    return group_stats(rated, model.rated_metrics, groups)


def with_stats(rated: DataFrame, model: RatingModel = GOALKEEPER, groups: list[str] | None = None) -> DataFrame:
    return attach_stats(rated, league_stats(rated, model, groups), groups)


def z_scores(rated: DataFrame, model: RatingModel = GOALKEEPER, groups: list[str] | None = None) -> DataFrame:
    """Rated rows plus z_<metric> for each rated metric."""
    joined = with_stats(rated, model, groups)
    zs = [z_column(m).alias(f"z_{m}") for m in model.rated_metrics]
    return joined.select(*rated.columns, *zs)


def overall_score(model: RatingModel = GOALKEEPER):
    return weighted_sum([(F.col(f"z_{m}"), w) for m, w in model.weights])


def ratings(
    fact: DataFrame,
    model: RatingModel = GOALKEEPER,
    keys: list[str] | None = None,
    groups: list[str] | None = None,
    buckets: int | None = None,
    percentiles: bool = True,
) -> DataFrame:
    """z-scores, percentiles, weighted score and rank of rated entities.

    ``keys`` identify an entity (default the model key); ``groups`` are the
    columns within which entities are compared (none: one league). Without
    ``percentiles`` only the score is ranked, not every metric.
    """
    keys = list(keys or model.key)
    groups = list(groups or [])
    ident = keys + [g for g in groups if g not in keys]
    metrics = model.rated_metrics
    rated = fact.where(F.col(model.count_name) >= model.min_sample).select(
        *ident, model.team_column, *metrics
    )
    z = z_scores(rated, model, groups)
    if percentiles:
        pct = long_percentiles(rated, ident, metrics, by=[], buckets=buckets) if not groups else \
            long_percentiles(rated, keys, metrics, by=groups, buckets=buckets)
        z = z.join(pct, ident, "left")
    # stored, so that ranking joins each score to its own rank and not to one summed in another order
    scored = stored(z.withColumn("overall_score", overall_score(model)))
    ranked = with_rank(scored, "overall_score", "overall_rank", by=groups, descending=True, buckets=buckets)
    out = [
        *ident, model.team_column, *metrics,
        *[f"z_{m}" for m in metrics], *[f"pct_{m}" for m in metrics if percentiles],
        "overall_score", "overall_rank",
    ]
    return ranked.select(*out)


def plain_window_percentiles(rated: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Plain form of the percentiles with one global window per metric.

    Correct but sends every row to one task; kept for small inputs and as
    the yardstick the distributed form is tested against.
    """
    from pyspark.sql import Window

    n = F.count(F.lit(1)).over(Window.partitionBy())
    cols = []
    for m in metrics:
        w = Window.orderBy(F.col(m).asc_nulls_last())
        cols.append(percent_from_rank(F.rank().over(w), n).alias(f"pct_{m}"))
    return rated.select(*keys, *cols)
