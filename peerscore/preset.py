"""The shipped goalkeeper rating model.

A :class:`Metric` says how one fact column is computed from summed match
columns; a :class:`RatingModel` says which metrics are rated, with which
weights, and how many appearances an entity needs before it is rated.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Metric:
    """One per-entity fact column.

    kind is one of:
      ``sum``       sum of ``num``;
      ``ratio``     r3(sum num / sum den) * scale  (pooled percentage);
      ``rate``      r3(sum num / sum exposure) * scale (per-90 style rate);
      ``diff``      r2(sum num - sum den);
      ``wmean``     sum(den * num) / sum(den), den being the weight.
    """

    name: str
    kind: str
    num: str
    den: str | None = None
    scale: float = 1.0
    fmt: str = "plain"  # display format: pct1, dec1 or plain


@dataclass(frozen=True)
class RatingModel:
    key: tuple[str, ...]
    exposure: str
    min_sample: int
    metrics: tuple[Metric, ...]
    weights: tuple[tuple[str, float], ...]
    team_column: str = "team"
    date_column: str = "match_date"
    count_name: str = "matches_played"
    rated: tuple[str, ...] = field(default=())

    @property
    def rated_metrics(self) -> list[str]:
        return [name for name, _ in self.weights]

    def metric(self, name: str) -> Metric:
        for m in self.metrics:
            if m.name == name:
                return m
        raise KeyError(name)


# Fact columns of the goalkeeper model, in output order after key, team and
# matches_played.
GOALKEEPER_METRICS = (
    Metric("clean_sheets", "sum", "gk_clean_sheets"),
    Metric("ga", "sum", "gk_goals_against"),
    Metric("saves", "sum", "gk_saves"),
    Metric("shots_on_target_against", "sum", "gk_shots_on_target_against"),
    Metric("save_pct", "ratio", "gk_saves", "gk_shots_on_target_against", 100.0, "pct1"),
    Metric("psxg_minus_ga", "diff", "gk_psxg", "gk_goals_against", 1.0, "dec1"),
    Metric("crosses_faced_p90", "rate", "gk_crosses", None, 90.0),
    Metric("crosses_stopped_pct", "ratio", "gk_crosses_stopped", "gk_crosses", 100.0, "pct1"),
    Metric("pass_att_p90", "rate", "gk_passes", None, 90.0, "plain"),
    Metric(
        "long_kick_pass_completion_pct", "ratio",
        "gk_passes_completed_launched", "gk_passes_launched", 100.0, "pct1",
    ),
    Metric("def_actions_outside_pen_area_p90", "rate", "gk_def_actions_outside_pen_area", None, 90.0, "dec1"),
    Metric(
        "avg_distance_def_actions", "wmean",
        "gk_avg_distance_def_actions", "gk_def_actions_outside_pen_area",
    ),
)

# Weights of the overall score: the six rated metrics, in rating order.
GOALKEEPER_WEIGHTS = (
    ("save_pct", 0.20),
    ("psxg_minus_ga", 0.25),
    ("crosses_stopped_pct", 0.20),
    ("pass_att_p90", 0.10),
    ("long_kick_pass_completion_pct", 0.10),
    ("def_actions_outside_pen_area_p90", 0.15),
)

GOALKEEPER = RatingModel(
    key=("goalkeeper",),
    exposure="minutes_played",
    min_sample=5,
    metrics=GOALKEEPER_METRICS,
    weights=GOALKEEPER_WEIGHTS,
)

# Competition whose appearances count towards the fact table.
LEAGUE_COMPETITION = "Premier League"
