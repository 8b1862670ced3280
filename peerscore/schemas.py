"""Column layouts of the raw match log and of the models built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 37 columns of a raw goalkeeper match log, in file order.
LOG_COLUMNS = [
    "date", "dayofweek", "comp", "round", "venue", "result", "team", "opponent",
    "game_started", "position", "minutes",
    "gk_shots_on_target_against", "gk_goals_against", "gk_saves", "gk_save_pct",
    "gk_clean_sheets", "gk_psxg",
    "gk_pens_att", "gk_pens_allowed", "gk_pens_saved", "gk_pens_missed",
    "gk_passes_completed_launched", "gk_passes_launched", "gk_passes_pct_launched",
    "gk_passes", "gk_passes_throws", "gk_pct_passes_launched", "gk_passes_length_avg",
    "gk_goal_kicks", "gk_pct_goal_kicks_launched", "gk_goal_kick_length_avg",
    "gk_crosses", "gk_crosses_stopped", "gk_crosses_stopped_pct",
    "gk_def_actions_outside_pen_area", "gk_avg_distance_def_actions", "match_report",
]

# Number of group labels that precede the column names in a raw header.
HEADER_GROUP_LABELS = 9

# Raw text values that mean "missing" when a log is loaded.
MISSING_TOKENS = ["NA", "N/A"]

# Sentinel that bench appearances carry in the minutes column.
MINUTES_SENTINEL = "Match Report"

# Parsed match log: (column, Spark SQL type, raw column it is read from).
PARSED_COLUMNS = [
    ("source_table", "string", "source_table"),
    ("goalkeeper", "string", "source_table"),
    ("season", "string", "source_table"),
    ("match_date", "date", "date"),
    ("competition", "string", "comp"),
    ("round", "string", "round"),
    ("venue", "string", "venue"),
    ("result", "string", "result"),
    ("team", "string", "team"),
    ("opponent", "string", "opponent"),
    ("game_started", "string", "game_started"),
    ("minutes_played", "int", "minutes"),
    ("gk_shots_on_target_against", "bigint", "gk_shots_on_target_against"),
    ("gk_goals_against", "bigint", "gk_goals_against"),
    ("gk_saves", "bigint", "gk_saves"),
    ("gk_clean_sheets", "bigint", "gk_clean_sheets"),
    ("gk_psxg", "double", "gk_psxg"),
    ("gk_pens_att", "bigint", "gk_pens_att"),
    ("gk_pens_allowed", "bigint", "gk_pens_allowed"),
    ("gk_pens_saved", "bigint", "gk_pens_saved"),
    ("gk_pens_missed", "bigint", "gk_pens_missed"),
    ("gk_passes_launched", "bigint", "gk_passes_launched"),
    ("gk_passes_completed_launched", "bigint", "gk_passes_completed_launched"),
    ("gk_passes", "bigint", "gk_passes"),
    ("gk_passes_throws", "bigint", "gk_passes_throws"),
    ("gk_passes_length_avg", "double", "gk_passes_length_avg"),
    ("gk_goal_kicks", "bigint", "gk_goal_kicks"),
    ("gk_goal_kicks_launched", "double", "gk_goal_kicks"),
    ("gk_goal_kick_length_avg", "double", "gk_goal_kick_length_avg"),
    ("gk_crosses", "bigint", "gk_crosses"),
    ("gk_crosses_stopped", "bigint", "gk_crosses_stopped"),
    ("gk_def_actions_outside_pen_area", "bigint", "gk_def_actions_outside_pen_area"),
    ("gk_avg_distance_def_actions", "double", "gk_avg_distance_def_actions"),
]

RAW_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in LOG_COLUMNS]
)

FACT_COLUMNS = [
    "goalkeeper", "team", "matches_played", "clean_sheets", "ga", "saves",
    "shots_on_target_against", "save_pct", "psxg_minus_ga", "crosses_faced_p90",
    "crosses_stopped_pct", "pass_att_p90", "long_kick_pass_completion_pct",
    "def_actions_outside_pen_area_p90", "avg_distance_def_actions",
]

# Model names as they are published.
MODEL_ALL = "stg_matchlogs__all"
MODEL_PARSED = "stg_matchlogs__parsed"
MODEL_FACT = "fct_goalkeeper_performance"
MODEL_RATINGS = "mart_goalkeeper_league_ratings"
