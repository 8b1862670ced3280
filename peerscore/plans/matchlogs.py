"""Raw match-log rows -> typed, conformed parsed rows (one row per input row)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import number_or_null, sentinel_int, sentinel_valid
from ..functions.paths import split_entity, split_season
from ..schemas import MINUTES_SENTINEL, PARSED_COLUMNS


def parse_minutes(raw: DataFrame) -> DataFrame:
    """Raw minutes text, whole minutes played and whether the text was valid."""
    m = F.col("minutes")
    return raw.select(
        "file_path",
        "line_no",
        m.alias("minutes"),
        sentinel_int(m, MINUTES_SENTINEL).alias("minutes_played"),
        sentinel_valid(m, MINUTES_SENTINEL).alias("valid"),
    )


def invalid_minutes(raw: DataFrame) -> DataFrame:
    """Rows whose minutes text is neither a number nor the sentinel."""
    return raw.where(~sentinel_valid(F.col("minutes"), MINUTES_SENTINEL))


def impute_clean_sheets(flag, minutes, goals):
    """Keep a present flag; else infer it from minutes and goals conceded."""
    return F.coalesce(
        flag,
        F.when((minutes > 0) & (goals > 0), F.lit(0).cast("bigint")).when(
            (minutes > 0) & (goals == 0), F.lit(1).cast("bigint")
        ),
    )


def goal_kicks_launched(goal_kicks, pct):
    """Launched goal kicks recovered from total and percentage, unrounded."""
    return goal_kicks.cast("double") * pct / F.lit(100.0)


def _whole(value):
    """Whole-valued double as bigint, else NULL (value is already numeric)."""
    whole = value.try_cast("bigint")
    return F.when(whole.cast("double") == value, whole)


def parse(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 33 conformed columns of the parsed match log.

    ``keep`` names raw columns (such as ``file_path`` and ``line_no``) to
    carry along in front of the conformed ones. Numeric text is recognised
    once per column in a first projection; the typed columns are derived
    from those numbers in a second, so no pattern runs twice per value.
    """
    front = list(keep or [])
    numeric = {raw_col for name, dtype, raw_col in PARSED_COLUMNS if dtype in ("bigint", "double", "int")}
    numeric.add("gk_pct_goal_kicks_launched")
    stage1 = raw.select(
        *front,
        *{raw_col for _, _, raw_col in PARSED_COLUMNS if raw_col not in numeric},
        F.col("minutes"),
        *[number_or_null(F.col(c)).alias(f"_n_{c}") for c in sorted(numeric)],
    )
    src = F.col("source_table")
    minutes = F.when(F.col("minutes") == F.lit(MINUTES_SENTINEL), F.lit(0)).otherwise(
        _whole(F.col("_n_minutes")).try_cast("int")
    )
    exprs = []
    for name, dtype, raw_col in PARSED_COLUMNS:
        if name == "source_table":
            e = src
        elif name == "goalkeeper":
            e = split_entity(src)
        elif name == "season":
            e = split_season(src)
        elif name == "match_date":
            e = F.try_to_date(F.col(raw_col), "yyyy-MM-dd")
        elif name == "minutes_played":
            e = minutes
        elif name == "gk_goal_kicks_launched":
            e = goal_kicks_launched(
                _whole(F.col("_n_gk_goal_kicks")), F.col("_n_gk_pct_goal_kicks_launched")
            )
        elif dtype == "bigint":
            e = _whole(F.col(f"_n_{raw_col}"))
        elif dtype == "double":
            e = F.col(f"_n_{raw_col}")
        else:
            e = F.col(raw_col)
        exprs.append(e.alias(name))
    stage2 = stage1.select(*front, *exprs)
    cs = impute_clean_sheets(
        F.col("gk_clean_sheets"), F.col("minutes_played"), F.col("gk_goals_against")
    )
    return stage2.withColumn("gk_clean_sheets", cs)
