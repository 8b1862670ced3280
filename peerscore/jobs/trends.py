"""Jobs that follow goalkeepers over time: form, team usage, rating changes."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregates import entity_aggregates
from ..plans.fact import appearances, performance_fact
from ..plans.matchlogs import parse
from ..plans.ratings import rated_entities, ratings
from ..plans.refresh import lines_up_to
from ..preset import GOALKEEPER
from ..schemas import MODEL_RATINGS
from ..sources.log_lines import load_raw
from ..sources.publish import publish_snapshot
from ..storage import stored
from .common import parsed_logs, raw_logs, read_table, work_root

KEY = "goalkeeper"
WINDOW = GOALKEEPER.min_sample


def keeper_form_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save percentage and goals prevented over each appearance and the four before it.

    Each appearance is counted in the windows of the next ones, so the usual
    aggregates apply to windows as they do to whole periods.
    """
    apps = stored(appearances(parse(raw_logs(spark, data_dir), keep=["file_path", "line_no"])))
    rated = rated_entities(performance_fact(apps)).select(KEY)
    order = Window.partitionBy(KEY).orderBy(F.col("match_date").asc_nulls_first(), "file_path", "line_no")
    placed = apps.join(rated, KEY, "left_semi").withColumn("at", F.row_number().over(order).cast("bigint"))
    in_windows = placed.withColumn("appearance_no", F.explode(F.sequence(F.col("at"), F.col("at") + WINDOW - 1)))
    own_date = F.max(F.when(F.col("at") == F.col("appearance_no"), F.col("match_date")))
    is_own = F.max(F.col("at") == F.col("appearance_no"))
    form = entity_aggregates(
        in_windows, GOALKEEPER, [KEY, "appearance_no"], ["save_pct", "psxg_minus_ga"], {"match_date": own_date, "is_own": is_own}
    )
    count = F.col(GOALKEEPER.count_name).cast("bigint").alias("window_matches")
    return form.where("is_own").select(KEY, "appearance_no", "match_date", count, "save_pct", "psxg_minus_ga")


def team_keeper_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """League minutes of each goalkeeper per team and season, with share and rank."""
    apps = appearances(parsed_logs(spark, data_dir))
    played = apps.groupBy("team", "season", KEY).agg(
        F.count("*").alias("matches_played"), F.sum(F.col("minutes_played").cast("bigint")).alias("minutes_played")
    )
    team = Window.partitionBy("team", "season")
    share = 100.0 * F.col("minutes_played") / F.sum("minutes_played").over(team)
    rank = F.rank().over(team.orderBy(F.col("minutes_played").desc())).cast("bigint")
    return played.withColumn("minutes_pct", share).withColumn("usage_rank", rank)


def opposition_adjusted_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals prevented by each rated goalkeeper beyond what all goalkeepers average against the same opponents.

    The par of an opponent in a season is the mean of post-shot expected goals
    minus goals over all appearances against it.
    """
    apps = stored(appearances(parsed_logs(spark, data_dir)))
    prevented = F.col("gk_psxg") - F.col("gk_goals_against")
    faced = apps.groupBy(KEY, "season", "opponent").agg(F.count(prevented).alias("matches"), F.sum(prevented).alias("prevented"))
    opponent = Window.partitionBy("season", "opponent")
    par = F.sum("prevented").over(opponent) / F.nullif(F.sum("matches").over(opponent), F.lit(0))
    adjusted = faced.withColumn("adjusted", F.col("prevented") - F.col("matches") * par).groupBy(KEY).agg(F.sum("matches").alias("matches_counted"), F.round(F.sum("adjusted"), 6).alias("adjusted_psxg_minus_ga"))
    return rated_entities(performance_fact(apps)).select(KEY, "psxg_minus_ga").join(adjusted, KEY).select(
        KEY, "psxg_minus_ga", "matches_counted", "adjusted_psxg_minus_ga"
    )


def rating_changes(spark: SparkSession, data_dir: str, before_folder: str = "load_000_02") -> DataFrame:
    """Change of score and rank since the loads up to ``before_folder``.

    Both rating tables are published as history versions and compared as
    published. A positive rank change means moved up.
    """
    lines, root, now = read_table(spark, data_dir, "log_lines"), work_root(spark), datetime.now(timezone.utc)
    published = []
    for name, part, when in (("before", lines_up_to(lines, before_folder), now), ("after", lines, now + timedelta(seconds=1))):
        table = ratings(stored(performance_fact(parse(load_raw(part)))))
        path = publish_snapshot(spark, {MODEL_RATINGS: table}, root, when).first()["history_path"]
        snapshot = spark.read.parquet(f"{root}/{path}")
        published.append(snapshot.select(KEY, F.col("overall_score").alias(f"score_{name}"), F.col("overall_rank").alias(f"rank_{name}")))
    both = published[0].join(published[1], KEY, "full")
    return both.select(
        KEY, "score_before", "score_after", (F.col("score_after") - F.col("score_before")).alias("score_change"),
        "rank_before", "rank_after", (F.col("rank_before") - F.col("rank_after")).alias("rank_change"),
    )
