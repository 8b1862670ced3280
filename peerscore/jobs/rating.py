"""Jobs over the fact and ratings models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import entity_aggregates
from ..operators.present import ordinal_by
from ..operators.ranking import approx_long_percentiles, long_percentiles, with_rank
from ..plans import fact as fp
from ..plans import ratings as rp
from ..operators import audit
from ..preset import GOALKEEPER
from ..schemas import MISSING_TOKENS, MODEL_FACT, MODEL_RATINGS
from ..sources import log_lines as ll
from ..functions.paths import split_season
from ..plans.matchlogs import parse
from .common import fact_table, materialize, parsed_logs, ratings_table, read_table, work_root

M = GOALKEEPER


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fp.appearances(parsed_logs(spark, data_dir))


def filter_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """League appearances with their identifying columns."""
    return _apps(spark, data_dir).select(
        "source_table", "goalkeeper", "season", "match_date", "competition", "team", "minutes_played"
    )


def entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances and four summed counts per goalkeeper."""
    names = ["clean_sheets", "ga", "saves", "shots_on_target_against"]
    return entity_aggregates(_apps(spark, data_dir), M, names=names)


def ratio_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled percentages per goalkeeper."""
    names = ["save_pct", "crosses_stopped_pct", "long_kick_pass_completion_pct"]
    return entity_aggregates(_apps(spark, data_dir), M, names=names).drop(M.count_name)


def per90_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per 90 minutes per goalkeeper."""
    names = ["crosses_faced_p90", "pass_att_p90", "def_actions_outside_pen_area_p90"]
    return entity_aggregates(_apps(spark, data_dir), M, names=names).drop(M.count_name)


def expected_minus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals prevented per goalkeeper."""
    return entity_aggregates(_apps(spark, data_dir), M, names=["psxg_minus_ga"]).drop(M.count_name)


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action-weighted mean distance of defensive actions per goalkeeper."""
    return entity_aggregates(_apps(spark, data_dir), M, names=["avg_distance_def_actions"]).drop(
        M.count_name
    )


def latest_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest appearance date and team per goalkeeper."""
    return fp.latest_team(_apps(spark, data_dir))


def attach_latest_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearance count per goalkeeper joined to its latest team."""
    apps = _apps(spark, data_dir)
    agg = apps.groupBy("goalkeeper").agg(F.count(F.lit(1)).alias("matches_played"))
    return fp.attach_latest(agg, fp.latest_team(apps), ["goalkeeper"])


def performance_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-column per-goalkeeper fact table, written with its key checks.

    The table is written to ``fct_goalkeeper_performance/`` below this run's
    folder; the job fails if a goalkeeper or team is NULL.
    """
    return _write_checked(spark, fp.performance_fact(parsed_logs(spark, data_dir)), MODEL_FACT)


def _write_checked(spark: SparkSession, df: DataFrame, model: str) -> DataFrame:
    path = f"{work_root(spark)}/{model}"
    audit.write_without_nulls(df, path, model, ["goalkeeper", "team"])
    return spark.read.parquet(path)


def fact_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each goalkeeper in the fact table's published order."""
    fact = fact_table(spark, data_dir).select("goalkeeper", "matches_played", "clean_sheets")
    return ordinal_by(fact, fp.fact_order(fact))


def min_sample_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated goalkeepers with the six rated metrics."""
    return rp.rated_entities(fact_table(spark, data_dir))


def league_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of league means and population deviations."""
    return rp.league_stats(rp.rated_entities(fact_table(spark, data_dir)))


def attach_league_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated goalkeeper paired with the league statistics row."""
    rated = rp.rated_entities(fact_table(spark, data_dir))
    joined = rp.with_stats(rated)
    cols = ["goalkeeper", "save_pct"]
    for m in M.rated_metrics:
        cols += [f"mean_{m}", f"stddev_{m}"]
    return joined.select(*cols)


def z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """League z-score of each rated metric per rated goalkeeper."""
    z = rp.z_scores(rp.rated_entities(fact_table(spark, data_dir)))
    return z.select("goalkeeper", *[f"z_{m}" for m in M.rated_metrics])


def league_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """League percentile of each rated metric per rated goalkeeper."""
    rated = rp.rated_entities(fact_table(spark, data_dir))
    return long_percentiles(rated, ["goalkeeper"], M.rated_metrics)


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted sum of the six z-scores per rated goalkeeper."""
    z = rp.z_scores(rp.rated_entities(fact_table(spark, data_dir)))
    return z.select("goalkeeper", rp.overall_score().alias("overall_score"))


def overall_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by descending overall score, gaps after ties, NULL scores last."""
    z = rp.z_scores(rp.rated_entities(fact_table(spark, data_dir)))
    scored = z.select("goalkeeper", rp.overall_score().alias("overall_score"))
    return with_rank(materialize(spark, scored, "scores"), "overall_score", "overall_rank", descending=True)


def league_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-column league ratings table, written with its key checks."""
    return _write_checked(spark, ratings_table(spark, data_dir), MODEL_RATINGS)


def season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with (goalkeeper, season) as the entity, compared within seasons."""
    parsed = parsed_logs(spark, data_dir)
    fact = materialize(spark, fp.performance_fact(parsed, M, by=["goalkeeper", "season"]), "season_fact")
    r = rp.ratings(fact, M, keys=["goalkeeper"], groups=["season"], percentiles=False)
    counts = fact.select("goalkeeper", "season", "matches_played")
    return r.join(counts, ["goalkeeper", "season"]).select(
        "goalkeeper", "season", "team", "matches_played", *M.rated_metrics,
        "overall_score", "overall_rank",
    )


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with the player as the entity, so that namesakes are told apart.

    The record of fetched files says whose log each file is. Of a player's files
    for one season the last loaded counts. Fact and ratings are written below
    this run's folder, and files of unknown players are listed in ``unknown_files/``.
    """
    lines, root = read_table(spark, data_dir, "log_lines"), work_root(spark)
    files = ll.file_headers(lines).join(read_table(spark, data_dir, "log_files").select("file_path", "player_id"), "file_path", "left")
    files = materialize(spark, files.select("file_path", "load_folder", "source_table", "player_id"), "files")
    files.where("player_id is null").select("file_path").write.parquet(f"{root}/unknown_files")
    last = files.where("player_id is not null").groupBy("player_id", split_season(F.col("source_table")).alias("season")).agg(F.max(F.struct("load_folder", "file_path"))["file_path"].alias("file_path"))
    known = materialize(spark, last.join(files.select("file_path", "source_table"), "file_path"), "last")
    raw = ll.header_shift_repair(lines.join(known, "file_path", "left_semi"), missing_tokens=MISSING_TOKENS).join(known.select("file_path", "source_table"), "file_path")
    apps = materialize(spark, fp.appearances(parse(raw, keep=["file_path"])).join(known.select("file_path", "player_id"), "file_path"), "appearances")

    audit.write_without_nulls(fp.performance_fact(apps, M, by=["player_id"]), f"{root}/player_fact", "player_fact", ["player_id", "team"])
    fact = spark.read.parquet(f"{root}/player_fact")
    names = apps.groupBy("player_id", "goalkeeper").count().groupBy("player_id").agg(F.max("goalkeeper").alias("goalkeeper"))
    rated = rp.ratings(fact, M, keys=["player_id"], percentiles=False).join(fact.select("player_id", M.count_name), "player_id").join(names, "player_id").select(
        "player_id", "goalkeeper", "team", M.count_name, *M.rated_metrics, "overall_score", "overall_rank"
    )
    audit.write_without_nulls(rated, f"{root}/player_ratings", "player_ratings", ["player_id", "team"])
    return spark.read.parquet(f"{root}/player_ratings")


def approx_league_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """League percentiles from a quantile sketch, exact for small leagues.

    Up to 100 rated goalkeepers the exact distributed ranking is
    used; above it each value is placed with a sketch of 500 quantiles, an
    error of at most about 0.11 percentile points.
    """
    rated = rp.rated_entities(fact_table(spark, data_dir))
    n = rated.count()
    if n <= 100:
        return long_percentiles(rated, ["goalkeeper"], M.rated_metrics)
    return approx_long_percentiles(rated, ["goalkeeper"], M.rated_metrics)


def fact_incremental_refresh(spark: SparkSession, data_dir: str, last_loaded: str | None = None) -> DataFrame:
    """Refresh the stored fact after new loads, then rebuild the ratings.

    ``last_loaded`` is the last load folder already in the stored fact; by
    default the folder before the newest one, so the newest load is the
    refresh. The stored fact is first built from the earlier loads, then the
    goalkeepers touched by later loads are recomputed and merged.
    """
    from ..plans import refresh
    from ..sources.log_lines import file_headers
    from .common import read_table, work_root

    lines = read_table(spark, data_dir, "log_lines")
    if last_loaded is None:
        folders = sorted(r[0] for r in file_headers(lines).select("load_folder").distinct().collect())
        last_loaded = folders[-2] if len(folders) > 1 else ""
    root = work_root(spark)
    stored_path = f"{root}/fact/v1"
    before = refresh.lines_up_to(lines, last_loaded)
    fp.performance_fact(parsed_from(before)).write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    changed = refresh.changed_entities(lines, last_loaded)
    fresh = refresh.recompute(lines, changed)
    merged_path = f"{root}/fact/v2"
    refresh.merge_fact(stored, changed, fresh).write.parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    rp.ratings(merged).write.parquet(f"{root}/ratings/v2")
    return merged


def parsed_from(lines: DataFrame) -> DataFrame:
    from ..plans.matchlogs import parse
    from ..sources.log_lines import load_raw

    return parse(load_raw(lines))
