"""Jobs that serve the published tables: selections, leaderboards, formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import present as pr
from ..operators.labels import label_map, rename_to_labels
from ..operators.neighbours import nearest
from ..plans.ratings import rated_entities, z_scores
from ..preset import GOALKEEPER
from ..schemas import MODEL_FACT
from ..storage import stored
from .common import fact_table, parsed_logs, ratings_table, read_table, work_root

M = GOALKEEPER
KEY = "goalkeeper"


def _metric_formats() -> list[tuple[str, str]]:
    return [(m, M.metric(m).fmt) for m in M.rated_metrics]


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct goalkeeper names available for selection."""
    r = rated_entities(fact_table(spark, data_dir))
    return r.select(KEY).where(F.col(KEY).isNotNull()).distinct().orderBy(KEY)


def top_n_ranked(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n best-ranked goalkeepers, the default comparison selection."""
    return pr.top_n(ratings_table(spark, data_dir), n)


def metric_leaderboard(spark: SparkSession, data_dir: str, metric: str = "save_pct") -> DataFrame:
    """All goalkeepers by one fact metric, descending, missing values last."""
    fact = fact_table(spark, data_dir).select(KEY, F.col(metric).cast("double").alias("value"))
    return pr.ordinal_by(fact, [F.col("value").desc_nulls_last(), F.col(KEY).asc()])


def preview_rows(spark: SparkSession, data_dir: str, goalkeeper: str = "tavoren_kaldermann", n: int = 100) -> DataFrame:
    """Up to n league match rows of one goalkeeper, for a quick look."""
    parsed = parsed_logs(spark, data_dir)
    rows = parsed.where(
        (F.col(KEY) == F.lit(goalkeeper)) & (F.col("competition") == F.lit("Premier League"))
    )
    return rows.select(
        KEY, "season", "match_date", "team", "opponent", "minutes_played", "gk_saves", "gk_goals_against"
    ).limit(n)


def table_filter_sort(
    spark: SparkSession,
    data_dir: str,
    contains: dict[str, str] | None = None,
    between: dict[str, tuple[float, float]] | None = None,
    sort_by: str = "save_pct",
    descending: bool = True,
    reset: bool = False,
) -> DataFrame:
    """Grid-style filter and sort of the fact table by any of its columns.

    ``contains`` and ``between`` name columns with the text or range they must
    hold, by default teams called United with 10 to 40 matches. ``reset``
    returns all rows by name.
    """
    fact = fact_table(spark, data_dir)
    shown = list(dict.fromkeys([KEY, "team", "matches_played", "save_pct", *([] if reset else [sort_by])]))
    if reset:
        return pr.ordinal_by(fact.select(*shown), [F.col(KEY).asc()])
    if contains is None and between is None:
        contains, between = {"team": "United"}, {"matches_played": (10, 40)}
    for column, text in (contains or {}).items():
        fact = fact.where(F.col(column).contains(text))
    for column, (low, high) in (between or {}).items():
        fact = fact.where(F.col(column).between(low, high))
    value = F.col(sort_by)
    return pr.ordinal_by(fact.select(*shown), [value.desc_nulls_last() if descending else value.asc_nulls_last(), F.col(KEY).asc()])


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable goalkeeper and team names of the ratings table."""
    r = rated_entities(fact_table(spark, data_dir))
    return pr.titled(r.select(KEY, "team"), [KEY, "team"]).select(
        KEY, F.col("goalkeeper_title"), F.col("team_title")
    )


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the six rated metrics per rated goalkeeper."""
    r = rated_entities(fact_table(spark, data_dir))
    return r.select(
        KEY, *[pr.format_metric(F.col(m), fmt).alias(f"{m}_text") for m, fmt in _metric_formats()]
    )


def metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six rows per rated goalkeeper: value text, z-score and percentile."""
    return pr.metric_profile(ratings_table(spark, data_dir), KEY, _metric_formats())


def adaptive_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table with display rounding applied."""
    return pr.adaptive_rounding(ratings_table(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comparison_requests")


def select_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comparison request resolved to at most five known goalkeepers."""
    asked = pr.requested_names(_requests(spark, data_dir))
    return pr.resolve_selection(asked, rated_entities(fact_table(spark, data_dir))).select(
        "request_id", "slot", KEY
    )


def symmetric_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the largest |z| of its selected goalkeepers (chart axis)."""
    r = ratings_table(spark, data_dir)
    sel = pr.resolve_selection(pr.requested_names(_requests(spark, data_dir)), r)
    z_cols = [f"z_{m}" for m in M.rated_metrics]
    joined = sel.join(r.select(KEY, *z_cols), KEY)
    return pr.symmetric_extent(joined, "request_id", z_cols)


def comparison_profiles(spark: SparkSession, data_dir: str, default_n: int = 3) -> DataFrame:
    """Value, z-score and percentile per requested goalkeeper and rated metric.

    Requests with a NULL or empty list get the ``default_n`` best-ranked
    goalkeepers (a table of ``default_n`` rows, broadcast).
    """
    r = ratings_table(spark, data_dir)
    req = _requests(spark, data_dir)
    chosen = pr.resolve_selection(
        pr.requested_names(req.where(F.size(F.coalesce("goalkeepers", F.array())) > 0)), r
    )
    empty = req.where(F.coalesce(F.size("goalkeepers"), F.lit(0)) == 0).select("request_id")
    best = pr.top_n(r, default_n).select(F.col("ord").alias("slot"), KEY)
    defaults = empty.crossJoin(F.broadcast(best))
    sel = chosen.unionByName(defaults)
    prof = sel.join(r, KEY).select(
        "request_id", KEY, "slot",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                     F.col(f"z_{m}").alias("z"), F.col(f"pct_{m}").alias("pct"))
            for m in M.rated_metrics
        ])),
    )
    extent = prof.groupBy("request_id").agg(F.max(F.abs("z")).alias("_m")).select(
        "request_id", F.coalesce(F.when(F.col("_m") != 0.0, F.col("_m")), F.lit(1.0)).alias("extent")
    )
    return prof.join(extent, "request_id").select(
        "request_id", KEY, "slot", "metric", "value", "z", "pct", "extent"
    )


def display_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, rounded, title-cased ratings table for display."""
    r = ratings_table(spark, data_dir)
    docs = read_table(spark, data_dir, "column_docs")
    shown = pr.adaptive_rounding(r).withColumn(KEY, pr.title_case(F.col(KEY)))
    return rename_to_labels(shown, label_map(docs, "mart_goalkeeper_league_ratings", r.columns))


def similar_keepers(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The n goalkeepers whose six z-scores are most like each rated goalkeeper's, to suggest whom to compare."""
    profiles = z_scores(rated_entities(fact_table(spark, data_dir)))
    return nearest(profiles, KEY, [f"z_{m}" for m in M.rated_metrics], n)


def performance_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with readable names and one decimal; a copy with labelled columns is written to ``overview/``."""
    fact = fact_table(spark, data_dir)
    rounded = [(F.rint(F.col(c) * 10.0) / 10.0).alias(c) if kind == "double" else F.col(c) for c, kind in fact.dtypes]
    shown = stored(fact.select(*rounded).withColumn(KEY, pr.title_case(F.col(KEY))))
    labels = label_map(read_table(spark, data_dir, "column_docs"), MODEL_FACT, fact.columns)
    rename_to_labels(shown, labels).write.parquet(f"{work_root(spark)}/overview")
    return shown
