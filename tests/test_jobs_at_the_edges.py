"""Cases that break simpler versions of the jobs. Rows written out here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from peerscore.jobs import manifest, publish, trends
from peerscore.jobs.common import parsed_logs
from peerscore.operators.audit import AuditFailed, not_null_counts, require_passing
from peerscore.operators.present import ordinal_by
from peerscore.operators.ranking import with_rank
from peerscore.plans.fact import performance_fact
from peerscore.plans.ratings import ratings
from peerscore.sources.html import extract_tables

from helpers import log_path as path, match, write_logs

@pytest.fixture()
def league(spark, scratch):
    """Writes the logs of some keepers to a folder."""
    return lambda files: write_logs(spark, scratch, files)


def test_places_are_a_permutation_on_many_partitions(spark):
    rows = spark.range(300_000).select((F.xxhash64("id") % 1000).alias("v"), "id", F.repeat(F.lit("x"), 40).alias("wide"))
    placed = ordinal_by(rows, [F.col("v"), F.col("id")])
    found = placed.agg(F.count("*"), F.countDistinct("ord"), F.min("ord"), F.max("ord")).first()
    assert tuple(found) == (300_000, 300_000, 1, 300_000)
    assert placed.orderBy("ord").select("v").head(1) == placed.orderBy("v", "id").select("v").head(1)


def test_rows_of_a_null_group_are_ranked_among_themselves(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (None, 3.0), ("a", 5.0), ("a", 4.0)], "g string, v double")
    assert {(r.g, r.v): r.r for r in with_rank(df, "v", "r", by=["g"]).collect()} == {(None, 1.0): 1, (None, 2.0): 2, (None, 3.0): 3, ("a", 4.0): 1, ("a", 5.0): 2}


def test_footer_rows_are_no_body_rows(spark):
    page = '<table id="matchlogs_all"><thead><tr><th data-stat="a">A</th></tr></thead><tbody><tr><td data-stat="a">1</td></tr></tbody><tfoot><tr><td data-stat="a">total</td></tr></tfoot></table>'
    found = extract_tables(spark.createDataFrame([(1, page)], "page_id long, html string"))
    assert "total" not in str(found.collect()) and "1" in str(found.collect())


def test_failed_checks_stop_the_build(spark):
    with pytest.raises(AuditFailed):
        require_passing(not_null_counts(spark.createDataFrame([(None,)], "team string"), "m", ["team"]))


def test_sql_reaches_the_published_models(spark, small_dir):
    sql = "SELECT count(*) AS n FROM fct_goalkeeper_performance f JOIN mart_goalkeeper_league_ratings r USING (goalkeeper)"
    assert publish.sql_query(spark, small_dir, sql, ()).first().n > 0


def test_form_usage_and_changes_of_a_small_league(spark, league):
    data = league({
        path("load_000_01", "Ann-A"): [match(d, saves=4 if d == 6 else 3, goals=0 if d == 6 else 1) for d in range(1, 7)],
        path("load_000_03", "Bo-B"): [match(d, minutes=45) for d in range(1, 6)],
    })
    form = {(r.goalkeeper, r.appearance_no): r for r in trends.keeper_form_trend(spark, data).collect()}
    assert len(form) == 11
    last = form["ann_a", 6]
    assert (str(last.match_date), last.window_matches, last.save_pct, last.psxg_minus_ga) == ("2024-09-06", 5, 80.0, 3.5)
    assert form["bo_b", 2].window_matches == 2
    usage = {r.goalkeeper: (r.matches_played, r.minutes_played, round(r.minutes_pct, 3), r.usage_rank) for r in trends.team_keeper_usage(spark, data).collect()}
    assert usage == {"ann_a": (6, 540, 70.588, 1), "bo_b": (5, 225, 29.412, 2)}
    changes = {r.goalkeeper: (r.rank_before, r.rank_change is None) for r in trends.rating_changes(spark, data).collect()}
    assert changes == {"ann_a": (1, False), "bo_b": (None, True)}


def test_leaving_out_percentiles_changes_no_score_or_rank(spark, small_dir):
    fact = performance_fact(parsed_logs(spark, small_dir), by=["goalkeeper", "season"])
    columns = ["goalkeeper", "season", "overall_score", "overall_rank"]
    full, short = (ratings(fact, groups=["season"], percentiles=p) for p in (True, False))
    assert not [c for c in short.columns if c.startswith("pct_")]
    assert sorted(short.select(columns).collect(), key=str) == sorted(full.select(columns).collect(), key=str)


def test_goals_prevented_are_adjusted_to_the_opponents(spark, league):
    easy, hard = dict(opponent="Easy", psxg=2, goals=1), dict(opponent="Hard", psxg=1, goals=2)
    data = league({
        path("load_1", "Ann-A"): [match(d, **easy) for d in range(1, 6)] + [match(6, opponent="Easy", psxg="")],
        path("load_1", "Bo-B"): [match(d, **hard) for d in range(1, 5)] + [match(5, opponent="Hard", psxg=1, goals=0)],
        path("load_1", "Di-D"): [match(1, opponent="Easy", psxg=0, goals=5)],
    })
    got = {r.goalkeeper: tuple(r)[1:] for r in trends.opposition_adjusted_goals(spark, data).collect()}
    assert got == {"ann_a": (4.0, 5, 5.0), "bo_b": (-3.0, 5, 0.0)}  # par of Easy: (5 * 1 - 5) / 6 = 0


def test_manifest_and_logs_are_reconciled(spark, league):
    data = league({path("load_1", "Ann-A"): [match(1)], path("load_1", "Ann-A", "2025-2026"): [match(1)], path("load_1", "Bo-B"): [match(1)], path("load_1", "Old-C"): []})
    players = [("1", "Ann-A"), ("2", "Ann-A"), ("3", "ÉVA-D"), ("4", "Old-C")]
    spark.createDataFrame(players, "player_id string, player_slug string").write.parquet(f"{data}/player_manifest.parquet")
    assert {tuple(r) for r in manifest.manifest_coverage(spark, data).collect()} == {
        ("ann_a", 2, 2, True), ("bo_b", 0, 1, False), ("éva_d", 1, 0, False), ("old_c", 1, 0, False)
    }
