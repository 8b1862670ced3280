"""Ratings and what is served from them, for a league worked out by hand. All of it is made up for the test.

Three rated keepers are evenly apart in every metric, so each z-score is -1.2247, 0 or 1.2247.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from peerscore.jobs import pages, present, publish, rating
from peerscore.operators.incremental import touch_manifest
from peerscore.operators.present import adaptive_rounding
from peerscore.schemas import LOG_COLUMNS

from helpers import log_path, match, write_logs

Z = pytest.approx(1.224745, abs=1e-6)
REQUESTS = [(1, ["bo_b", "nobody", "bo_b", "ann_a", None, "cy_c", "di_d"]), (2, None), (3, ["ann_a"]), (4, []), (5, ["di_d"])]


def season(level, matches=5, **last):
    more = dict(
        saves=1 + level, goals=3 - level, gk_crosses=10, gk_crosses_stopped=level, gk_passes=9 * level, gk_passes_launched=10,
        gk_passes_completed_launched=level, gk_def_actions_outside_pen_area=9 * level,
    )
    return [match(day, **more | (last if day == matches else {})) for day in range(1, matches + 1)]


LOGS = {
    log_path("load_1", "Ann-A"): season(2, 4), log_path("load_2", "Ann-A"): season(2, team="South"),
    log_path("load_1", "Bo-B"): season(1), log_path("load_1", "Cy-C"): season(3), log_path("load_1", "Di-D"): season(2, 2, comp="League Cup"),
}


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    folder = write_logs(spark, str(tmp_path_factory.mktemp("league")), LOGS)
    spark.createDataFrame(REQUESTS, "request_id long, goalkeepers array<string>").write.parquet(f"{folder}/comparison_requests.parquet")
    docs = [("mart_goalkeeper_league_ratings", "save_pct", "Saves %", None), ("mart_goalkeeper_league_ratings", "goalkeeper", "Keeper", "Name"), ("other", "team", "No", "no")]
    spark.createDataFrame(docs, "model string, column_name string, label string, description string").write.parquet(f"{folder}/column_docs.parquet")
    return folder


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_latest_team_and_order_of_the_fact(spark, league):
    assert set(rows(rating.latest_per_entity(spark, league), "goalkeeper", "team")) == {("ann_a", "South"), ("bo_b", "North"), ("cy_c", "North"), ("di_d", "North")}
    assert set(rows(rating.attach_latest_team(spark, league), "goalkeeper", "team", "matches_played")) == {("ann_a", "South", 5), ("bo_b", "North", 5), ("cy_c", "North", 5), ("di_d", "North", 1)}
    assert rows(rating.fact_ordering(spark, league).orderBy("ord"), "goalkeeper", "ord") == [("cy_c", 1), ("ann_a", 2), ("bo_b", 3), ("di_d", 4)]  # clean sheets first


def test_selections_and_leaderboards(spark, league):
    assert rows(present.distinct_entities(spark, league)) == [("ann_a",), ("bo_b",), ("cy_c",)]
    assert rows(present.top_n_ranked(spark, league, 2).orderBy("ord"), "goalkeeper", "ord") == [("cy_c", 1), ("ann_a", 2)]
    assert rows(present.metric_leaderboard(spark, league, "save_pct").orderBy("ord"), "goalkeeper", "value") == [("cy_c", 100.0), ("ann_a", 75.0), ("di_d", 75.0), ("bo_b", 50.0)]
    preview = rows(present.preview_rows(spark, league, "di_d", 100), "goalkeeper", "match_date")
    assert preview == [("di_d", datetime.date(2024, 9, 1))] and len(rows(present.preview_rows(spark, league, "ann_a", 3))) == 3
    shown = present.table_filter_sort(spark, league, {"team": "Nor"}, {"matches_played": (2, 9)}, "ga", descending=False)
    assert rows(shown.orderBy("ord"), "goalkeeper", "ga") == [("cy_c", 0), ("bo_b", 10)]
    assert rows(present.table_filter_sort(spark, league, reset=True).orderBy("ord"), "goalkeeper") == [("ann_a",), ("bo_b",), ("cy_c",), ("di_d",)]


def test_comparisons(spark, league):
    assert set(rows(present.select_entities(spark, league))) == {(1, 1, "bo_b"), (1, 2, "ann_a"), (1, 3, "cy_c"), (3, 1, "ann_a")}
    assert dict(rows(present.symmetric_extent(spark, league))) == {1: Z, 3: 1.0}
    profiles = rows(present.comparison_profiles(spark, league), "request_id", "slot", "goalkeeper", "metric", "z", "pct", "extent")
    assert {p[:3] for p in profiles} == {(1, 1, "bo_b"), (1, 2, "ann_a"), (1, 3, "cy_c"), (3, 1, "ann_a"), *((r, *p) for r in (2, 4) for p in ((1, "cy_c"), (2, "ann_a"), (3, "bo_b")))}
    assert len(profiles) == 10 * 6
    assert next(p[4:] for p in profiles if p[:4] == (2, 1, "cy_c", "save_pct")) == (Z, 100.0, Z)


def test_profiles_and_display(spark, league):
    profile = {(r.goalkeeper, r.position): (r.metric, r.value_text, r.z, r.pct) for r in present.metric_profile(spark, league).collect()}
    assert len(profile) == 18
    texts = [profile["ann_a", i][:2] for i in range(1, 7)]
    assert dict(texts)["save_pct"] == "75.0%" and dict(texts)["psxg_minus_ga"] == "2.5" and profile["ann_a", 1][2:] == (pytest.approx(0, abs=1e-9), 50.0)
    table = present.display_table(spark, league)
    assert table.columns[:3] == ["Keeper", "team", "Saves %"]
    assert sorted(rows(table, "Keeper", "Saves %", "overall_rank")) == [("Ann A", 75, 2), ("Bo B", 50, 3), ("Cy C", 100, 1)]


def test_rounding_for_display(spark):
    df = spark.createDataFrame([(3.0, 0.25, None, "a"), (None, 0.35, None, "b"), (-2.0, -1.0, None, None)], "whole double, part double, none double, text string")
    shown = adaptive_rounding(df)
    assert dict(shown.dtypes) == {"whole": "bigint", "part": "double", "none": "double", "text": "string"}
    assert rows(shown) == [(3, 0.2, None, "a"), (None, 0.4, None, "b"), (-2, -1.0, None, None)]


def test_models_and_counts(spark, league):
    assert set(rows(publish.materialize_models(spark, league))) == {
        ("stg_matchlogs__all", "view", 17), ("stg_matchlogs__parsed", "view", 17), ("fct_goalkeeper_performance", "table", 4), ("mart_goalkeeper_league_ratings", "table", 3)
    }
    assert spark.table("mart_goalkeeper_league_ratings").where("overall_rank = 1").first()["goalkeeper"] == "cy_c"
    counts = {name: n for _, name, n in rows(publish.row_count_audit(spark, league))}
    assert counts == {"ann_a_2024_2025": 5, "bo_b_2024_2025": 5, "cy_c_2024_2025": 5, "di_d_2024_2025": 2, "fct_goalkeeper_performance": 4, "mart_goalkeeper_league_ratings": 3}


def test_refreshed_fact_equals_a_full_build(spark, league):
    key = lambda r: r[0]
    assert sorted(rows(rating.fact_incremental_refresh(spark, league, "load_1")), key=key) == sorted(rows(rating.performance_fact(spark, league)), key=key)


def test_pages_give_the_ratings_of_the_same_logs(spark, league, scratch):
    head = "".join(f"<th>g{i}</th>" for i in range(9)) + "".join(f'<th data-stat="{c}">{c}</th>' for c in LOG_COLUMNS)
    stored = []
    for number, (path, lines) in enumerate(LOGS.items()):
        slug, years = path.split("/")[-1][:-4].split("_")
        body = "".join("<tr>" + "".join(f"<td>{cell}</td>" for cell in line.split(",")[:37]) + "</tr>" for line in lines)
        url = f"https://data.example.com/en/players/ab{number}/matchlogs/{years}/{slug}-Match-Logs"
        stored.append((number, url, datetime.datetime(2025, 1, 1 + number), f'<table id="matchlogs_all"><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>'))
    stored.append((99, stored[0][1], datetime.datetime(2025, 2, 1), "<p>error</p>"))
    spark.createDataFrame(stored, "page_id long, url string, fetched_at timestamp, html string").write.parquet(f"{scratch}/log_pages.parquet")
    key = lambda r: r[0]
    assert sorted(rows(pages.pages_to_ratings(spark, scratch)), key=key) == sorted(rows(rating.league_ratings(spark, league)), key=key)


def test_fetch_times_move_when_all_seasons_succeed(spark):
    player = "player_id string, player_slug string, player_url string, matchlogs_url string, last_scraped_date string"
    known = spark.createDataFrame([(i, i, "u", "m", "before") for i in "abc"], player)
    items = spark.createDataFrame([("a", "a1"), ("a", "a2"), ("b", "b1"), ("b", "b2")], "player_id string, url string")
    day = datetime.datetime(2026, 5, 1)
    fetched = [(1, "a1", day), (2, "a2", day + datetime.timedelta(days=1)), (3, "b1", day), (4, "b2", day), (5, "a1", day + datetime.timedelta(days=9))]
    status = [(1, "ok"), (2, "ok"), (3, "ok"), (4, "empty"), (5, "no_table")]
    touched = touch_manifest(known, items, spark.createDataFrame(fetched, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(status, "page_id long, status string"))
    assert dict(rows(touched, "player_id", "last_scraped_date")) == {"a": "2026-05-02T00:00:00+00:00", "b": "before", "c": "before"}
