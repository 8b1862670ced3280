"""A hand-worked league of five keepers, from raw rows to ratings.

The keepers, teams and match rows are made up for the test.
"""

import datetime

import pytest
from peerscore.plans.fact import performance_fact
from peerscore.plans.matchlogs import parse
from peerscore.plans.ratings import ratings
from peerscore.schemas import LOG_COLUMNS

# keeper, n, shots, goals, saves, clean sheet, psxg, launched, completed,
# passes, crosses, stopped, actions, distance (per match)
LINES = [
    ("ann_a", 5, 4, 1, 3, None, 1.5, 10, 4, 30, 10, 1, 1, 12),
    ("bo_b", 5, 5, 2, 3, 0, 1.5, 10, 3, 20, 8, 2, 2, 16),
    ("cy_c", 6, 2, 0, 2, None, 0.25, 8, 4, 40, 10, 1, 0, None),
    ("di_d", 5, 0, 0, 0, 1, 0, 5, 1, 25, 5, 0, 3, 20),
    ("ed_e", 4, 5, 2, 3, 0, 1.5, 10, 3, 20, 8, 2, 2, 16),
]


def _txt(v):
    return None if v is None else str(v)


def raw_rows():
    rows = []
    for keeper, n, shots, goals, saves, cs, psxg, launched, completed, passes, crosses, stopped, actions, dist in LINES:
        for i in range(n):
            d = datetime.date(2025, 8, 1) + datetime.timedelta(days=i)
            team = "South" if keeper == "ann_a" and i == n - 1 else "North"
            rows.append(dict(
                source_table=f"{keeper}_2025_2026", date=d.isoformat(), comp="Premier League", team=team,
                minutes="90", gk_shots_on_target_against=_txt(shots), gk_goals_against=_txt(goals),
                gk_saves=_txt(saves), gk_clean_sheets=_txt(cs), gk_psxg=_txt(psxg),
                gk_passes_launched=_txt(launched), gk_passes_completed_launched=_txt(completed),
                gk_passes=_txt(passes), gk_crosses=_txt(crosses), gk_crosses_stopped=_txt(stopped),
                gk_def_actions_outside_pen_area=_txt(actions), gk_avg_distance_def_actions=_txt(dist),
            ))
    later = dict(LINES_ANN_LATER)
    for r in later.values():
        rows.append(r)
    return rows


LINES_ANN_LATER = [
    ("cup", dict(source_table="ann_a_2025_2026", date="2025-09-01", comp="Cup", team="North", minutes="90",
                 gk_saves="9", gk_shots_on_target_against="9")),
    ("bench", dict(source_table="ann_a_2025_2026", date="2025-09-02", comp="Premier League", team="North",
                   minutes="Match Report")),
]


def raw_frame(spark, rows):
    cols = ["source_table", "file_path", "line_no"] + LOG_COLUMNS
    data = []
    for i, r in enumerate(rows):
        data.append(tuple([r.get("source_table"), "f.csv", i + 2] + [r.get(c) for c in LOG_COLUMNS]))
    schema = ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in cols)
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def fact(spark):
    return performance_fact(parse(raw_frame(spark, raw_rows()))).cache()


def test_fact_values(fact):
    got = {r["goalkeeper"]: r for r in fact.collect()}
    expected = {
        "cy_c": (6, 6, 0, 12, 12, 100, 1.5, 9.99, 10, 39.96, 50, 0, None),
        "di_d": (5, 5, 0, 0, 0, None, 0, 5.04, 0, 25.02, 20, 2.97, 20),
        "ann_a": (5, 0, 5, 15, 20, 75, 2.5, 9.99, 10, 29.97, 40, 0.99, 12),
        "bo_b": (5, 0, 10, 15, 25, 60, -2.5, 8.01, 25, 19.98, 30, 1.98, 16),
        "ed_e": (4, 0, 8, 12, 20, 60, -2, 8.01, 25, 19.98, 30, 1.98, 16),
    }
    assert set(got) == set(expected)
    assert got["ann_a"]["team"] == "South"
    for k, vals in expected.items():
        row = got[k]
        actual = [row[c] for c in fact.columns[2:]]
        for a, e in zip(actual, vals):
            if e is None:
                assert a is None, (k, actual)
            else:
                assert a == pytest.approx(e, abs=1e-9), (k, actual)


def test_ratings_values(fact):
    r = {x["goalkeeper"]: x for x in ratings(fact).collect()}
    assert set(r) == {"cy_c", "ann_a", "bo_b", "di_d"}
    expected = {
        "cy_c": (1.313198, 0.597351, 66.666667, 33.333333, 0.468982, 1),
        "ann_a": (-0.202031, 1.128330, 33.333333, 33.333333, 0.208074, 2),
        "bo_b": (-1.111168, -1.526564, 0, 100, -0.392017, 3),
        "di_d": (None, -0.199117, 100, 0, None, 4),
    }
    cols = ["z_save_pct", "z_psxg_minus_ga", "pct_save_pct", "pct_crosses_stopped_pct", "overall_score", "overall_rank"]
    for k, vals in expected.items():
        for c, e in zip(cols, vals):
            if e is None:
                assert r[k][c] is None
            else:
                assert r[k][c] == pytest.approx(e, abs=1e-6), (k, c)


def test_rounding_before_scaling(spark):
    rows = [dict(source_table="x_2025_2026", date="2025-08-01", comp="Premier League", team="T", minutes="450",
                 gk_saves="201", gk_shots_on_target_against="400", gk_passes="150")]
    f = performance_fact(parse(raw_frame(spark, rows))).first()
    assert f["save_pct"] == pytest.approx(50.2)
    assert f["pass_att_p90"] == pytest.approx(29.97)


def test_constant_metric_makes_every_score_null_and_rank_one(spark):
    rows = []
    for k, saves in [("a", 1), ("b", 2), ("c", 3)]:
        for i in range(5):
            rows.append(dict(source_table=f"{k}_2025_2026", date=f"2025-08-0{i + 1}", comp="Premier League",
                             team="T", minutes="90", gk_saves=str(saves), gk_shots_on_target_against="4",
                             gk_goals_against="1", gk_psxg="1.0", gk_crosses="2", gk_crosses_stopped="1",
                             gk_passes="10", gk_passes_launched="2", gk_passes_completed_launched="1",
                             gk_def_actions_outside_pen_area="1"))
    r = ratings(performance_fact(parse(raw_frame(spark, rows)))).collect()
    assert {x["overall_score"] for x in r} == {None}
    assert {x["overall_rank"] for x in r} == {1}


def test_single_and_no_rated_keeper(spark):
    rows = [dict(source_table="solo_2025_2026", date=f"2025-08-0{i + 1}", comp="Premier League", team="T",
                 minutes="90", gk_saves="1", gk_shots_on_target_against="2") for i in range(5)]
    r = ratings(performance_fact(parse(raw_frame(spark, rows)))).collect()
    assert len(r) == 1 and r[0]["pct_save_pct"] == 0.0 and r[0]["overall_rank"] == 1
    few = ratings(performance_fact(parse(raw_frame(spark, rows[:4])))).collect()
    assert few == []


def test_minutes_text_forms(spark):
    rows = [dict(source_table="m", minutes=m) for m in ["90.0", "90", None, "90+", "45.5", " 90", "Match Report"]]
    p = parse(raw_frame(spark, rows)).select("season", "goalkeeper", "minutes_played").collect()
    assert [x["minutes_played"] for x in p] == [90, 90, None, None, None, None, 0]
    assert {(x["goalkeeper"], x["season"]) for x in p} == {("m", "")}


def test_latest_team_ties_go_to_greatest_name(spark):
    rows = [dict(source_table="t_2025_2026", date="2025-08-01", comp="Premier League", team=t, minutes="90")
            for t in ["Alpha", "Zulu", None]]
    f = performance_fact(parse(raw_frame(spark, rows))).first()
    assert f["team"] == "Zulu"
