"""How far ratings can be trusted, worked out by hand on a made-up league."""

import math

import pytest

from peerscore.jobs import present, rating, reliability

from helpers import log_path, match, write_logs

SAVES = {"Ann-A": (3, 4, 2, 3, 1), "Bo-B": (1, 2, 2, 1, 2), "Cy-C": (4, 4, 4, 4, 3)}


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    def year(slug, season, better=0):
        more = dict(gk_crosses=10, gk_crosses_stopped=2, gk_passes=20, gk_passes_launched=10, gk_passes_completed_launched=5, gk_def_actions_outside_pen_area=1)
        return [match(day, shots=5, saves=saves + better, gk_save_pct=100 * (saves + better) / 5 + (9 if slug == "Bo-B" and day == 1 else 0), **more) for day, saves in enumerate(SAVES[slug], 1)]

    files = {log_path("load_1", slug, season): year(slug, season, better) for slug in SAVES for season, better in (("2023-2024", 0), ("2024-2025", 1))}
    files[log_path("load_2", "Ann-A", "2024-2025")] = [match(day, saves=0) for day in range(1, 6)]  # of another player of that name
    folder = write_logs(spark, str(tmp_path_factory.mktemp("league")), files)
    owners = [(path, {"Ann-A": "a1", "Bo-B": "b", "Cy-C": "c"}[path.split("/")[-1].split("_")[0]] if "load_1" in path else "a2") for path in files if "Cy-C_2023" not in path]
    spark.createDataFrame(owners, "file_path string, player_id string").write.parquet(f"{folder}/log_files.parquet")
    spark.createDataFrame([("fct_goalkeeper_performance", "save_pct", "Saves %", None)], "model string, column_name string, label string, description string").write.parquet(f"{folder}/column_docs.parquet")
    return folder


def test_namesakes_are_rated_apart(spark, league):
    got = {r.player_id: (r.goalkeeper, r.matches_played, r.save_pct) for r in rating.player_ratings(spark, league).collect()}
    assert got == {"a1": ("ann_a", 10, pytest.approx(62.0)), "a2": ("ann_a", 5, 0.0), "b": ("bo_b", 10, pytest.approx(42.0)), "c": ("cy_c", 5, pytest.approx(96.0))}


def test_standard_error_by_leaving_out_each_match(spark, league):
    saves = [*SAVES["Bo-B"], *(s + 1 for s in SAVES["Bo-B"])]
    left_out = [100 * (sum(saves) - s) / 45 for s in saves]
    mean = sum(left_out) / 10
    got = {(r.goalkeeper, r.metric): tuple(r)[2:] for r in reliability.metric_uncertainty(spark, league).collect()}
    assert len(got) == 18
    assert got["bo_b", "save_pct"] == (10, pytest.approx(42.0), pytest.approx(math.sqrt(0.9 * sum((t - mean) ** 2 for t in left_out)), abs=1e-6))
    assert got["bo_b", "pass_att_p90"][2] == 0.0


def test_metrics_of_one_season_and_the_next(spark, league):
    got = {(r.season, r.metric): (r.goalkeepers, r.correlation) for r in reliability.metric_repeatability(spark, league).collect()}
    assert len(got) == 6 and got["2023_2024", "pass_att_p90"][1] is None
    x, y = (52.0, 32.0, 76.0), (0.0, 52.0, 96.0)
    dx, dy = ([v - sum(z) / 3 for v in z] for z in (x, y))
    r = sum(a * b for a, b in zip(dx, dy)) / math.sqrt(sum(a * a for a in dx) * sum(b * b for b in dy))
    assert got["2023_2024", "save_pct"] == (3, pytest.approx(r, abs=1e-6))


def test_printed_percentages_are_checked(spark, league):
    got = {r.file_path: (r.checks, r.failures) for r in reliability.percentage_check(spark, league).collect()}
    assert got[log_path("load_1", "Bo-B", "2023-2024")] == (5, 1) and got[log_path("load_1", "Cy-C", "2023-2024")] == (5, 0)
    assert got[log_path("load_2", "Ann-A", "2024-2025")] == (0, 0) and len(got) == 7


def test_ranks_under_other_weights_and_overview(spark, league):
    ranks = {r.goalkeeper: tuple(r)[1:] for r in reliability.weight_sensitivity(spark, league).collect()}
    overall = {r.goalkeeper: r.overall_rank for r in rating.league_ratings(spark, league).collect()}
    assert {k: r[0] for k, r in ranks.items()} == overall and all(best <= rank <= worst for rank, best, worst in ranks.values())
    shown = {r.goalkeeper: r.save_pct for r in present.performance_overview(spark, league).collect()}
    assert set(shown) == {"Ann A", "Bo B", "Cy C"} and shown["Bo B"] == 42.0
