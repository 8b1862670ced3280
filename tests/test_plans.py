"""Physical plan properties of the main jobs."""

import os

from peerscore.jobs.common import parsed_logs, raw_logs
from peerscore.plans.fact import performance_fact
from peerscore.plans.ratings import ratings
from peerscore.sources.publish import read_filtered


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_header_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(raw_logs(spark, small_dir))
    assert "PushedFilters: [IsNotNull(file_path), IsNotNull(line_no), EqualTo(line_no,1)]" in plan


def test_no_python_on_the_rating_path(spark, small_dir):
    fact = performance_fact(parsed_logs(spark, small_dir))
    plan = _plan(ratings(fact))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_ranking_uses_no_global_rank_window(spark, small_dir):
    fact = performance_fact(parsed_logs(spark, small_dir))
    plan = _plan(ratings(fact))
    assert "percent_rank(" not in plan and " rank(" not in plan
    assert "ObjectHashAggregate" in plan  # quantile sketches for the bucket edges


def test_published_filter_is_pushed(spark, small_dir, scratch):
    fact = performance_fact(parsed_logs(spark, small_dir))
    fact.write.parquet(os.path.join(scratch, "f"))
    df = read_filtered(spark, os.path.join(scratch, "f"), [[("matches_played", ">=", 30)]])
    assert "GreaterThanOrEqual(matches_played,30)" in _plan(df)
