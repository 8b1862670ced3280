"""The distributed rank and the sketch percentiles against plain windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from peerscore.operators.ranking import approx_long_percentiles, long_percentiles, with_rank
from peerscore.plans.ratings import plain_window_percentiles


def _values(n, seed, null_share=0.1, distinct=50):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        v = None if rnd.random() < null_share else float(rnd.randint(0, distinct)) / 4
        out.append((i, rnd.choice(["a", "b", "c"]), v))
    return out


@pytest.mark.parametrize("buckets", [1, 3, 16])
@pytest.mark.parametrize("descending", [False, True])
def test_rank_equals_window(spark, buckets, descending):
    df = spark.createDataFrame(_values(400, buckets), "id int, g string, v double")
    got = with_rank(df, "v", "r", descending=descending, buckets=buckets)
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    want = df.withColumn("r", F.rank().over(Window.orderBy(order)).cast("bigint"))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_grouped_rank_equals_window(spark):
    df = spark.createDataFrame(_values(500, 7), "id int, g string, v double")
    got = with_rank(df, "v", "r", by=["g"], buckets=4)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())
    want = df.withColumn("r", F.rank().over(w).cast("bigint"))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_hot_tie_value(spark):
    # a third of all rows share one value
    rows = [(i, "a", 1.0 if i % 3 == 0 else float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = with_rank(df, "v", "r", buckets=5)
    want = df.withColumn("r", F.rank().over(Window.orderBy("v")).cast("bigint"))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_all_null_and_single_row(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None)], "id int, g string, v double")
    assert {r["r"] for r in with_rank(df, "v", "r").collect()} == {1}
    one = spark.createDataFrame([(1, "a", 2.0)], "id int, g string, v double")
    p = long_percentiles(one, ["id"], ["v"]).first()
    assert p["pct_v"] == 0.0


def test_percentiles_equal_plain_window(spark):
    rows = [(i, v, None if v is None else -v) for i, _, v in _values(300, 3)]
    df = spark.createDataFrame(rows, "id int, x double, y double")
    got = long_percentiles(df, ["id"], ["x", "y"], buckets=4)
    want = plain_window_percentiles(df, ["id"], ["x", "y"])
    g = {r["id"]: (r["pct_x"], r["pct_y"]) for r in got.collect()}
    w = {r["id"]: (r["pct_x"], r["pct_y"]) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in g:
        assert g[k] == pytest.approx(w[k], abs=1e-9)


def test_sketch_percentiles_within_one_point(spark):
    rnd = random.Random(11)
    rows = [(i, None if rnd.random() < 0.05 else float(rnd.randint(0, 3000))) for i in range(6000)]
    df = spark.createDataFrame(rows, "id int, x double")
    approx = {r["id"]: r["pct_x"] for r in approx_long_percentiles(df, ["id"], ["x"]).collect()}
    exact = {r["id"]: r["pct_x"] for r in plain_window_percentiles(df, ["id"], ["x"]).collect()}
    values = dict(rows)
    for k, e in exact.items():
        assert 0.0 <= approx[k] <= 100.0
        if values[k] is None:
            assert approx[k] == pytest.approx(e, abs=1e-9)
        else:
            assert abs(approx[k] - e) <= 1.0
    ordered = sorted((v, approx[k]) for k, v in values.items() if v is not None)
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))


def test_salted_hot_values_rank_the_same(spark):
    # a third of all rows share one value, split over several salts
    rows = [(i, "a" if i % 2 else "b", 1.0 if i % 3 == 0 else float(i % 40)) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = with_rank(df, "v", "r", by=["g"], buckets=4, hot_rows=10)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())
    want = df.withColumn("r", F.rank().over(w).cast("bigint"))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())
    assert got.count() == 600
