"""Column helpers against the Python behaviour they reproduce."""

from pyspark.sql import functions as F

from peerscore.functions.numeric import r3, safe_ratio, sentinel_int, sentinel_valid, whole_or_null
from peerscore.functions.paths import normalize_prefix, source_name, split_entity, split_season
from peerscore.functions.text import one_decimal, title_case, trim_unicode
from peerscore.functions.timefmt import format_utc, parse_instant

NAMES = ["tavoren_kaldermann", "o'neil", "jörn_ålvik", "mc-do_nald", "ABC def", "x1y", "", "émile__zola"]


def test_title_case_matches_python(spark):
    df = spark.createDataFrame([(n,) for n in NAMES] + [(None,)], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == [n.replace("_", " ").title() for n in NAMES] + [None]


def test_one_decimal_matches_python(spark):
    vals = [0.25, 2.675, -0.04, 0.05, 1.25, 1000000.05, 29.97, 100.0, -2.5, 0.35]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = [r[0] for r in df.select(one_decimal(F.col("x"), "%")).collect()]
    assert got == [f"{v:.1f}%" for v in vals] + [None]


def test_ratios_are_rounded_as_binary_numbers(spark):
    df = spark.createDataFrame([(201, 400), (1, 3), (2, 3), (-1, 8), (5, 0), (None, 2), (0, 7)], "n bigint, d bigint")
    got = [r[0] for r in df.select(r3(safe_ratio(F.col("n"), F.col("d")))).collect()]
    assert got == [0.502, 0.333, 0.667, -0.125, None, None, 0.0]


def test_minutes_and_counts(spark):
    texts = ["90", "90.0", "Match Report", None, "90+", "45.5", " 90", "NaN", "1e2", "3.0"]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = df.select(
        sentinel_int(F.col("m"), "Match Report").alias("v"),
        sentinel_valid(F.col("m"), "Match Report").alias("ok"),
        whole_or_null(F.col("m")).alias("w"),
    ).collect()
    assert [r["v"] for r in got] == [90, 90, 0, None, None, None, None, None, 100, 3]
    assert [r["ok"] for r in got] == [True, True, True, True, False, False, False, False, True, True]


def test_source_names(spark):
    paths = ["data/raw/matchlogs/l1/Ann-A_2025-2026.csv", "x/Jörn-Ålvik_2016-2017.csv", "x/O'Neil.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select(source_name(F.col("p")).alias("s")).select(
        "s", split_entity(F.col("s")).alias("k"), split_season(F.col("s")).alias("season")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("ann_a_2025_2026", "ann_a", "2025_2026"),
        ("jörn_ålvik_2016_2017", "jörn_ålvik", "2016_2017"),
        ("o'neil", "o'neil", ""),
    ]


def test_instants(spark):
    texts = ["2026-05-29T06:33:09+02:00", "2026-05-29T04:33:09Z", "2026-05-28T23:33:09-05:00", "", "  ", None, "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(format_utc(parse_instant(F.col("t")))).collect()]
    assert got == ["2026-05-29T04:33:09+00:00"] * 3 + [None] * 4


def test_trim_and_prefix(spark):
    df = spark.createDataFrame([("\t  a b  ",)], "s string")
    assert df.select(trim_unicode(F.col("s"))).first()[0] == "a b"
    assert normalize_prefix("public") == "public/" and normalize_prefix("") == "" and normalize_prefix("p//") == "p/"
