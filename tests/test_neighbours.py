"""Nearest profiles against comparing every two of them. Names and values are made up for the test."""

import random

import pytest

from peerscore.operators import neighbours
from peerscore.operators.neighbours import nearest


def compared(rows, k):
    rows, want = [r for r in rows if None not in r], []
    for name, *profile in rows:
        found = sorted((round(sum((a - b) ** 2 for a, b in zip(profile, other)) ** 0.5, 6), n) for n, *other in rows if n != name)
        want += [(name, i, n, d) for i, (d, n) in enumerate(found[:k], 1)]
    return sorted(want)


@pytest.mark.parametrize("box", [2000, 20])
def test_neighbours_equal_brute_force(spark, monkeypatch, box):
    monkeypatch.setattr(neighbours, "BOX", box)
    rng = random.Random(4)
    rows = [(f"k{i}", *(rng.choice([rng.gauss(0, 1), float(rng.randrange(3))]) for _ in range(3))) for i in range(300)]
    rows += [(f"same{i}", 1.0, 1.0, 1.0) for i in range(150)] + [("far", 90.0, 0.0, -7.0), ("none", None, 1.0, 1.0), ("Öst", 1.0, 1.0, 1.0), (None, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "player string, x double, y double, z double")
    got = sorted(map(tuple, nearest(df, "player", ["x", "y", "z"], 4).collect()))
    want = compared(rows, 4)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=2e-6)


def test_few_and_no_entities(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 3.0), ("c", 0.0)], "player string, x double")
    assert sorted(map(tuple, nearest(df, "player", ["x"], 4).collect())) == [
        ("a", 1, "c", 0.0), ("a", 2, "b", 3.0), ("b", 1, "a", 3.0), ("b", 2, "c", 3.0), ("c", 1, "a", 0.0), ("c", 2, "b", 3.0)
    ]
    assert nearest(df.limit(0), "player", ["x"], 4).collect() == []
    assert nearest(df.limit(1), "player", ["x"], 4).collect() == []
