"""Repeated lines in large groups and odd tables. All texts are made up for the test."""

import random

import pytest

from peerscore.llm import repeated_lines
from peerscore.llm.repeated_lines import remove_repeated_lines, within


@pytest.mark.parametrize("frequent,part", [(8192, 1024), (10, 16)])
def test_a_thousand_near_lines_equal_brute_force(spark, monkeypatch, frequent, part):
    monkeypatch.setattr(repeated_lines, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_lines, "PART", part)
    rng = random.Random(8)
    base = list("the same notice about the use of this page, with a number in it: 000000")
    lines = []
    for i in range(1000 if frequent > 10 else 300):
        line = base.copy()
        for _ in range(rng.randrange(4)):
            line[rng.randrange(len(line))] = rng.choice("qxz7")
        lines.append("".join(line))
    rows = [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    want, seen = {}, []
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            if not any(within(line.encode(), s, 2) for s in seen):
                kept.append(line)
            seen.append(line.encode())
        want[i] = "\n".join(kept)
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_clashing_columns_null_ids_and_repeated_rows(spark):
    line = "a line that is long enough to be compared by its edits"
    rows = [(1, line, 7, "t", 5, "k"), (1, line, 7, "t", 5, "k"), (2, line + "!", 8, None, 6, None), (None, line[:-1], 9, "", 0, ""), (3, None, 1, "", 0, "")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, gone int, text_key string, n_removed int, _key string"))
    assert found.columns == ["doc_id", "text", "gone", "text_key", "_key", "n_removed"]
    got = sorted(map(tuple, found.collect()), key=str)
    assert got == sorted([(1, "", 7, "t", "k", 1), (1, "", 7, "t", "k", 1), (2, "", 8, None, None, 1), (None, line[:-1], 9, "", "", 0), (3, None, 1, "", "", 0)], key=str)
