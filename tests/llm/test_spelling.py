"""Spelling variants against brute force. All words are made up for the test."""

import random
import re
from collections import Counter

from peerscore.llm import spelling
from peerscore.llm.spelling import near_words, spelling_variants, word_counts


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed, n, letters="abé", least=3):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(least, least + 4))) for _ in range(n)}
    words |= {w[:i] + rng.choice(letters) + w[i + 1 :] for w in list(words)[:50] for i in (0, len(w) - 1)}
    return {w: int(rng.paretovariate(0.5)) for w in sorted(words)}


def test_near_words_equal_brute_force_in_small_and_cut_groups(spark, monkeypatch):
    words = made_up_words(1, 400) | {"stem" + w: n for w, n in made_up_words(2, 150).items()} | {"a": 1, "": 2, "日本語": 3, "日本": 1, "z" * 900: 1, "z" * 901: 5}
    want = sorted((a, b, n) for a in words for b, n in words.items() if one_apart(a, b))
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    for part in (1024, 16):  # of one cell, or of many that meet two by two
        monkeypatch.setattr(spelling, "PART", part)
        assert sorted(map(tuple, near_words(df).collect())) == want


def test_forms_and_roots(spark):
    words = {"harbour": 5000, "harbor": 400, "harbo": 30, "harbr": 2, "lantern": 9, "lanterns": 100, "lanternz": 100, "meadow": 3, None: 4}
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert got == {
        "harbour": (None, "harbour", 5000, 1, None), "harbor": ("harbour", "harbour", 400, 3, 5000), "harbo": ("harbor", "harbour", 30, 2, 400),
        "harbr": ("harbor", "harbour", 2, 2, 400), "lantern": ("lanterns", "lanterns", 9, 2, 100), "lanterns": (None, "lanterns", 100, 2, None),
        "lanternz": (None, "lanternz", 100, 2, None), "meadow": (None, "meadow", 3, 0, None), None: (None, None, 4, 0, None),
    }
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FLUSH", 3)
    texts = [None, "", "short Harbour-harbour ÉTAGÈRES étagères x9lanterns", "lanterns " * 50_000, "HARBOURS' harbours_a×bcdefg a×bcdefg"]
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    df = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    assert dict(map(tuple, word_counts(df).collect())) == {w: n for w, n in want.items() if len(w) >= 7 and n > 1}
    assert word_counts(df.limit(0)).collect() == []
