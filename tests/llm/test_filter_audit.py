"""Audit of filter chains against running every chain. All texts are made up for the test."""

import random
import re
from itertools import permutations

import pytest

from peerscore.llm.filter_audit import audit, document_failures


def run_chains(rows, filters, kinds):
    """Every chain run filter by filter; ``rows`` are dicts."""
    found = {}
    for part in {r["part"] or "" for r in rows}:
        everyone = [r for r in rows if (r["part"] or "") == part]
        removed_by = dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = everyone
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[f]], [r for r in left if not r[f]]
                only = sum(bool(r[f]) and not any(r[g] for g in filters if g != f) for r in everyone)
                found[part, "".join(order), step] = [len(left), len(gone), sum(bool(r[f]) for r in everyone) - len(gone), only, *(sum(bool(r[k]) for r in gone) for k in kinds)]
                removed_by[f] += len(gone)
        for order in permutations(filters):
            for step, f in enumerate(order, 1):
                found[part, "".join(order), step].insert(4, removed_by[f])
    return found


def as_dict(df):
    return {tuple(r[:3]): list(r[3:]) for r in df.collect()}


def test_audit_equals_running_every_chain(spark):
    rng = random.Random(5)
    names = ["part", "X", "Y", "Z", "good"]
    rows = [dict(zip(names, (rng.choice(["p", "q", "", None]), *(rng.choice([True, False, None]) for _ in range(4))))) for _ in range(300)]
    rows += [rows[0]] * 200 + [dict(zip(names, ("clean", False, False, False, True)))]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], "part string, X boolean, Y boolean, Z boolean, good boolean")
    assert as_dict(audit(df, ["X", "Y", "Z"], ["good"])) == run_chains(rows, ["X", "Y", "Z"], ["good"])
    assert audit(df.limit(0), ["X", "Y", "Z"], ["good"]).collect() == []
    assert as_dict(audit(df.where("part = 'clean'"), ["X"], [])) == {("clean", "X", 1): [1, 0, 0, 0, 0]}
    with pytest.raises(ValueError):
        audit(df, list("ABCDEFGH"), [])


def test_documents_fail_the_filters_they_should(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [" ".join(word() for _ in range(n)) for n in (10, 199, 200, 300)]
    texts += ["same " * 250, "AB " * 3 + texts[2], texts[3] + " 5%", texts[3], texts[3], None, "", " \t\n", "É" * 300, "ab cd " * 200, "x " * 100_000]
    rows = [(i, t, "en" if i % 3 else None, "extra", "extra") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no id", None, "", "")]
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 1), (4, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = document_failures(spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, E string"), labels).collect()

    first, want = {}, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        first.setdefault(text or "", doc_id)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)))
        want.append((lang, *fails, first[text] != doc_id, {3: True, 4: False}.get(doc_id), {3: True}.get(doc_id)))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
