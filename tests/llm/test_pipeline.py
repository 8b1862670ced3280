"""The corpus pipeline over a small folder. All texts are made up for the test."""

import random

import corpus_pipeline
from corpus_pipeline import STAGES, drop_repeated_lines, keep_known_languages, mix_sources, run

EN = "the of and to in is that it was for on with as by this which from have they were".split()
DE = "der die und das ist nicht mit dem auf für eine sich auch nach wird bei einer über oder".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_removed int, _copies int, _key string, key string, gone string"


def documents(spark):
    rng, rows = random.Random(2), []
    for i in range(60):
        words = EN if i % 2 else DE
        text = "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(9))
        rows.append((i, text, "en" if i % 2 else "de", f"s{i % 3}", len(text), i, i, "k", "v", "g"))
    rows += [(60, rows[5][1], *rows[5][2:]), (61, None, None, None, None, None, None, None, None, None), (62, "", "en", "s1", 0, 0, 0, "", "", ""), rows[7]]
    return spark.createDataFrame(rows, DOCS)


def test_stages_keep_clean_documents_and_all_columns(spark):
    docs = documents(spark)
    for stage in (keep_known_languages, drop_repeated_lines, mix_sources):
        kept = stage(spark, docs, "")
        rows = kept.collect()
        assert kept.columns == docs.columns
        assert {r.doc_id for r in rows} >= set(range(5)) or stage is mix_sources
        assert all(r["_key"] == "k" and r["gone"] == "g" and r["n_removed"] == r["_copies"] for r in rows if r.doc_id is not None and r.doc_id < 60)
    assert len(mix_sources(spark, docs, "").where("doc_id < 60").select("doc_id").distinct().collect()) > 30
    assert drop_repeated_lines(spark, docs, "").where("doc_id in (60, 62)").select("doc_id").collect() == [(62,)]


def test_pipeline_packs_what_it_keeps(spark, scratch):
    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    pieces = run(spark, scratch).collect()
    assert [name for name, _ in STAGES] == ["language", "repeated_lines", "near_duplicates", "mixing", "packing"]
    assert 20 < len({p.doc_id for p in pieces}) <= 60 and 60 not in {p.doc_id for p in pieces}
    assert sum(p.length for p in pieces) > 0 and corpus_pipeline.run is run
