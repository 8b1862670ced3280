"""Shards along a Hilbert curve. All rows are made up for the test."""

import glob
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from peerscore.llm.sharding import hilbert_index, shard, write_shards

DOCS = "doc_id long, source string, lang string, length long, slot string, id string, place string"


def test_curve_passes_through_neighbouring_cells(spark):
    for bits, axes in ((1, 1), (1, 3), (3, 2), (2, 3), (2, 4)):
        side = 1 << bits
        grid = spark.range(side**axes).select(*((F.col("id") / side**i).cast("long") % side for i in range(axes))).toDF(*(f"c{i}" for i in range(axes)))
        rows = grid.withColumn("at", hilbert_index([F.col(f"c{i}") for i in range(axes)], bits)).orderBy("at").collect()
        assert [r["at"] for r in rows] == list(range(side**axes))
        assert all(sum(abs(a - b) for a, b in zip(x[:-1], y[:-1])) == 1 for x, y in zip(rows, rows[1:]))


def made_up_rows(n):
    rng = random.Random(3)
    rows = [(i, "hot" if rng.random() < 0.4 else f"s{rng.randrange(30)}", rng.choice("abcdefgh"), int(rng.lognormvariate(6, 2)), "x", "y", "z") for i in range(n)]
    return [*rows, (None, None, None, None, None, None, None), rows[0], rows[0], (rows[1][0], "", "é", -5, None, "", "")]


def test_shards_are_even_whole_and_prune_files(spark, scratch):
    rows = made_up_rows(3000)
    sharded = shard(spark.createDataFrame(rows, DOCS).repartition(5), ["source", "lang", "length"], 64)
    assert sharded.columns == ["doc_id", "source", "lang", "length", "id", "place", "shard", "slot"]
    got, slots = sharded.collect(), defaultdict(list)
    assert Counter((r[:4] + r[4:6]) for r in map(tuple, got)) == Counter((r[:4] + r[5:]) for r in rows)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(64)) and {len(s) for s in slots.values()} == {46, 47}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    write_shards(sharded, f"{scratch}/shards")
    ranges = defaultdict(list)
    for path in glob.glob(f"{scratch}/shards/*/*.parquet"):
        footer = pq.ParquetFile(path).metadata.row_group(0)
        for c in map(footer.column, range(footer.num_columns)):
            ranges[c.path_in_schema].append((c.statistics.min, c.statistics.max) if c.statistics.has_min_max else None)
    for column, value in (("source", "s7"), ("lang", "c"), ("length", 400)):
        spans = [r for r in ranges[column] if r]
        assert sum(a <= value <= b for a, b in spans) < len(spans) / 2


def test_few_rows_one_value_and_none(spark):
    few = shard(spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "doc_id long, source string"), ["source"], 24).collect()
    assert sorted(r["slot"] for r in few) == [0, 0, 0] and len({r["shard"] for r in few}) == 3
    empty = spark.createDataFrame([], "doc_id long, source string")
    assert shard(empty, ["source", "doc_id"], 24).collect() == []
