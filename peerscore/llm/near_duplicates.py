"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature has 48 symbols of 32 bits, each taken from the smallest
of its shingle hashes under another hash function. Two documents of
similarity J differ in a symbol with probability just under 1 - J, so at
J = 0.85 they differ in more than 19 of 48 symbols once in about 50,000 pairs.
Cut into 10 chunks, two signatures that differ in at most 19 symbols have a
chunk with at most one difference. Every chunk is therefore indexed once for
each symbol that may be wrong, that symbol left out, and any such pair meets
under at least one key.

Exact copies are folded first. Documents leave that share a key with others
but too few symbols to be near any of them. What remains is joined in rounds
that carry few rows even in a group of thousands of near copies: every
document is checked against the nearest of the documents that lead its keys,
links found are contracted, and in the end only pairs from still separate
groups are compared with each other. Before that, documents whose shingles are
too seldom found in other groups to reach the similarity leave. Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..batches import small_batches
from ..storage import stored
from .components import components
from .hashing import mix, shingle_sets
from .marks import are_marked, marked

SYMBOLS = 48
CHUNKS = 10
MAX_DIFFERENCES = 2 * CHUNKS - 1
_SEEDS = np.random.default_rng(48).integers(0, 1 << 63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TAGS = np.arange(1, SYMBOLS + 1, dtype=np.uint64) * _SEEDS[0]
_SPLITS = np.linspace(0, SYMBOLS, CHUNKS + 1).astype(int)
_SKIP = [(c, i) for c in range(CHUNKS) for i in range(_SPLITS[c], _SPLITS[c + 1])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """48 symbols of 32 bits for a set of shingle hashes."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        np.minimum(least, (part[None, :] * _SEEDS[:, None]).min(axis=1), out=least)
    return mix(least).astype(np.uint32)


def _keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature one key per chunk and left-out symbol."""
    weighted = (signatures.astype(np.uint64) + np.uint64(1)) * _SEEDS
    sums = np.stack([weighted[:, a:b].sum(axis=1, dtype=np.uint64) for a, b in zip(_SPLITS, _SPLITS[1:])], axis=1)
    keys = np.stack([sums[:, c] - weighted[:, i] + _TAGS[i] for c, i in _SKIP], axis=1)
    return mix(keys).view(np.int64)


def _lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, marks, symbols = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                marks.append((shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles * _SEEDS[1])) if len(shingles) else 0))
                symbols.append(signature(shingles))
            marks = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            symbols = np.array(symbols, np.uint32).reshape(-1, SYMBOLS).view(np.int32)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]), _lists(symbols)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "m0", "m1", "symbols"])

    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every id with each of its keys."""
    for batch in batches:
        symbols = batch.column(1).flatten().to_numpy().view(np.uint32).reshape(-1, SYMBOLS)
        for start in range(0, len(symbols), 1024):
            keys = _keys(symbols[start : start + 1024])
            ids = batch.column(0).to_numpy()[start : start + 1024]
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(ids, SYMBOLS))], ["key", "id"])


def _shingles(size: int, wanted: np.ndarray):
    """Full sets of the documents whose ids are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(are_marked(wanted, batch.column(0).fill_null(0).to_numpy())))
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return run


def _differences(left: str, right: str) -> Column:
    """Number of unequal symbols of two signatures."""
    unequal = [(F.col(f"{left}.symbols")[i] != F.col(f"{right}.symbols")[i]).cast("int") for i in range(SYMBOLS)]
    return reduce(Column.__add__, unequal)


def _shared_keys(index: DataFrame) -> DataFrame:
    """Rows ``(key, id)`` whose key has several ids, with the smallest and largest of them."""
    shared = index.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    return index.join(shared, "key")


def _near_any(signatures: DataFrame) -> DataFrame:
    """The signatures that have enough symbols in common with others to be near one of them."""
    symbols = signatures.select("id", F.posexplode("symbols").alias("at", "symbol"))
    found = symbols.groupBy("at", "symbol").agg(F.min("id").alias("p"), F.max("id").alias("q")).where("p < q")
    common = symbols.join(found, ["at", "symbol"], "left_semi").groupBy("id").agg(F.count("*").alias("common"))
    return signatures.join(common.where(F.col("common") >= SYMBOLS - MAX_DIFFERENCES), "id", "left_semi")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    a, b = (sets.select(F.col("id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    both = pairs.join(a, "a").join(b, "b").withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
    return both.where(F.expr(f"100 * common >= {percent} * (size(set_a) + size(set_b) - common)")).select("a", "b")


def _reachable(rows: DataFrame, sets: DataFrame, percent: int, passes: int = 2) -> DataFrame:
    """The rows ``(key, id, component, ...)`` that can still have a link to another component.

    Two sets have at most as many shingles in common as either has of those
    found in other components. Adds that number as ``common_most`` and the
    set's size as ``size``. Every pass drops rows that cannot reach the
    similarity with any row of their key, which lowers the numbers of others;
    no pass drops a row that has a link.
    """
    columns = rows.columns
    members = rows.select("id", "component").distinct()
    shingles = sets.join(members, "id").select("id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    for _ in range(passes):
        shingles = stored(shingles)
        spread = shingles.groupBy("shingle").agg(F.min("component").alias("p"), F.max("component").alias("q")).where("p < q")
        shingles = stored(shingles.join(spread.select("shingle"), "shingle", "left_semi"))
        bounds = shingles.groupBy("id").agg(F.first("size").alias("size"), F.count("*").alias("common_most"))
        rows = rows.select(*columns).join(bounds.where(f"100 * common_most >= {percent} * size"), "id")
        keys = rows.groupBy("key").agg(F.min("component").alias("p"), F.max("component").alias("q"), F.min("size").alias("smallest"))
        fits = f"100 * common_most >= {percent} * (size + greatest(common_most, smallest) - common_most)"
        rows = stored(rows.join(keys.where("p < q"), "key").where(fits).drop("p", "q", "smallest"))
        shingles = shingles.join(rows.select("id").distinct(), "id", "left_semi")
    return rows


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85, size: int = 5
) -> DataFrame:
    """Groups of documents linked by similar sets of word shingles.

    Two documents are linked if their sets of ``size``-word shingles (A-Z read
    as a-z, words split at ASCII white space) have a Jaccard similarity of at
    least ``percent`` / 100, which should be 80 or more for the stated recall.
    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id reachable over links and ``kept``
    marks the row that bears it. Null, empty and blank texts have no shingles
    and no links. Rows that repeat an id count as copies of one document if
    their texts agree. Other columns of ``docs`` are ignored.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = stored(texts.mapInArrow(_describe(size), "id long, n_shingles long, m0 long, m1 long, symbols array<int>"))
    mark = ["n_shingles", "m0", "m1"]
    classes = described.where("n_shingles > 0").groupBy(*mark).agg(F.min("id").alias("first"))
    folded = described.select("id", *mark).join(classes, mark, "left").select("id", "n_shingles", "first")
    firsts = described.join(classes.select(F.col("first").alias("id"), *mark), ["id", *mark], "left_semi")
    firsts = stored(firsts.dropDuplicates(["id", *mark]).select("id", "symbols"))

    # keys that two different texts share
    index = stored(_shared_keys(firsts.mapInArrow(_index, "key long, id long")).select("key", "id"))
    signatures = stored(firsts.join(index.select("id").distinct(), "id", "left_semi"))
    signatures = stored(_near_any(signatures))
    index = stored(_shared_keys(index.join(signatures.select("id").distinct(), "id", "left_semi")))
    led = []
    for lead in ("lead", "last"):
        pairs = index.where(f"id <> {lead}").select("id", F.col(lead).alias("other")).distinct()
        near = (
            pairs.join(signatures.alias("x"), "id")
            .join(signatures.withColumnRenamed("id", "other").alias("y"), "other")
            .withColumn("far", _differences("x", "y"))
            .where(F.col("far") <= MAX_DIFFERENCES)
        )
        led.append(near.groupBy("id").agg(F.min(F.struct("far", "other")).alias("best")).select(F.col("id").alias("a"), F.col("best.other").alias("b")))
    first_pairs = stored(reduce(DataFrame.union, led).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    sets = texts.mapInArrow(_shingles(size, marked(signatures, "id")), "id long, shingles array<long>")
    sets = stored(sets.join(signatures.select("id").distinct(), "id", "left_semi").distinct())
    links = stored(_confirmed(first_pairs, sets, percent))

    # whatever still stands apart is compared pair by pair
    groups = components(links)
    grouped = index.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = grouped.groupBy("key").agg(F.min("component").alias("p"), F.max("component").alias("q")).where("p < q").select("key")
    open_rows = _reachable(stored(grouped.join(apart, "key", "left_semi").select("key", "id", "component")), sets, percent)
    open_rows = stored(open_rows.join(open_rows.groupBy("id").agg(F.collect_set("key").alias("keys")), "id").join(signatures, "id"))
    common = "least(x.common_most, y.common_most)"
    apart_but_near = (
        F.expr(f"x.key = y.key and x.component < y.component and 100 * {common} >= {percent} * (x.size + y.size - {common})")
        & (_differences("x", "y") <= MAX_DIFFERENCES)
        & F.expr("x.key = array_min(array_intersect(x.keys, y.keys))")  # a pair meets under one of its keys only
    )
    rest = (
        open_rows.alias("x")
        .join(open_rows.alias("y"), apart_but_near)
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .join(first_pairs, ["a", "b"], "left_anti")
    )
    links = links.union(_confirmed(rest, sets, percent))
    groups = components(links)
    out = folded.join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
    component = F.coalesce("component", "first", "id")
    return out.select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
