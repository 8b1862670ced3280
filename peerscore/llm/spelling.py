"""Words grouped with their spelling variants: common words one letter away.

The vocabulary is indexed by bit-sliced positions: for each position and letter
a set of words, one bit per word, has that letter there. Reading a word letter
by letter and intersecting these sets finds all words equal to it. Further
sets, read at positions shifted by one, hold the words reached with one letter
replaced, inserted or deleted, so one pass over a word finds all its neighbours,
64 words at a time.

Two words one letter apart have the first or the second half in common. Words
are therefore indexed in small groups that share a half, and groups too large
for one index are cut into parts, of which every two meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
PART = 1024
FLUSH = 200_000


def _counted(least_letters: int, letters: str):
    long_run = re.compile(f"{letters}{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(run.encode().lower() for run in long_run.findall(text.as_py()))  # of bytes, lower() changes A-Z only
                if len(counts) > FLUSH:
                    yield _rows_of(counts)
                    counts.clear()
        yield _rows_of(counts)

    return run


def _rows_of(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame, text_column: str = "text", least_letters: int = 7, least_count: int = 2, letters: str = LETTERS) -> DataFrame:
    """``word, n`` for the runs of letters in all texts, with A-Z read as a-z.

    Only words of ``least_letters`` or more that occur ``least_count`` times or more.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(_counted(least_letters, letters), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def one_letter_apart(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), in both orders, of the rows of ``codes`` that are one letter apart.

    A row holds the letters of a word as small numbers from 1 on, then at least
    two zeros. The zeros count as a letter that goes on for ever, so that the
    ends of words of unequal length need no care.
    """
    n, width = codes.shape
    at, word = np.arange(width)[:, None], np.arange(n)
    has = np.zeros((width, int(codes.max(initial=0)) + 1, -(-n // 64)), np.uint64)
    np.bitwise_or.at(has, (at, codes.T, word // 64), np.uint64(1) << (word % 64).astype(np.uint64))
    none = np.zeros((n, has.shape[2]), np.uint64)
    equal, replaced, inserted, deleted = ~none, none, none, none
    for i in range(width - 1):
        letter = codes[:, i]
        here = has[i, letter]
        replaced = (replaced & here) | (equal & ~here)
        deleted = (deleted & has[i - 1, letter] if i else none) | equal
        inserted = (inserted | equal) & has[i + 1, letter]
        equal = equal & here
    near = (replaced | deleted | inserted) & ~equal
    return np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=n, bitorder="little"))


def _spans(cell: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole cells with about ``PART`` words each, fewer if they are very long."""
    edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
    start = 0
    for a, b in zip(edges[:-1], edges[1:]):
        if a > start and (b - start) * max(64, int(size[start:b].max())) > 64 * PART:
            yield start, a
            start = a
    yield start, len(cell)


def _near_words(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    cell, side, least, is_head = (rows.column(c).to_numpy() for c in ("cell", "side", "least", "is_head"))
    for start, end in _spans(cell, least):
        words, counts = (rows.column(c).slice(start, end - start).combine_chunks() for c in ("word", "n"))
        points = [np.frombuffer(w.encode("utf-32-le"), np.uint32) for w in words.to_pylist()]
        size = np.array([len(p) for p in points])
        codes = np.zeros((len(points), size.max() + 2), np.int64)
        codes[np.arange(codes.shape[1]) < size[:, None]] = np.unique(np.concatenate(points), return_inverse=True)[1] + 1
        i, j = one_letter_apart(codes)
        c, s, shorter, head = (x[start:end] for x in (cell, side, least, is_head))
        meant = (c[i] == c[j]) & ((s[i] == 0) | (s[i] != s[j])) & (np.minimum(size[i], size[j]) == shorter[i])
        i, j = i[meant], j[meant]
        ahead = np.arange(codes.shape[1]) < (shorter[i] // 2)[:, None]
        meant = head[i] | ((codes[i] != codes[j]) & ahead).any(axis=1)  # a pair with equal first halves meets there only
        i, j = pa.array(i[meant]), pa.array(j[meant])
        yield pa.RecordBatch.from_arrays([words.take(i), words.take(j), counts.take(j)], ["word", "near", "near_n"])


def _near_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        if rows.num_rows:
            cell = rows.column("cell").to_numpy()
            last = int(np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))[-1])
            if last:
                yield from _near_words(rows.slice(0, last))
            held = rows.slice(last)
    if held:
        yield from _near_words(held)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of ``words(word, n)`` that are one letter apart, in both orders."""
    halves = words.select("word", "n", F.length("word").alias("size")).withColumn("least", F.explode(F.expr("array(size, size - 1)"))).select(
        "*", F.explode(F.expr("array(struct(true as is_head, left(word, cast(least div 2 as int)) as half), struct(false as is_head, right(word, cast(least - least div 2 as int)) as half))")).alias("key")
    ).select("word", "n", "size", "least", "key.is_head", F.xxhash64("least", "key").alias("group"))
    sizes = halves.groupBy("group").agg(F.count("*").alias("words"), F.min(F.col("size") - F.col("least")).alias("longer"))
    parts = sizes.where("words > 1 and longer = 0").select("group", F.expr(f"(words + {PART - 1}) div {PART}").alias("parts"))
    parted = halves.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    met = parted.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    cells = met.select(
        "word", "n", "is_head", F.col("least").cast("long").alias("least"), F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
        F.signum(F.col("part") - F.col("other")).cast("int").alias("side"),
    )
    return cells.repartition("cell").sortWithinPartitions("least", "cell").mapInArrow(_near_in_cells, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The form and the root of each of ``words(word, n)``, whose words are distinct.

    Two words are near if one letter inserted, deleted or replaced turns one into
    the other. A word's ``form`` is its most frequent near word (of equal ones the
    first in code-point order) if that is at least ``ratio`` times as frequent,
    else null; ``root`` is the last word reached by going from form to form, the
    word itself if it has none. Also returns ``n_near`` and ``form_n``. A null word
    has no near words; an empty table gives no rows.
    """
    words = stored(words.select("word", "n"))
    best = near_words(words.where("word is not null")).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ))
    steps = stored(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # frequencies grow with every form, so chains are short, and each pass doubles what they span
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
