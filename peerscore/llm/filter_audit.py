"""What each filter of a chain removes, in every order the filters could run.

Rows are counted once per combination of failed filters. For k filters these
counts form a 2 x 2 x ... x 2 tensor, one axis per filter with the entries pass
and fail. Any question about a chain is then a contraction of that tensor: each
axis is multiplied by a vector that selects pass, fail or all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import stored

PASS, FAIL, ALL = np.array([[1, 0], [0, 1], [1, 1]])
SPACES = r"[\x20\x09-\x0D]+"


def _contract(counts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Contract ``counts(part, kind, 2, ..., 2)`` with one vector per axis, for each of ``selectors(step, axis, 2)``."""
    axes = ascii_letters[3 : 3 + selectors.shape[1]]
    vectors = [selectors[:, i] for i in range(len(axes))]
    return np.einsum(f"ab{axes},{','.join(f'c{x}' for x in axes)}->abc", counts, *vectors, optimize="greedy")


def _audited(filters: list[str], kinds: int):
    orders = list(permutations(range(len(filters))))
    place = np.argsort(orders, axis=1)  # of each filter in each order
    of = np.array(orders).ravel()  # the filter of each step
    before = (place[:, None, :] < np.arange(len(filters))[None, :, None]).reshape(len(of), -1)
    here = np.eye(len(filters), dtype=bool)[of]
    removed = np.where(here[..., None], FAIL, np.where(before[..., None], PASS, ALL))
    kept = np.where((here | before)[..., None], PASS, ALL)
    failing = np.where(np.eye(len(filters), dtype=bool)[..., None], FAIL, ALL)
    failing_only = np.where(np.eye(len(filters), dtype=bool)[..., None], FAIL, PASS)
    names = np.repeat(["".join(filters[i] for i in order) for order in orders], len(filters))
    steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 100):
                part = batch.slice(row, 100)
                counts = np.zeros((part.num_rows, kinds, 1 << len(filters)), np.int64)
                for i, combinations in enumerate(part.column(1).to_pylist()):
                    for c in combinations:
                        counts[i, :, c["failed"]] = c["counts"]
                counts = counts.reshape(part.num_rows, kinds, *[2] * len(filters))
                lost = _contract(counts, removed)
                fails, only = _contract(counts[:, :1], failing)[:, 0], _contract(counts[:, :1], failing_only)[:, 0]
                shapley = np.stack([lost[:, 0, of == i].sum(axis=1) for i in range(len(filters))], axis=1)
                columns = [_contract(counts[:, :1], kept)[:, 0], lost[:, 0], fails[:, of] - lost[:, 0], only[:, of], shapley[:, of], *np.moveaxis(lost[:, 1:], 1, 0)]
                parts = part.column(0).take(pa.array(np.repeat(np.arange(part.num_rows), len(of))))
                yield pa.RecordBatch.from_arrays(
                    [parts, pa.array(np.tile(names, part.num_rows)), pa.array(np.tile(steps, part.num_rows)), *(pa.array(c.ravel()) for c in columns)],
                    ["part", "filter_order", "step", *(str(i) for i in range(len(columns)))],
                )

    return run


def audit(rows: DataFrame, filters: list[str], kinds: list[str], part_column: str = "part") -> DataFrame:
    """Effect of each filter at each step of each order of ``filters``.

    ``filters`` are boolean columns with names of one letter, true where a row
    fails; ``kinds`` are boolean columns of rows whose loss is of interest. A null
    counts as false in both. Returns for each value of the part column (read as
    text, null: empty), order and step: ``kept`` rows after the step, ``removed``
    at it, ``redundant`` ones that fail its filter but were removed earlier,
    ``unique_fails`` that fail no other filter, ``shapley``, what the filter
    removes summed over all orders (divided by their number: its Shapley value),
    and ``<kind>_lost`` at the step. No rows give no parts. Six filters
    have 720 orders; more than seven are refused.
    """
    if len(filters) > 7:
        raise ValueError(f"{len(filters)} filters have {factorial(len(filters))} orders")
    failed = sum((F.when(F.col(f), 1 << (len(filters) - 1 - i)).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    part = F.coalesce(F.col(part_column).cast("string"), F.lit(""))
    counts = rows.groupBy(part.alias("part"), failed.alias("failed")).agg(F.array(F.count("*"), *(F.count_if(F.coalesce(F.col(k), F.lit(False))) for k in kinds)).alias("counts"))
    tensors = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "counts")).alias("combinations"))  # 2 ** len(filters) at most
    measures = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"{k}_lost" for k in kinds)]
    return tensors.mapInArrow(_audited(filters, 1 + len(kinds)), ", ".join(["part string, filter_order string, step int", *(f"`{m}` long" for m in measures)]))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters each document fails, with its part and labels.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: more
    than 3 % capitals A-Z. D: holds one of ``#$%&*|``. E: an earlier id has the same
    text. A null text is empty, and a null id comes before all others. Rows that
    repeat the first id of a text all pass E. Repeated labels count if one of them does.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    read = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.col("lang").alias("part"), text.alias("text"), words.alias("words")
    )
    judged = stored(read.select(
        "doc_id", "part", F.xxhash64("text").alias("h0"), F.xxhash64(F.lit(1), "text").alias("h1"), (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text")).alias("C"), F.col("text").rlike(r"[#$%&*|]").alias("D"),
    ))
    firsts = judged.groupBy("h0", "h1").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    both = judged.join(firsts, ["h0", "h1", "doc_id"], "left").join(labelled, "doc_id", "left")
    return both.select("part", "A", "B", "C", "D", F.col("first").isNull().alias("E"), "good", "toxic")
