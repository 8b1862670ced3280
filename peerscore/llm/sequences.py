"""A language model of character sequences that grows with its texts.

Texts are cut into all sequences of five characters. Their counts, one row for
each language and different sequence, give an interpolated modified Kneser-Ney
model, computed by Spark in grouped and joined tables. So neither the alphabet,
the number of sequences nor the number of languages has a limit. A task looks the
frequent sequences up in an array that is ordered by hash; the others are joined.
Tables of counts are grouped by the characters themselves, which compress well.
The hash, which doesn't, joins them once the model is complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import stored
from .hashing import _STEPS, LOWER, mix, text_bytes

ORDER = 5
HELD = 1 << 18  # different sequences that a task gathers before it hands them on
SLOTS, DEEP = 1 << 18, 4  # places by hash, and sequences in each, that go to every task
COUNTED = "language int, gram string, n long"
_BITS = np.array([0, 0x7F, 0x7FF, 0xFFFF, 0x1FFFFF], np.uint32)


class Sequences(NamedTuple):
    """The sequences of some texts: key and row of each, place of its first character, and all characters with their languages."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    characters: np.ndarray
    languages: np.ndarray


def characters(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of UTF-8 bytes begins, and its code point; A-Z count as a-z."""
    begins = np.flatnonzero((part & 192) != 128)
    found = LOWER[part[begins]].astype(np.uint32)
    if len(begins) < len(part):
        size = np.minimum(np.diff(begins, append=len(part)), 4)
        for k in (1, 2, 3):
            longer = np.flatnonzero(size > k)
            found[longer] = found[longer] << np.uint32(6) | part[begins[longer] + k] & 63
        found &= _BITS[size]
        found[(found > 0x10FFFF) | (found >> np.uint32(11) == 27)] = 0xFFFD  # no character
    found[found == 0] = 32
    return begins, found


def _sums(languages: np.ndarray, places: Iterable[np.ndarray]) -> np.ndarray:
    """Keys before their last step, from each sequence's language and the characters at its places."""
    keys = languages * _STEPS[ORDER]
    for k, found in enumerate(places):
        keys += found * _STEPS[k]
    return keys


def sequences(part: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> Sequences:
    """All sequences within the texts; ``languages`` has the number of a language for each byte."""
    begins, found = characters(part)
    languages = languages[begins] if len(begins) < len(part) else languages
    n = max(0, len(found) - ORDER + 1)
    wide = found.astype(np.uint64)
    keys = _sums(languages[:n], (wide[k : k + n] for k in range(ORDER)))
    edges = np.searchsorted(begins, offsets)
    whole = np.ones(n, bool)
    for k in range(1, ORDER):  # sequences that would reach into the next text
        across = edges[1:-1] - k
        whole[across[(across >= 0) & (across < n)]] = False
    starts = np.flatnonzero(whole)
    return Sequences(mix(keys[starts]), np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, edges))), starts, found, languages)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and where each run of them starts.

    Sorts the keys' upper bits with the places in the lower ones, which is much faster than an indirect sort.
    Should those bits agree for two keys, one may have several runs.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _summed(keys: np.ndarray, languages: np.ndarray, texts: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    order, edges = _runs(keys)
    first = order[edges]
    return [keys[first], languages[first], texts[first], np.add.reduceat(n[order], edges)]


def sequence_counts(groups: Iterator[Sequences]) -> Iterator[pa.RecordBatch]:
    """Sums of each sequence, for as many groups of texts as fit in memory."""

    def batch(_, languages, texts, n):
        grams = pa.array(texts.view(f"U{ORDER}").ravel())
        return pa.RecordBatch.from_arrays([pa.array(languages.astype(np.int32)), grams, pa.array(n)], ["language", "gram", "n"])

    held: list[list[np.ndarray]] = []
    for found in groups:
        if not len(found.keys):
            continue
        order, edges = _runs(found.keys)
        first = order[edges]
        starts = found.starts[first]
        held.append([found.keys[first], found.languages[starts], found.characters[starts[:, None] + np.arange(ORDER)], np.diff(edges, append=len(order))])
        if sum(len(h[0]) for h in held) > HELD:
            held = [_summed(*map(np.concatenate, zip(*held)))]
            if len(held[0][0]) > HELD // 2:
                yield batch(*held.pop())
    if held:
        yield batch(*_summed(*map(np.concatenate, zip(*held))))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of each row's sequence in place of its language and characters."""
    for batch in batches:
        found = characters(text_bytes(batch.column(1))[0])[1].astype(np.uint64).reshape(-1, ORDER)
        keys = mix(_sums(batch.column(0).to_numpy().astype(np.uint64), found.T))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(2), batch.column(3)], ["key", "n", "log"])


def _cuts(level: DataFrame, once: float | None) -> DataFrame:
    """What is taken off counts of 1, 2 and more in each language, by how many sequences have counts of 1 to 4."""
    n = level.groupBy("language").agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)))
    y = F.expr("if(n1 > 0 and n2 > 0, n1 / (n1 + 2 * n2), 0.5D)")
    cut = lambda k: F.when(F.expr(f"n{k} > 0 and n{k + 1} > 0"), F.least(F.lit(float(k)), F.greatest(F.lit(0.1), k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}")))).otherwise(0.5)
    return n.select("language", (cut(1) if once is None else F.lit(once)).alias("cut1"), cut(2).alias("cut2"), cut(3).alias("cut3"))


def sequence_model(counts: DataFrame) -> DataFrame:
    """``key, n, log``: the log-probability of each sequence's last character after the others.

    ``counts`` has a row ``language, gram, n`` for each sequence. A sequence
    seen only once counts as unseen, or a text of random letters would foretell itself.
    """
    levels = [counts]
    for size in range(ORDER - 1, 0, -1):  # before how many different characters the shorter sequence occurs
        least = 1 if size == ORDER - 1 else 0
        levels.append(stored(levels[-1].groupBy("language", F.expr(f"right(gram, {size})").alias("gram")).agg(F.count_if(F.col("n") > least).alias("n"))))
    lower = levels[-1].groupBy("language").agg((1 / F.count("*")).alias("below"))
    for size, level in enumerate(reversed(levels), 1):
        cut = F.expr("case when n = 0 then 0D when n = 1 then cut1 when n = 2 then cut2 else cut3 end")
        context = Window.partitionBy("language", F.expr(f"left(gram, {size - 1})"))
        cuts = level.join(F.broadcast(_cuts(level, 1.0 if size == ORDER else None)), "language").withColumn("cut", cut)
        sums = cuts.withColumn("total", F.sum("n").over(context)).withColumn("shared", F.sum("cut").over(context))
        if size == 1:
            both = sums.join(F.broadcast(lower), "language")
        else:
            both = sums.withColumn("rest", F.expr("substring(gram, 2)")).join(lower.withColumnRenamed("gram", "rest"), ["language", "rest"])
        probability = F.when(F.col("total") > 0, (F.col("n") - F.col("cut") + F.col("shared") * F.col("below")) / F.col("total")).otherwise(F.col("below"))
        lower = both.select("language", "gram", probability.alias("below"), *(["n"] if size == ORDER else []))
        lower = lower if size == ORDER else stored(lower)
    return stored(lower.select("language", "gram", "n", F.log("below").alias("log")).mapInArrow(_keyed, "key long, n long, log double"))


def frequent(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and log-probabilities of the most frequent sequences in each place, which the last bits of a key tell."""
    place = F.col("key").bitwiseAND(SLOTS - 1).cast("int").alias("place")
    depth = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("n"), "key"))
    rows = model.select(place, "n", "key", F.col("log").cast("float")).withColumn("depth", depth).where(F.col("depth") <= DEEP).select("depth", "place", "key", "log").toArrow()
    keys, logs = np.zeros((DEEP, SLOTS), np.uint64), np.zeros((DEEP, SLOTS), np.float32)
    keys[:, 0] = 1  # belongs elsewhere, so that empty places match nothing
    at = rows.column(0).to_numpy() - 1, rows.column(1).to_numpy()
    keys[at], logs[at] = rows.column(2).to_numpy().view(np.uint64), rows.column(3).to_numpy()
    return keys, logs


def looked_up(keys: np.ndarray, logs: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each wanted key, and whether the arrays of :func:`frequent` hold it."""
    places = (wanted & np.uint64(keys.shape[1] - 1)).astype(np.int64)
    known = keys[0][places] == wanted
    found = np.where(known, logs[0][places], np.float32(0))
    left = np.flatnonzero(~known)
    for depth in range(1, len(keys)):
        here = keys[depth][places[left]] == wanted[left]
        found[left[here]], known[left[here]] = logs[depth][places[left[here]]], True
        left = left[~here]
    return found, known
