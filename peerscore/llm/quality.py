"""Quality rules: simple counts, and the perplexity of a text under a language model.

The perplexity comes from a modified Kneser-Ney model of the character sequences
of all different texts, see :mod:`.sequences`. Which language's sequences a
passage is measured by is told by a much smaller model for each label, in which characters fall into
32 classes. A language's different texts also give the band of usual
perplexities, and texts above or below it are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..batches import small_batches
from ..storage import stored
from .hashing import LOWER, SPACE, Substrings, mix, row_groups, text_bytes, word_spans
from .marks import are_marked, marked
from .repeated_lines import line_spans
from .sequences import COUNTED, frequent, looked_up, sequence_counts, sequence_model, sequences

CLASSES, ORDER = 32, 4
MOST_LANGUAGES = 64
PASSAGE = 128  # bytes
CHUNK = 1 << 17  # bytes of texts counted at once, each of which takes many times its size

#: Classes of UTF-8 bytes: space, a-z, digits, punctuation and other signs. In other characters the first byte
#: has none, and the low bits of the rest tell letters apart, in most alphabets without regard to case.
_CLASS = np.full(256, 29, np.uint32)
_CLASS[[32, 9, 10, 11, 12, 13]] = 0
_CLASS[LOWER[65:91]] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[48:58] = 27
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 28
_CLASS[128:192] = np.arange(64) % CLASSES
_FIRST = 192  # bytes from here on begin a character of several bytes
_NONE = CLASSES**ORDER  # place of such bytes, after all sequences

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _codes(part: np.ndarray) -> np.ndarray:
    """Each byte's class with the three before it, first bytes of long characters left out."""
    counted = part < _FIRST
    c = _CLASS[part[counted]]
    code = c.copy()
    for back in range(1, ORDER):
        code[back:] |= c[:-back] << np.uint32(5 * back)
    codes = np.full(len(part), _NONE, np.uint32)
    codes[counted] = code
    return codes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        for row, language in enumerate(batch.column(1).to_pylist()):
            if language not in counts:
                counts[language] = np.zeros(_NONE + 1, np.int64)
            for start in range(offsets[row], offsets[row + 1], CHUNK):
                codes, times = np.unique(_codes(data[start : min(start + CHUNK, offsets[row + 1])]), return_counts=True)
                counts[language][codes] += times
    for language, found in counts.items():
        used = np.flatnonzero(found[:_NONE])
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(found[used])], ["lang", "code", "n"])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log-probability of the last class of every sequence, from sequence counts of shape (32, 32, 32, 32)."""
    levels = [counts.astype(float)]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(axis=0).astype(float))  # in how many contexts the shorter sequence occurs
    probability = np.full(CLASSES, 1 / CLASSES)
    for level in reversed(levels):
        n1, n2, n3, n4 = ((level == k).sum() for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        cuts = [0.0, *(min(k, max(0.1, k - (k + 1) * y * b / a)) if a and b else 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))]
        cut = np.array(cuts)[np.minimum(level, 3).astype(int)]
        total = level.sum(axis=-1, keepdims=True)
        shared = np.where(total > 0, cut.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
        probability = np.maximum(level - cut, 0) / np.maximum(total, 1) + shared * probability
    return np.log(probability)


def _where_marked(table: np.ndarray, wanted: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(are_marked(table, batch.column(2).to_numpy()) == wanted))

    return run


def over_different(texts: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``count`` returns for ``texts(text, lang)``, given every text once for each language.

    Only texts that may be repeated are shuffled. The others are picked and
    counted by one function, since two in a row would need two Python processes for each core.
    """
    keyed = texts.select("text", "lang", F.xxhash64("lang", "text").alias("key"))
    table = marked(keyed.groupBy("key").count().where("count > 1"), "key")
    single = keyed.mapInArrow(lambda batches: count(_where_marked(table, False)(batches)), schema)
    several = keyed.mapInArrow(_where_marked(table, True), keyed.schema).dropDuplicates(["key"])
    return single.union(several.mapInArrow(count, schema))


def language_models(texts: DataFrame) -> dict[str, np.ndarray]:
    """A model for each language of ``texts(text, lang)``, sorted by packed sequence.

    Beyond 64 languages, those with the least text share the last model.
    """
    sums = stored(over_different(texts, _count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")))
    languages = [r[0] for r in sums.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").take(MOST_LANGUAGES)]
    shared = F.when(F.col("lang").isin(languages), F.col("lang")).otherwise(languages[-1] if languages else None)
    sums = stored(sums.groupBy(shared.alias("lang"), "code").agg(F.sum("n").alias("n")))
    models = {}
    for language in languages:
        found = np.array([(r[0], r[1]) for r in sums.where(F.col("lang") == language).select("code", "n").collect()], np.int64)
        counts = np.zeros(_NONE)
        counts[found[:, 0]] = found[:, 1]
        model = kneser_ney(counts.reshape((CLASSES,) * ORDER)).ravel()
        models[language] = np.append(model, 0).astype(np.float32)
    return models


def _per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def text_counts(part: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows of each text."""
    n, rows = len(offsets) - 1, np.arange(len(offsets) - 1)
    starts, ends = word_spans(part, offsets)
    hashes = Substrings(part)
    words = hashes.hashes(starts, ends)
    edges = np.searchsorted(starts, offsets)
    of = np.repeat(rows, np.diff(edges))
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        whole = of[2:] == of[:-2]
        windows = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:] + mix(of[2:].astype(np.uint64)))[whole]
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        twice = np.zeros(len(windows), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at = np.flatnonzero(whole)[twice]
        for k in range(3):
            repeated[at + k] = True
    line_rows, _, line_starts, line_ends = line_spans(part, offsets)
    solid = np.concatenate([[0], np.cumsum(~SPACE[part])])
    filled = solid[line_ends] > solid[line_starts]
    line_rows, lines = line_rows[filled], hashes.hashes(line_starts[filled], line_ends[filled])
    distinct = np.unique(mix(lines) + mix(line_rows.astype(np.uint64)), return_index=True)[1]
    copies = np.bincount(line_rows, minlength=n) - np.bincount(line_rows[distinct], minlength=n)
    return [np.diff(edges), _per_row(~SPACE[part] & ((part & 192) != 128), offsets), _per_row(_SYMBOL[part], offsets), copies, _per_row(repeated, edges)]


def text_languages(models: list[np.ndarray], part: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the model that fits best, for each text (-1 for empty ones) and for the passage of each byte."""
    size = np.diff(offsets)
    parts, filled = -(-size // PASSAGE), np.flatnonzero(size)
    of_text = np.full(len(size), -1)
    if not len(filled):
        return of_text, np.zeros(0, np.uint64)
    codes = _codes(part)
    counted = np.flatnonzero(part < _FIRST)
    for k in range(ORDER - 1):  # their sequences would begin in the text before
        at = np.searchsorted(counted, offsets[filled]) + k
        codes[counted[at[at < len(counted)]]] = _NONE
    edges = np.cumsum(parts) - parts
    starts = np.repeat(offsets[:-1] - PASSAGE * edges, parts) + PASSAGE * np.arange(parts.sum())
    fits = np.stack([np.add.reduceat(m[codes], starts, dtype=np.float64) for m in models])
    of_text[filled] = np.add.reduceat(fits, edges[filled], axis=1).argmax(axis=0)
    return of_text, np.repeat(fits.argmax(axis=0).astype(np.uint64), np.diff(starts, append=len(part)))


def _parts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for first, last in row_groups(offsets, CHUNK):
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def _count_sequences(models: Broadcast[list[np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((part, at) for batch in batches for _, _, part, at in _parts(batch.column(0)))
        return sequence_counts(sequences(part, at, text_languages(models.value, part, at)[1]) for part, at in parts)

    return run


def _score(names: list[str], models: Broadcast[list[np.ndarray]], keys: np.ndarray, logs: np.ndarray):
    """Counts of each text, the sum over its frequent sequences, and the keys of its other ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part, at in _parts(batch.column(1)):
                n, counts = last - first, text_counts(part, at)
                languages, passages = text_languages(models.value, part, at)
                found = sequences(part, at, passages)
                found_logs, known = looked_up(keys, logs, found.keys)
                sums = np.bincount(found.rows, found_logs, minlength=n)
                ends = np.concatenate([[0], np.cumsum(np.bincount(found.rows[~known], minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(i).slice(first, n) for i in (0, 2)), pa.array([names[k] if k >= 0 else None for k in languages], pa.string()),
                        *(pa.array(c.astype(np.int64)) for c in counts), pa.array(np.bincount(found.rows[known], minlength=n)), pa.array(sums),
                        pa.ListArray.from_arrays(ends, pa.array(found.keys[~known].view(np.int64))),
                    ],
                    ["doc_id", "text_key", "lang", *COUNTS, "n_known", "known", "rare"],
                )

    return run


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge(docs: DataFrame, width: float = 6.0, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Counts, perplexity and verdict for each document.

    Returns ``doc_id``, the counts, ``base_failed`` (fewer than 50 words, or more
    than half of them in three-word windows that the text repeats), ``kept``,
    ``perplexity`` (per character) and its language's band, ``low`` and ``high``:
    the median plus and minus ``width`` robust standard deviations of its
    logarithm over the different texts that pass the base rules. A text's language is
    the one whose model fits it best, since some labels are missing or wrong, and
    passages in another language are measured by that one's model; if no document
    has a label, all are taken as one language. Labels such as en-US count as en. Null texts count as
    empty; texts of fewer than five characters have no perplexity. Repeated rows are judged alike; other columns
    are ignored.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.regexp_extract(F.lower(F.trim(language_column)), "^[^-_]*", 0), F.lit("")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    by_name = language_models(texts.where("lang <> ''").select("text", "lang")) or language_models(texts.select("text", "lang"))
    names, models = [*by_name], docs.sparkSession.sparkContext.broadcast([*by_name.values()])  # sent once for both uses
    found = over_different(texts.where("text <> ''").select("text", F.lit("").alias("lang")), _count_sequences(models), COUNTED)
    model = sequence_model(stored(found.groupBy("language", "gram").agg(F.sum("n").alias("n"))))
    schema = "doc_id long, text_key long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", n_known long, known double, rare array<long>"
    counted = stored(texts.select("doc_id", "text", F.xxhash64("text")).mapInArrow(_score(names, models, *frequent(model)), schema).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")))
    rare = counted.where("size(rare) > 0").groupBy("text_key").agg(F.first("rare").alias("rare")).select("text_key", F.explode("rare").alias("key"))
    rest = rare.join(model, "key").groupBy("text_key").agg(F.count("*").alias("n_rest"), F.sum("log").alias("rest"))
    surprise = F.expr("-(known + coalesce(rest, 0)) / nullif(n_known + coalesce(n_rest, 0), 0)")
    scored = stored(counted.drop("rare").join(rest, "text_key", "left").withColumn("surprise", surprise))
    sound = scored.where("not base_failed").groupBy("text_key").agg(F.min(F.struct("lang", "surprise")).alias("text")).select("text.*")
    middle = sound.groupBy("lang").agg(F.percentile_approx("surprise", 0.5, 10000).alias("median"))
    spread = sound.join(F.broadcast(middle), "lang").groupBy("lang", "median").agg((1.4826 * F.percentile_approx(F.abs(F.col("surprise") - F.col("median")), 0.5, 10000)).alias("deviation"))
    bands = spread.select("lang", *(F.exp(F.col("median") + sign * width * F.greatest("deviation", F.lit(0.005))).alias(name) for name, sign in (("low", -1), ("high", 1))))
    judged = scored.join(F.broadcast(bands), "lang", "left").withColumn("perplexity", F.exp("surprise"))
    kept = ~F.col("base_failed") & F.coalesce(F.expr("perplexity between low and high"), F.lit(False))
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "perplexity", "low", "high")
