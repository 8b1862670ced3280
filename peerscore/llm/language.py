"""Language of a text, from the text, its markup and where it was found.

Four kinds of evidence are multiplied as likelihoods: byte trigrams of the
text, the language that the markup declares, the address suffix and the
host. What a declaration, suffix or host says about the language is learned
from the collection itself, by grouped sums of what the texts alone say. A
host with few texts leans on its suffix, and a suffix on the collection.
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
from .hashing import LOWER, row_groups, text_bytes

BUCKETS = 1 << 15
MOST_LANGUAGES = 256


def _trigrams(part: np.ndarray) -> np.ndarray:
    """A bucket for the three bytes that end at each byte."""
    b = LOWER[part].astype(np.uint32)
    code = b * np.uint32(0x9E3779B1)
    code[1:] += b[:-1] * np.uint32(0x85EBCA77)
    code[2:] += b[:-2] * np.uint32(0xC2B2AE3D)
    return code >> np.uint32(17)


def trigram_counts(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled(text, lang)`` and their trigram counts.

    Every partition sends one sum per language and bucket; the driver gets at
    most 256 languages times 32,768 buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            languages = batch.column(1).to_pylist()
            for row, language in enumerate(languages):
                for start in range(offsets[row], offsets[row + 1], 1 << 21):
                    found = np.bincount(_trigrams(data[start : min(start + (1 << 21), offsets[row + 1])]), minlength=BUCKETS)
                    counts[language] = counts.get(language, 0) + found
        for language, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(found[used])], ["lang", "bucket", "n"])

    known = labelled.where("text is not null and trim(lang) <> ''").select("text", F.lower(F.trim("lang")).alias("lang"))
    sums = stored(known.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    languages = sorted(r[0] for r in sums.select("lang").distinct().take(MOST_LANGUAGES + 1))
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different language labels")
    counts = np.zeros((len(languages), BUCKETS))
    for language, bucket, n in sums.toLocalIterator():
        counts[languages.index(language), bucket] = n
    return languages, counts


def _likelihoods(counts: np.ndarray, weight: float):
    smooth = counts + 0.5
    logs = (np.log(smooth / smooth.sum(axis=1, keepdims=True)) * weight).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.num_columns - 1))
            sums = np.zeros((batch.num_rows, len(logs)))
            for first, last in row_groups(offsets):
                codes = _trigrams(data[offsets[first] : offsets[last]])
                filled = first + np.flatnonzero(np.diff(offsets[first : last + 1]))
                if len(filled):
                    for k, log in enumerate(logs):
                        sums[filled, k] = np.add.reduceat(log[codes], offsets[filled] - offsets[first], dtype=np.float64)
            sums -= sums.max(axis=1, keepdims=True)
            shares = np.exp(sums)
            shares /= shares.sum(axis=1, keepdims=True)
            ends = np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(ends, sums.ravel()), pa.ListArray.from_arrays(ends, shares.ravel())], [*batch.schema.names[:-1], "text_log", "text_share"]
            )

    return run


def identify(captures: DataFrame, labelled: DataFrame, keys: list[str], least: float = 0.5, smoothing: float = 10.0, text_weight: float = 1 / 3) -> DataFrame:
    """Most likely language of each capture, and whether it is likely enough.

    ``captures`` has the columns ``keys`` and ``text, declared, suffix, host``;
    ``labelled`` has ``text, lang`` and trains the text model. Returns ``keys``,
    ``lang, probability, kept``. A missing declaration, suffix or host is no
    evidence. A text without letters, digits or any other non-space character,
    or a null one, has no language: ``lang`` is null, ``probability`` 0 and
    ``kept`` false. Each row is judged by itself, repeated ones alike.
    ``text_weight`` allows for the overlap of trigrams. Without any labelled
    text nothing can be told and no row is kept.
    """
    small_batches(captures.sparkSession)
    languages, counts = trigram_counts(labelled)
    if not languages:
        return captures.select(*keys, F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))
    kinds = dict(captures.dtypes)
    evidence = [F.lower(F.trim(c)).alias(c) for c in ("declared", "suffix", "host")]
    rows = captures.select(*keys, *evidence, (F.trim("text") != "").alias("_filled"), F.col("text").cast("string"))
    schema = ", ".join([*(f"`{k}` {kinds[k]}" for k in keys), "declared string, suffix string, host string, _filled boolean, text_log array<double>, text_share array<double>"])
    seen = stored(rows.mapInArrow(_likelihoods(counts, text_weight), schema))

    filled, n = seen.where("_filled"), len(languages)
    sums = [F.sum(F.col("text_share")[i]).alias(f"n{i}") for i in range(n)]
    total = filled.agg(*sums).first()
    base = np.array([x or 0.0 for x in total]) + 1.0
    base = F.array(*map(F.lit, (base / base.sum()).tolist()))

    def learned(*by: str) -> DataFrame:
        return filled.where(" and ".join(f"{c} is not null" for c in by)).groupBy(*by).agg(F.array(*sums).alias("of_" + by[-1]))

    def leaning(found: str, prior: Column) -> Column:
        """Shares from sums, with ``smoothing`` texts' worth of the prior."""
        sums = F.coalesce(F.col(found), F.array(*[F.lit(0.0)] * n))
        size = F.aggregate(sums, F.lit(0.0), lambda a, x: a + x) + smoothing
        return F.zip_with(sums, prior, lambda s, p: (s + p * smoothing) / size)

    joined = reduce(lambda df, c: df.join(learned(c), c, "left"), ("declared", "suffix", "host"), seen)
    told = (
        joined.withColumn("by_suffix", leaning("of_suffix", base))
        .withColumn("by_host", leaning("of_host", F.col("by_suffix")))
        .withColumn("by_markup", F.zip_with(leaning("of_declared", base), base, lambda p, q: p / q))
        .withColumn("logs", F.zip_with(F.zip_with("by_host", "by_markup", lambda a, b: F.log(a) + F.log(b)), "text_log", lambda a, b: a + b))
        .withColumn("top", F.array_max("logs"))
    )
    share = 1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    known = F.coalesce("_filled", F.lit(False))
    names = F.array(*map(F.lit, languages))
    named = told.select(*keys, F.when(known, F.element_at(names, F.array_position("logs", F.col("top")).cast("int"))).alias("lang"), F.when(known, share).otherwise(0.0).alias("probability"))
    return named.withColumn("kept", F.col("probability") >= least)


def page_captures(pages: DataFrame) -> DataFrame:
    """``page_id, text, declared, suffix, host`` of raw web pages."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1)
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    blank = lambda c: F.when(c != "", c)
    return pages.select("page_id", text.alias("text"), blank(declared).alias("declared"), blank(F.regexp_extract(host, r"([^.]+)$", 1)).alias("suffix"), blank(host).alias("host"))
