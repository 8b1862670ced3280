"""Packing of tokenised documents into sequences of one fixed length.

Documents longer than the window give full windows first; their ends and all
shorter documents are the remainders to pack. A histogram of the remainders'
lengths, rounded up to 1/256 of the window, is all that planning needs:
mixtures of one, two or three lengths that fill a window exactly are
enumerated, non-negative least squares finds how often to repeat each, and
the repeats are rounded and held to what the histogram has. Remainders that
no mixture takes are laid end to end and cut where a window ends.

The plan has a bounded size, whatever the corpus: documents find their place
in it by their rank among the documents of the same length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..batches import small_batches
from ..storage import stored
from .hashing import Substrings, row_groups, text_bytes, text_pieces, word_spans
from .running import in_order

BINS = 256


class WordTokenizer:
    """Token ids of texts, by a BPE tokenizer whose tokens never span two words.

    Words are known by their hashes, and the ids of all known words lie in one
    array, from which those of a text are gathered. A word of Latin letters with
    punctuation after it is split here, and such pieces are encoded together; any
    other word goes through the whole tokenizer. When too many words are known,
    it starts afresh.
    """

    _plain = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
    _room = 1_000_000

    def __init__(self, path: str, end: int):
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_file(path)
        self._pieces = Tokenizer.from_file(path)
        self._pieces.normalizer = None
        self._pieces.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._whole.get_vocab()
        self._closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self._closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._end = np.array([end], np.uint16)
        self._forget()

    def _forget(self) -> None:
        """Know only the end of a text, as word 0."""
        self._hashes, self._words = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # in the order of hashes
        self._ids, self._from = self._end, np.array([0, 1])

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        ids = np.array(self._pieces.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, np.uint16)
        ends = (2 * (np.flatnonzero(self._closes[ids]) + 1)).tolist()
        raw = ids.tobytes()
        return {piece: raw[a:b] for piece, a, b in zip(pieces, [0, *ends], ends, strict=False)}

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        split = {w: self._plain.fullmatch(w.decode().lower()) for w in words}
        pieces = list({p for m in split.values() if m for p in m.groups() if p})
        of_piece = {"": b""} | (self._encode_pieces(pieces) if pieces else {})
        odd = [w for w, m in split.items() if not m]
        found = {w: of_piece[m[1]] + of_piece[m[2]] for w, m in split.items() if m}
        for w, encoded in zip(odd, self._whole.encode_batch_fast([w.decode() for w in odd], add_special_tokens=False)):
            found[w] = np.array(encoded.ids, np.uint16).tobytes()
        return found

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        encoded = self._encode_words(words)
        ids = [encoded[w] for w in words]
        order = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, at, hashes[order])
        self._words = np.insert(self._words, at, len(self._from) - 1 + order)
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(ids), np.uint16)])
        self._from = np.concatenate([self._from, self._from[-1] + np.cumsum([len(i) // 2 for i in ids])])

    def encode(self, data: np.ndarray, offsets: np.ndarray, ends: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Unsigned 16-bit ids of the texts in ``data``, each with the end after it, and their n + 1 offsets."""
        start, stop = word_spans(data, offsets)
        code, hashes = pd.factorize(Substrings(data).hashes(start, stop))
        if len(self._hashes) + len(hashes) > self._room:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = np.flatnonzero(np.append(self._hashes, np.uint64(0))[at] != hashes if len(self._hashes) else np.ones(len(hashes), bool))
        if len(new):
            first = np.empty(len(hashes), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            self._learn(hashes[new], [data[start[i] : stop[i]].tobytes() for i in first[new]])
            at = np.searchsorted(self._hashes, hashes)
        word = self._words[at][code] if len(code) else code
        edges = np.searchsorted(start, offsets)
        if ends:
            word = np.insert(word, edges[1:], 0)
            edges = edges + np.arange(len(edges))
        size = self._from[word + 1] - self._from[word]
        upto = np.concatenate([[0], np.cumsum(size)])
        return self._ids[np.repeat(self._from[word] - upto[:-1], size) + np.arange(upto[-1])], upto[edges]


@cache
def word_tokenizer(path: str, end: int) -> WordTokenizer:
    return WordTokenizer(path, end)


def _tokenize(path: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = word_tokenizer(path, end)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in row_groups(offsets):
                part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                if last - first == 1:  # may be very long
                    pieces = list(text_pieces(part))
                    ids = np.concatenate([tokenizer.encode(p, np.array([0, len(p)]), i == len(pieces))[0] for i, p in enumerate(pieces, 1)])
                    at = np.array([0, len(ids)])
                else:
                    ids, at = tokenizer.encode(part, at)
                binary = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(2 * at), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(np.diff(at)), binary.cast(pa.binary())], ["doc_id", "doc_tokens", "ids"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece, with its ids as unsigned 32-bit numbers."""
    for batch in batches:
        for row in range(0, batch.num_rows, 500):
            part = batch.slice(row, 500)
            places, rows, ids = part.column("places"), [], []
            for i, (stored_ids, spans) in enumerate(zip(part.column("ids"), places)):
                whole = np.frombuffer(stored_ids.as_buffer(), np.uint16)
                for span in spans.as_py():
                    rows.append((i, *span.values()))
                    ids.append(whole[span["start"] : span["start"] + span["length"]].astype(np.uint32).tobytes())
            of, start, length, sequence, offset = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(of)), *map(pa.array, (start, length)), pa.array(ids, pa.binary()), part.column("doc_tokens").take(pa.array(of)), *map(pa.array, (sequence, offset))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )


def least_squares(a: np.ndarray, b: np.ndarray, steps: int = 1000) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b`` (active-set method)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    limit = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(steps):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= limit:
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            trial = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (trial > 0).all():
                x[:] = 0
                x[chosen] = trial
                break
            low = trial <= 0
            old = x[chosen]
            share = (old[low] / np.maximum(old[low] - trial[low], 1e-300)).min()
            x[chosen] = old + share * (trial - old)
            active[chosen[low & (x[chosen] <= limit)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def mixtures(bins: int = BINS) -> np.ndarray:
    """All sorted triples of lengths 0..bins that sum to ``bins`` (0: no part)."""
    a, b = np.meshgrid(np.arange(bins + 1), np.arange(bins + 1), indexing="ij")
    c = bins - a - b
    keep = (a <= b) & (b <= c)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def plan(histogram: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Places for remainders, from their number for each length 1..bins.

    Rows ``(length, first_rank, last_rank, first_sequence, parts, order)``: the
    remainders of that length with these ranks go, ``parts`` to a sequence,
    to consecutive sequences. Ranks without a row stay over.
    """
    bins = len(histogram) - 1
    triples = mixtures(bins)
    present = np.concatenate([[True], histogram[1:] > 0])
    triples = triples[present[triples].all(axis=1)]
    matrix = np.zeros((bins + 1, len(triples)))
    for k in range(3):
        np.add.at(matrix, (triples[:, k], np.arange(len(triples))), 1)
    matrix[0] = 0
    repeats = least_squares(matrix, histogram.astype(float)) if len(triples) else np.zeros(0)
    left, rows, sequence = histogram.astype(np.int64).copy(), [], 0
    for j in np.argsort(-repeats, kind="stable"):
        if repeats[j] < 0.5:
            break
        lengths, parts = np.unique(triples[j][triples[j] > 0], return_counts=True)
        n = int(min(round(repeats[j]), (left[lengths] // parts).min()))
        if n > 0:
            for order, (length, m) in enumerate(zip(lengths, parts)):
                first = int(histogram[length] - left[length])
                rows.append((int(length), first, first + n * int(m) - 1, sequence, int(m), order))
                left[length] -= n * m
            sequence += n
    return rows


def pack(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_token: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut and place all documents in sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids`` (unsigned 32-bit
    little-endian), ``doc_tokens, sequence_id, offset``. Each token of a
    document, with ``end_token`` after its last one, lies in exactly one
    piece, and the pieces of a sequence follow each other without a gap. A
    null or empty text is a document of one token. Rows that repeat an id are
    packed separately. Other columns are ignored; an empty table gives no
    pieces. ``window`` must be a multiple of 256, and the vocabulary must have
    at most 65,536 tokens.
    """
    spark, unit = docs.sparkSession, window // BINS
    small_batches(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    tokens = stored(
        texts.mapInArrow(_tokenize(tokenizer_path, end_token), "doc_id long, doc_tokens long, ids binary").withColumn("row", F.monotonically_increasing_id())
    )
    sized = tokens.select(
        "row", F.expr(f"doc_tokens div {window}").alias("full"), (F.col("doc_tokens") % window).alias("rest"),
    ).withColumn("bin", F.expr(f"(rest + {unit - 1}) div {unit}"))

    histogram = np.zeros(BINS + 1, np.int64)
    for length, count in sized.where("bin > 0").groupBy("bin").count().collect():  # at most 256 rows
        histogram[length] = count
    places = plan(histogram)
    packed_sequences = 1 + max((first + (b - a) // m for _, a, b, first, m, _ in places), default=-1)
    shorter = np.cumsum(histogram) - histogram
    schema = "bin long, a long, b long, first long, parts long, ord long, shorter long"
    bins = F.broadcast(spark.createDataFrame([(*p, int(shorter[p[0]])) for p in places], schema))
    ranked = in_order(sized.where("bin > 0").select("row", "rest", "bin"), ["bin", "row"])
    found = ranked.join(bins, "bin").withColumn("rank", F.col("_before") - F.col("shorter")).where("rank between a and b")
    placed = found.select("row", F.col("rest").alias("length"), F.expr("first + (rank - a) div parts").alias("sequence_id"), F.expr("ord * 4 + (rank - a) % parts").alias("ord"))
    placed = stored(placed)

    # what no mixture took, end to end, cut at the ends of windows
    over = stored(sized.where("bin > 0").join(placed, "row", "left_anti").select("row", "rest"))
    line = in_order(over, ["row"], "rest").withColumnRenamed("_before", "at")
    cut = line.select("row", "rest", "at", F.explode(F.expr(f"sequence(at div {window}, (at + rest - 1) div {window})")).alias("w"))
    chained = cut.select(
        "row", F.expr(f"greatest(0, w * {window} - at)").alias("skip"), F.expr(f"least(at + rest, (w + 1) * {window}) - greatest(at, w * {window})").alias("length"),
        (F.col("w") + packed_sequences).alias("sequence_id"), F.expr(f"greatest(0, at - w * {window})").alias("offset"),
    )
    inside = Window.partitionBy("sequence_id").orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    ends = placed.select("row", F.lit(0).cast("long").alias("skip"), "length", "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset")).union(chained)
    chain_length = over.agg(F.coalesce(F.sum("rest"), F.lit(0))).first()[0]
    next_sequence = packed_sequences + -(-chain_length // window)
    first_full = in_order(sized.where("full > 0").select("row", "full"), ["row"], "full")
    pieces = ends.groupBy("row").agg(F.collect_list(F.struct("skip", "length", "sequence_id", "offset")).alias("ends"))
    fulls = first_full.select("row", (F.col("_before") + next_sequence).alias("first_full"))
    joined = tokens.join(pieces, "row", "left").join(fulls, "row", "left")
    whole = F.expr(
        f"transform(if(doc_tokens >= {window}, sequence(0L, doc_tokens div {window} - 1), array()), "
        f"i -> struct(i * {window} as start, {window}L as length, first_full + i as sequence_id, 0L as offset))"
    )
    rest = F.expr(f"transform(coalesce(ends, array()), e -> struct((doc_tokens div {window}) * {window} + e.skip as start, e.length as length, e.sequence_id as sequence_id, e.offset as offset))")
    cut = joined.select("doc_id", "doc_tokens", "ids", F.concat(whole, rest).alias("places"))
    return cut.mapInArrow(_cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
