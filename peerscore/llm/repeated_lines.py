"""Removal of lines that repeat an earlier line, exactly or within a few edits.

Exact repeats are found by the hash of the line. For the others, a line is cut
into one segment more than the edits allowed, so that any line within reach
contains one of the segments unchanged and close to its place. Every line is
looked up by its own segments and by those of its substrings that could be a
segment of a line of equal or smaller length. Lines are compared first by the
parities of their byte pairs, of which an edit flips four at most, and the few
that are left by their edit distance. A line needs only one near line before it:
most find it in the earliest line of their group, and only the others look at
the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..batches import small_batches
from ..storage import stored
from .hashing import SPACE, Substrings, mix, row_groups, text_bytes
from .marks import are_marked, marked

NEWLINE = 10
PART = 1024  # lines of a key that are searched together
FREQUENT = 8192  # lines of a key that are held together


def within(a: bytes, b: bytes, edits: int) -> bool:
    """Whether the edit distance of two byte strings is at most ``edits``.

    Bit-parallel, for the 2 * edits + 1 diagonals that a cheap path can use:
    bit t of a vector at step j stands for row j - edits + t.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    if a == b or len(a) <= edits:
        return True
    places: dict[int, int] = {}
    for i, byte in enumerate(a):
        places[byte] = places.get(byte, 0) | 1 << (i + edits)
    band, top = (1 << (2 * edits + 1)) - 1, 1 << (2 * edits)
    up, down, score = band ^ ((1 << edits) - 1), 0, edits  # rises and falls from row to row
    for j, byte in enumerate(b):
        same = places.get(byte, 0) >> j & band
        level = ((((same & up) + up) ^ up) | same | down) & band
        rise, fall = (down | ~(level | up)) & band, level & up
        row = j + 1 + edits
        if row <= len(a):
            score += not level & top
        else:
            last = top >> (row - len(a))
            score += bool(rise & last) - bool(fall & last)
        moved = level >> 1
        up, down = (fall | ~(moved | rise)) & band, moved & rise
    return score <= edits


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, number, start and end of each line."""
    breaks = np.flatnonzero(data == NEWLINE)
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    last = np.concatenate([rows[1:] != rows[:-1], [True]]) if len(rows) else np.zeros(0, bool)
    ends = np.where(last, offsets[rows + 1], np.concatenate([starts[1:], [0]])[: len(rows)] - 1)
    numbers = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows, numbers, starts, ends


def _line_hashes(least_bytes: int):
    """Every line but the short blank ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for first, last in row_groups(offsets):
                part = data[offsets[first] : offsets[last]]
                rows, numbers, starts, ends = line_spans(part, offsets[first : last + 1] - offsets[first])
                solid = np.concatenate([[0], np.cumsum(~SPACE[part])])
                used = (solid[ends] > solid[starts]) | (ends - starts >= least_bytes)
                hashes = Substrings(part).hashes(starts[used], ends[used]).view(np.int64)
                at = pa.array(first + rows[used])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(numbers[used]), pa.array(hashes)], ["id", "text_key", "line_no", "line"])

    return run


def _segment(length: np.ndarray, i: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment ``i``; the longer segments come last."""
    short = parts - length % parts
    return i * (length // parts) + np.maximum(0, i - short), length // parts + (i >= short)


def _line_keys(edits: int, least_bytes: int):
    """For each line its own segments, and the substrings that may be another line's."""
    parts = edits + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for first, last in row_groups(offsets):
                part = data[offsets[first] : offsets[last]]
                _, _, starts, ends = line_spans(part, offsets[first : last + 1] - offsets[first])
                long = ends - starts >= least_bytes
                starts, ends = starts[long], ends[long]
                if not len(starts):
                    continue
                substrings = Substrings(part)
                lines, own = np.unique(substrings.hashes(starts, ends), return_index=True)
                starts, length = starts[own], (ends - starts)[own]
                pairs = part[:-1].astype(np.uint64) * np.uint64(0x9E3779B1) + part[1:] * np.uint64(0x85EBCA77)
                bits = np.append(np.uint64(2) << ((mix(pairs) >> np.uint64(8)) % np.uint64(63)), np.uint64(0))
                edges = np.stack([starts, starts + length - 1], axis=1)
                order = np.argsort(starts)
                parity = np.empty(len(starts), np.uint64)
                parity[order] = np.bitwise_xor.reduceat(bits, edges[order].ravel())[::2]
                for shorter in range(edits + 1):
                    for i in range(parts):
                        begin, size = _segment(length - shorter, i, parts)
                        label = ((length - shorter) * parts + i).astype(np.uint64)
                        for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                            at = starts + begin + shift
                            fits = (begin + shift >= 0) & (begin + shift + size <= length)
                            keys = mix(substrings.hashes(at[fits], (at + size)[fits]) + mix(label[fits]))
                            mark = parity[fits] | np.uint64(shorter == 0 and shift == 0)
                            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (keys, lines[fits], mark)], ["key", "line", "mark"])

    return run


def _close(x: np.ndarray, y: np.ndarray, edits: int) -> np.ndarray:
    """Whether the marks of lines allow them to be near. The lowest bit tells that a line's own segment is the key."""
    return (np.bitwise_count((x ^ y) >> np.uint64(1)) <= 4 * edits) & ((x | y) & np.uint64(1)).astype(bool)


def _lines_that_meet(edits: int):
    """Lines close to another one of their key, in rows sorted by key and line; all lines of a very frequent key."""

    def some(key: np.ndarray, line: np.ndarray, mark: np.ndarray) -> Iterator[np.ndarray]:
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        for a, b in zip(edges[:-1], edges[1:]):
            for start in range(a, b if b - a > 1 else a, 1024):
                near = _close(mark[start : min(start + 1024, b), None], mark[None, a:b], edits)
                near[np.arange(len(near)), np.arange(len(near)) + start - a] = False
                yield line[start : start + len(near)][near.any(axis=1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, frequent = None, None
        for batch in batches:
            key, line, mark = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if frequent is not None and len(key):
                more = int(np.searchsorted(key, frequent, "right"))
                yield pa.RecordBatch.from_arrays([pa.array(line[:more])], ["line"])
                key, line, mark, frequent = key[more:], line[more:], mark[more:], frequent if more == len(key) else None
            if not len(key):
                continue
            mark = mark.view(np.uint64)
            if held:
                key, line, mark = (np.concatenate(x) for x in zip(held, (key, line, mark)))
            new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (line[1:] != line[:-1])]))
            key, line, mark = key[new], line[new], np.bitwise_or.reduceat(mark, new)  # one of equal rows may be the line's own segment
            cut = int(np.searchsorted(key, key[-1]))
            alone = np.concatenate([[True], key[1:cut] != key[: max(cut - 1, 0)]])[:cut]
            alone &= np.concatenate([alone[1:], [True]])[:cut]
            found = list(some(*(x[:cut][~alone] for x in (key, line, mark))))
            held = tuple(x[cut:] for x in (key, line, mark))
            if len(held[0]) > FREQUENT:
                found, frequent, held = [*found, held[1]], held[0][0], None
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["line"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *some(*held)]))], ["line"])

    return run


def _texts_of_lines(table: np.ndarray, least_bytes: int):
    """Lines whose bit is set, so that only those few are shuffled and not the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for first, last in row_groups(offsets):
                part = data[offsets[first] : offsets[last]]
                _, _, starts, ends = line_spans(part, offsets[first : last + 1] - offsets[first])
                long = ends - starts >= least_bytes
                starts, ends = starts[long], ends[long]
                lines = Substrings(part).hashes(starts, ends)
                found = np.flatnonzero(are_marked(table, lines))
                found = found[np.unique(lines[found], return_index=True)[1]]
                texts = [part[starts[i] : ends[i]].tobytes() for i in found]
                yield pa.RecordBatch.from_arrays([pa.array(lines[found].view(np.int64)), pa.array(texts, pa.binary())], ["line", "bytes"])

    return run


def _near_the_first(edits: int):
    """Lines of rows ``line, mark, bytes, first_mark, first_bytes`` that are near the first line of their key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (1, 3)]
            close = batch.filter(pa.array(_close(*marks, edits)))
            near = [within(a.as_py(), b.as_py(), edits) for a, b in zip(close.column(2), close.column(4))]
            yield close.select([0]).filter(pa.array(near, pa.bool_()))

    return run


def _near_an_earlier(edits: int):
    """Lines asked about that are near an earlier one of their cell. Rows are sorted by cell, those that only answer first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, marks, places, texts, known = None, np.zeros(0, np.uint64), [], [], 0
        for batch in batches:
            found = []
            cells, asked, lines = (batch.column(i).to_pylist() for i in range(3))
            own = batch.column(3).to_numpy(zero_copy_only=False).view(np.uint64)
            for i, (cell, asks) in enumerate(zip(cells, asked)):
                if cell != current:
                    current, known, places, texts = cell, 0, [], []
                place = tuple(batch.column(4)[i].as_py().values())
                if not asks:
                    if known == len(marks):
                        marks = np.concatenate([marks, np.zeros(known + 16, np.uint64)])
                    marks[known] = own[i]
                    places.append(place)
                    texts.append(batch.column(5)[i].as_py())
                    known += 1
                    continue
                near = np.flatnonzero(_close(marks[:known], own[i], edits))
                if any(places[j] < place and within(texts[j], batch.column(5)[i].as_py(), edits) for j in near):
                    found.append(lines[i])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["line"])

    return run


def near_an_earlier_line(met: DataFrame, edits: int, least_bytes: int) -> DataFrame:
    """The ``line`` of those of ``met(line, first, bytes)`` that are near one with an earlier ``first``."""
    keys = met.select(F.col("bytes").cast("string")).mapInArrow(_line_keys(edits, least_bytes), "key long, line long, mark long")
    rows = stored(keys.groupBy("key", "line").agg(F.bit_or("mark").alias("mark")).join(met, "line"))
    leads = rows.groupBy("key").agg(F.min(F.struct("first", "line", "mark", "bytes")).alias("lead"), F.count("*").alias("lines")).where("lines > 1")
    leads = stored(leads.select("key", "lead", F.expr(f"(lines + {PART - 1}) div {PART}").alias("parts")))
    led = rows.join(leads, "key").where("line <> lead.line").select("line", "mark", "bytes", "lead.mark", "lead.bytes").toDF("line", "mark", "bytes", "first_mark", "first_bytes")
    settled = stored(led.mapInArrow(_near_the_first(edits), "line long").distinct())

    others = leads.select("key", F.col("lead.line").alias("lead_line"), "parts")
    asking = stored(rows.join(settled, "line", "left_anti").join(others, "key").where("line <> lead_line").drop("lead_line"))
    open_keys = others.join(asking.select("key").distinct(), "key", "left_semi").select("key", "parts")
    answering = rows.join(open_keys, "key").withColumn("part", F.pmod("line", "parts")).withColumn("asks", F.lit(False))
    both = answering.unionByName(asking.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).withColumn("asks", F.lit(True)))
    cells = both.select(F.xxhash64("key", "part").alias("cell"), "asks", "line", "mark", "first", "bytes")
    rest = cells.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(_near_an_earlier(edits), "line long")
    return settled.union(rest).distinct()


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, gone = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for row, numbers in enumerate(gone):
            if numbers:
                dropped = set(numbers)
                texts[row] = "\n".join(line for i, line in enumerate(texts[row].split("\n")) if i not in dropped)
        counts = [len(numbers or ()) for numbers in gone]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(counts, pa.int64()), *batch.columns[2:]], ["_text", "n_removed", *batch.schema.names[2:]])


def remove_repeated_lines(docs: DataFrame, edits: int = 2, least_bytes: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier line of any document.

    The order is that of the ids, then of the lines. A line repeats another if
    they are equal, or if their UTF-8 forms of at least ``least_bytes`` bytes each
    are at most ``edits`` byte edits apart. Blank lines below that length part
    paragraphs and always stay. All columns are kept, the text
    is replaced and ``n_removed`` added. A text that loses every line becomes
    empty; null stays null. Rows alike in id and text are one document, and each
    of them keeps its first lines. Ids may be repeated; a null id comes first. A
    column named ``n_removed`` is replaced.
    """
    small_batches(docs.sparkSession)
    key, first_id = F.xxhash64(id_column, text_column), F.lit(-(1 << 63))
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), first_id).alias("id"), key.alias("text_key"), F.col(text_column).cast("string").alias("text"))
    lines = stored(texts.mapInArrow(_line_hashes(least_bytes), "id long, text_key long, line_no long, line long"))
    place = F.struct("id", "text_key", "line_no")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))

    keys = texts.select("text").mapInArrow(_line_keys(edits, least_bytes), "key long, line long, mark long")
    met = stored(keys.repartition("key").sortWithinPartitions("key", "line").mapInArrow(_lines_that_meet(edits), "line long").distinct())
    found = texts.select("text").mapInArrow(_texts_of_lines(marked(met, "line"), least_bytes), "line long, bytes binary")
    named = firsts.join(met, "line", "left_semi").select("line", "first")
    near = near_an_earlier_line(stored(found.join(stored(named), "line").dropDuplicates(["line"])), edits, least_bytes)

    repeated = firsts.join(near.withColumn("near", F.lit(True)), "line", "left").where("near or first < last")
    gone = lines.join(repeated, "line").where(F.col("near") | (place > F.col("first")))
    per_text = gone.select("text_key", "line_no").distinct().groupBy("text_key").agg(F.collect_list("line_no").alias("gone"))
    rest = [c for c in docs.columns if c not in (text_column, "n_removed")]
    names = {c: f"c{i}" for i, c in enumerate(rest)}
    kinds = dict(docs.dtypes)
    named = docs.select(key.alias("text_key"), F.col(text_column).cast("string").alias("_text"), *(F.col(f"`{c}`").alias(n) for c, n in names.items()))
    packed = named.join(per_text, "text_key", "left").select("_text", "gone", *names.values())
    schema = ", ".join(["_text string, n_removed long", *(f"{n} {kinds[c]}" for c, n in names.items())])
    back = names | {text_column: "_text"}
    return packed.mapInArrow(_without_lines, schema).select(*(F.col(back[c]).alias(c) for c in docs.columns if c in back), "n_removed")
