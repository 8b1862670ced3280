"""Vectorised hashing of the words, word shingles and substrings of many texts.

Every function works on the raw UTF-8 bytes of an Arrow string column, so no
Python object is made per word. A substring's hash comes from prefix sums of
``table[byte] * power**position`` (mod 2**64), divided by the power at its
start, and is the same wherever the substring stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_RNG = np.random.default_rng(20)
_TABLE = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = _RNG.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            grown = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            grown[0] = 1
            _powers[k] = np.cumprod(grown)
    return _powers[0], _powers[1]


class Substrings:
    """Hashes of any byte ranges of ``data``."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * up[: len(data)], out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_groups(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows of about ``limit`` bytes; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = min(end, rows)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space); none spans two rows."""
    solid = ~SPACE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = solid[inner]
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = solid
    closes[1:-1] &= ~solid[1:]
    closes[inner] = solid[inner - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes)


def text_pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut one long text at white space into pieces of about a chunk."""
    start = 0
    while len(data) - start > 2 * CHUNK_BYTES:
        gaps = np.flatnonzero(SPACE[data[start + CHUNK_BYTES : start + 2 * CHUNK_BYTES]])
        if not len(gaps):
            break
        yield data[start : start + CHUNK_BYTES + gaps[0]]
        start += CHUNK_BYTES + int(gaps[0])
    yield data[start:]


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its ``size``-word shingles.

    A-Z count as a-z. A text of fewer words has one shingle, the whole word
    sequence; a null text or one without words has none.
    """
    data, offsets = text_bytes(column)
    for first, last in row_groups(offsets):
        part, at = LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        if last - first == 1:
            spans = [(piece, *word_spans(piece, np.array([0, len(piece)]))) for piece in text_pieces(part)]
            words = np.concatenate([Substrings(piece).hashes(start, end) for piece, start, end in spans])
            counts = np.array([len(words)])
        else:
            start, end = word_spans(part, at)
            words = Substrings(part).hashes(start, end)
            counts = np.diff(np.searchsorted(start, at))
        edges = np.concatenate([[0], np.cumsum(counts)])
        whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            whole += words[k : k + len(whole)] * _STEPS[k]
        whole = mix(whole)
        for row in range(last - first):
            n = counts[row]
            if n >= size:
                yield np.unique(whole[edges[row] : edges[row + 1] - size + 1])
            elif n:
                yield mix(np.array([(words[edges[row] : edges[row + 1]] * _STEPS[:n]).sum(dtype=np.uint64) + np.uint64(n)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
