"""Tables of bits that tell most rows a later join would drop.

A table has 2**24 bits for any number of values, so it can go to every task.
A value that was marked is always found; others are found by chance, the more
often the fuller the table is, and the join that follows drops them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18


def marked(values: DataFrame, column: str) -> np.ndarray:
    """The table for a column of 64-bit integers."""
    word = F.shiftright(F.col(column).bitwiseAND(64 * WORDS - 1), 6).alias("word")
    words = values.where(F.col(column).isNotNull()).groupBy(word).agg(F.expr(f"bit_or(shiftleft(1L, cast({column} & 63 as int)))").alias("bits"))
    table = np.zeros(WORDS, np.int64)
    for at, bits in words.collect():
        table[at] = bits
    return table.view(np.uint64)


def are_marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    values = values.view(np.uint64)
    return (table[(values >> np.uint64(6)) & np.uint64(WORDS - 1)] >> (values & np.uint64(63)) & np.uint64(1)).astype(bool)
