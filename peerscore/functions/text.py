"""Text helpers: Unicode trimming, Python-style title case and number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def trim_unicode(col: Column) -> Column:
    """Trim Unicode white space (tabs, no-break spaces, ...) at both ends."""
    return F.trim(col, F.lit(WHITE_SPACE))


def blank_to_null(col: Column) -> Column:
    """NULL for NULL, empty or white-space-only text; the text otherwise."""
    return F.when(trim_unicode(col) != F.lit(""), col)


def title_case(col: Column) -> Column:
    """Underscores to spaces, then Python ``str.title`` casing.

    A letter is upper-cased when it starts the text or follows a non-letter;
    every other letter is lower-cased. Splitting after each non-letter and
    capitalising each piece gives ``O'Neil`` where ``initcap`` gives ``O'neil``.
    """
    spaced = F.translate(col, "_", " ")
    pieces = F.split(spaced, r"(?<=\P{L})", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def one_decimal(col: Column, suffix: str = "") -> Column:
    """One decimal place of the exact binary value, halves to even.

    ``format_number`` with a pattern has no grouping and rounds like
    Python's ``format(x, '.1f')``: 0.25 gives 0.2 and 2.675 gives 2.7.
    """
    text = F.call_function("format_number", col, F.lit("0.0"))
    return F.when(col.isNotNull(), F.concat(text, F.lit(suffix)) if suffix else text)


def shortest_decimal(col: Column) -> Column:
    """Shortest decimal text that reads back as the same double."""
    return col.cast("string")
