"""ISO-8601 instants: parse with any offset, print in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import blank_to_null

# Seconds precision with an offset or Z, e.g. 2026-05-29T06:33:09+02:00.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ssXXX"
UTC_TEXT = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"
HISTORY_STAMP = "yyyyMMdd'T'HHmmss'Z'"


def parse_instant(text: Column) -> Column:
    """Timestamp of ISO-8601 text honouring its offset; NULL for blank or bad text."""
    return F.try_to_timestamp(blank_to_null(text), F.lit(ISO_INSTANT))


def format_utc(ts: Column, pattern: str = UTC_TEXT) -> Column:
    """Render an instant as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)
