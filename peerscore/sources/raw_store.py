"""Raw match-log lines stored by load folder.

Loads may be stored in any order and again: a load replaces only itself. Which
file of a source counts is decided on reading, from the headers of all stored
files, so sources absent from a load keep their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import log_lines as ll


def store_loads(lines: DataFrame, store: str, root: str = ll.DATASET_ROOT) -> None:
    """Write the counted lines of all load folders among ``lines`` in one pass."""
    counted = ll.counted_lines(lines, root).select("file_path", "line_no", "line", ll.parent_folder(F.col("file_path")).alias("load"))
    counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(store)
