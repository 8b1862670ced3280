"""Incremental refresh of the stored fact table after new loads.

Only goalkeepers whose sources appear in the new load folders are
recomputed, from all of their contributing rows; the stored rows of every
other goalkeeper are carried over untouched. The merge is written as a new
version of the table, so a failed refresh never leaves a half-written fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import split_entity
from ..preset import GOALKEEPER, RatingModel
from ..sources import log_lines as ll
from .fact import performance_fact
from .matchlogs import parse


def lines_up_to(lines: DataFrame, last_folder: str) -> DataFrame:
    """Lines of files whose load folder name is at most ``last_folder``."""
    folder = F.element_at(F.split(F.col("file_path"), "/"), -2)
    return lines.where(folder <= F.lit(last_folder))


def changed_entities(lines: DataFrame, after_folder: str) -> DataFrame:
    """Goalkeepers with a counted file in a load folder after ``after_folder``."""
    heads = ll.file_headers(lines).where(F.col("load_folder") > F.lit(after_folder))
    return heads.select(split_entity(F.col("source_table")).alias("goalkeeper")).distinct()


def recompute(lines: DataFrame, changed: DataFrame, model: RatingModel = GOALKEEPER) -> DataFrame:
    """Fact rows of the changed goalkeepers from all their contributing rows."""
    heads = ll.file_headers(lines).withColumn("goalkeeper", split_entity(F.col("source_table")))
    files = heads.join(changed, "goalkeeper", "left_semi").select("file_path")
    touched = lines.join(files, "file_path", "left_semi")
    return performance_fact(parse(ll.load_raw(touched)), model)


def merge_fact(stored: DataFrame, changed: DataFrame, fresh: DataFrame, key: str = "goalkeeper") -> DataFrame:
    """Stored rows of unchanged goalkeepers plus the recomputed rows.

    Changed goalkeepers are replaced (updated), new ones appear (inserted)
    and changed ones without any appearance left are dropped (deleted).
    """
    kept = stored.join(changed, key, "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))
