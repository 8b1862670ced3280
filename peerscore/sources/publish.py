"""Parquet exports, versioned snapshots and filtered reads of published tables."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..storage import filesystem, stored, temporary_tables

_latest: dict[tuple[str, str], set[str]] = {}  # tables that an application has written to a root's latest copy


def clustered(df: DataFrame, key: str, files: int | None = None) -> DataFrame:
    """Rows in ranges of ``key``, one per file; how many, Spark decides by size unless ``files`` says so."""
    ranges = df.repartitionByRange(files, key) if files else df.repartitionByRange(key)
    return ranges.sortWithinPartitions(key)


def write_counted(df: DataFrame, path: str, mode: str = "errorifexists", lookup: str | None = None) -> int:
    """Write Parquet and return the rows written, counted during the write.

    A ``lookup`` column gets Bloom filters.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if lookup:
        writer = writer.option(f"parquet.bloom.filter.enabled#{lookup}", "true")
    writer.parquet(path)
    return int(obs.get["rows"])


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``<out_dir>/<name>.parquet``; report name, path, rows."""
    rows = []
    for name, df in tables.items():
        rel = f"{name}.parquet"
        n = write_counted(df, f"{out_dir.rstrip('/')}/{rel}", "overwrite")
        rows.append((name, rel, n))
    return spark.createDataFrame(rows, "table_name string, path string, row_count bigint")


def stamp(ts: datetime) -> str:
    """History folder name of a publish time: yyyyMMddTHHmmssZ (safe in paths)."""
    return ts.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def publish_snapshot(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, published_at: datetime
) -> DataFrame:
    """Write a history version (never overwritten) and the latest copy.

    history/<stamp>/<table>.parquet fails if it already exists. Each table is
    then written to latest/<table>.parquet, and latest/_tables.json lists the
    tables currently published. The files of a table that is no longer
    published are removed from latest/ if this application wrote them; others
    stay until their owner removes them, but leave the list. Files hold ranges
    of a table's first column, with a Bloom filter, so that a reader who looks
    for one key skips most of them. A table is stored before it is cut into
    ranges, since finding them reads it once more for each copy.
    """
    root = root.rstrip("/")
    st = stamp(published_at)
    rows = []
    for name, df in tables.items():
        hist = f"history/{st}/{name}.parquet"
        latest = f"latest/{name}.parquet"
        with temporary_tables(spark):
            ranges = clustered(stored(df), df.columns[0])
            n = write_counted(ranges, f"{root}/{hist}", "errorifexists", df.columns[0])
            write_counted(ranges, f"{root}/{latest}", "overwrite", df.columns[0])
        rows.append((name, hist, latest, n))
    own = _latest.setdefault((spark.sparkContext.applicationId, root), set())
    files, path = filesystem(spark, root)
    for retired in own - set(tables):
        files.delete(path(f"{root}/latest/{retired}.parquet"), True)
    own.clear()
    own.update(tables)
    listing = json.dumps({"published_at": st, "tables": sorted(tables)})
    spark.createDataFrame([(listing,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{root}/latest/_tables.json"
    )
    return spark.createDataFrame(
        rows, "table_name string, history_path string, latest_path string, row_count bigint"
    )


_OPS = {"=", "==", "!=", "<", "<=", ">", ">=", "in", "not in"}


def condition(column: str, op: str, value) -> Column:
    """One (column, operator, value) condition; NULL values fail it."""
    c = F.col(column)
    if op not in _OPS:
        raise ValueError(f"unsupported operator {op!r}")
    if op in ("=", "=="):
        e = c == F.lit(value)
    elif op == "!=":
        e = c != F.lit(value)
    elif op == "<":
        e = c < F.lit(value)
    elif op == "<=":
        e = c <= F.lit(value)
    elif op == ">":
        e = c > F.lit(value)
    elif op == ">=":
        e = c >= F.lit(value)
    elif op == "in":
        e = c.isin(list(value))
    else:
        e = ~c.isin(list(value))
    # A NULL value makes the condition NULL, which a filter treats as false;
    # leaving it uncoalesced keeps the predicate pushable to the file scan.
    return e


def filter_predicate(filters) -> Column | None:
    """OR of AND-groups of conditions; a flat list of tuples is one group."""
    if not filters:
        return None
    groups = [filters] if isinstance(filters[0], tuple) else filters
    pred = None
    for group in groups:
        g = None
        for col, op, val in group:
            cnd = condition(col, op, val)
            g = cnd if g is None else g & cnd
        if g is None:
            continue
        pred = g if pred is None else pred | g
    return pred


def read_filtered(spark: SparkSession, path: str, filters=None) -> DataFrame:
    """Read a published Parquet table; the predicate is pushed to the scan."""
    df = spark.read.parquet(path)
    pred = filter_predicate(filters)
    return df if pred is None else df.where(pred)


def as_of_history(listing: DataFrame, at: datetime, prefix: str = "public/history/") -> DataFrame:
    """For each file name, the history object current at ``at``.

    Candidates are ``<prefix><folder>/<file>`` keys with exactly one folder
    level and a non-empty file name; the latest ``last_modified`` at or
    before ``at`` wins, ties going to the greatest key.
    """
    pattern = "^" + prefix.replace(".", r"\.") + r"[^/]+/([^/]+)$"
    cand = listing.where(F.col("key").rlike(pattern)).where(
        F.col("last_modified") <= F.lit(at)
    ).select(F.regexp_extract("key", pattern, 1).alias("file_name"), "key", "last_modified", "size")
    best = cand.groupBy("file_name").agg(
        F.max(F.struct("last_modified", "key", "size")).alias("_b")
    )
    return best.select("file_name", "_b.key", "_b.last_modified", "_b.size")
