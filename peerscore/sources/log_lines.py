"""Raw match-log files held as one row per line.

A line table has ``file_path``, ``line_no`` (1-based, line 1 is the header)
and ``line``. Files under ``<root>/<load folder>/<name>.csv`` are counted;
anything else (``.txt``, ``.csv.tmp``, deeper ``archive/`` folders) is
skipped. The header holds group labels followed by the column names, while
the values sit in the first positions, so each value takes the name that
stands a fixed number of places to its right.

Every function works per line or per file and joins the two on
``file_path``; no file is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import number_or_null
from ..functions.paths import parent_folder, source_name
from ..schemas import HEADER_GROUP_LABELS, LOG_COLUMNS, MISSING_TOKENS
from ..storage import stored

DATASET_ROOT = "data/raw/matchlogs"


def counted_file_pattern(root: str = DATASET_ROOT) -> str:
    """Regex for CSV files exactly one folder below ``root``."""
    return "^" + root.rstrip("/").replace(".", r"\.") + r"/[^/]+/[^/]+\.csv$"


def is_counted(path: Column, root: str = DATASET_ROOT) -> Column:
    return path.rlike(counted_file_pattern(root))


def split_fields(line: Column) -> Column:
    """Comma-separated fields, keeping empty and trailing ones."""
    return F.split(line, ",", -1)


def counted_lines(lines: DataFrame, root: str = DATASET_ROOT) -> DataFrame:
    return lines.where(is_counted(F.col("file_path"), root))


def skipped_files(lines: DataFrame, root: str = DATASET_ROOT) -> DataFrame:
    """Files present in the line table that the loader ignores."""
    return (
        lines.where(F.col("line_no") == 1)
        .where(~is_counted(F.col("file_path"), root))
        .select("file_path")
    )


def file_headers(lines: DataFrame, root: str = DATASET_ROOT) -> DataFrame:
    """One row per counted file: path, load folder, source name and header."""
    return (
        counted_lines(lines, root)
        .where(F.col("line_no") == 1)
        .select(
            "file_path",
            parent_folder(F.col("file_path")).alias("load_folder"),
            source_name(F.col("file_path")).alias("source_table"),
            split_fields(F.col("line")).alias("header"),
        )
    )


def data_lines(lines: DataFrame, root: str = DATASET_ROOT) -> DataFrame:
    return spread(counted_lines(lines, root).where(F.col("line_no") > 1))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than cores.

    Parsing a line is CPU work; a table stored as one large row group would
    otherwise be parsed by a single task. Inputs that already have enough
    splits are left alone, so at scale this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def csv_dataset_scan(lines: DataFrame, root: str = DATASET_ROOT) -> DataFrame:
    """Header and fields per data line; short lines padded with NULL."""
    headers = file_headers(lines, root).select("file_path", "header")
    rows = data_lines(lines, root).select(
        "file_path", "line_no", split_fields(F.col("line")).alias("fields")
    )
    joined = rows.join(headers, "file_path")
    pad = F.greatest(F.lit(0), F.size("header") - F.size("fields"))
    fields = F.concat(
        F.col("fields"), F.array_repeat(F.lit(None).cast("string"), pad)
    )
    return joined.select("file_path", "line_no", "header", fields.alias("fields"))


def source_lineage(lines: DataFrame, root: str = DATASET_ROOT) -> DataFrame:
    return file_headers(lines, root).select("file_path", "source_table")


def header_names(header: Column, shift: int = HEADER_GROUP_LABELS) -> Column:
    """Column names of a header after its group labels."""
    return F.slice(header, shift + 1, 1 << 20) if shift else header


def layouts(headers: DataFrame, shift: int = HEADER_GROUP_LABELS) -> DataFrame:
    """Per file, its layout: the list of column names after the group labels."""
    return headers.select(
        "file_path", "load_folder", "source_table",
        header_names(F.col("header"), shift).alias("_names"),
    )


def _extract(lines: DataFrame, root: str, lay: DataFrame, front: list[str], missing_tokens: list[str]) -> DataFrame:
    """Name the fields of each data line by its file's layout.

    Every file carries the positions of the log columns. Lines meet them as
    text, which is much smaller to shuffle than split fields, and are split
    afterwards. The files of a partition fit in a hash table, so the lines
    are not sorted.
    """
    columns = F.array(*[F.lit(c) for c in LOG_COLUMNS])
    positions = F.transform(columns, lambda c: (F.array_position(F.col("_names"), c) - 1).cast("int"))
    files = lay.select(*[c for c in lay.columns if c != "_names"], positions.alias("_positions"))
    rows = counted_lines(lines, root).where(F.col("line_no") > 1).select("file_path", "line_no", "line")
    present = F.transform(split_fields(F.col("line")), lambda x: F.when(~x.isin("", *missing_tokens), x))
    fields = rows.join(files.hint("shuffle_hash"), "file_path").select(*front, "_positions", present.alias("_f"))
    return fields.select(*front, *[F.get("_f", F.get("_positions", F.lit(i))).alias(c) for i, c in enumerate(LOG_COLUMNS)])


def contributing_files(headers: DataFrame) -> DataFrame:
    """The one file per source that survives source replacement.

    Loads apply in ascending folder-name order, so the file in the greatest
    folder wins; within one folder the greater path is loaded last.
    """
    win = (
        headers.groupBy("source_table")
        .agg(
            F.max(F.struct("load_folder", "file_path")).alias("_w"),
            F.count(F.lit(1)).alias("_files"),
        )
        .select(
            "source_table",
            F.col("_w.file_path").alias("file_path"),
            (F.col("_files") - 1).alias("files_replaced"),
        )
    )
    return win


def header_shift_repair(
    lines: DataFrame, root: str = DATASET_ROOT, shift: int = HEADER_GROUP_LABELS, missing_tokens: list[str] | None = None
) -> DataFrame:
    """Every data line of every counted file with the 37 log columns named.

    A column takes the field at the position of its name in the header after
    the group labels; absent names and short lines give NULL, empty fields
    give NULL, as do ``missing_tokens`` (default: none); other text is kept.
    """
    lay = layouts(file_headers(lines, root), shift).drop("load_folder", "source_table")
    return _extract(lines, root, lay, ["file_path", "line_no"], missing_tokens or [])


def refetch_diff(lines: DataFrame, root: str = DATASET_ROOT, shift: int = HEADER_GROUP_LABELS) -> DataFrame:
    """What each file changed against the file of the same source loaded before it.

    Lines are compared as a multiset, by the columns that both headers name;
    numbers compare by value. Every line is reduced to a hash and counted with
    a sign for its file, so a file is never gathered in one task. ``disjoint``
    marks a file that shares no line with an earlier one that had some, as when
    another player of the same name overwrote it.
    """
    order = Window.partitionBy("source_table").orderBy("load_folder", "file_path")
    names = layouts(file_headers(lines, root), shift)
    versions = names.select("source_table", "file_path", F.lag("file_path").over(order).alias("previous_path"), "_names", F.lag("_names").over(order).alias("_earlier"))
    both = F.array_intersect("_names", "_earlier")
    shared = F.array(*(F.array_contains(both, c) for c in LOG_COLUMNS))
    versions = stored(versions.where("previous_path is not null").select("source_table", "file_path", "previous_path", shared.alias("shared")))

    number = [number_or_null(F.col(c)) for c in LOG_COLUMNS]
    values = F.array(*(F.when(n.isNotNull(), (n + 0.0).cast("string")).otherwise(F.col(c)) for c, n in zip(LOG_COLUMNS, number)))
    read = header_shift_repair(lines, root, shift, MISSING_TOKENS).select(F.col("file_path").alias("path"), values.alias("values"))
    sides = versions.select("file_path", "shared", F.explode(F.expr("array(struct(file_path as path, 1 as now), struct(previous_path as path, 0 as now))")).alias("side"))
    compared = read.join(sides.select("file_path", "shared", "side.path", "side.now"), "path")
    text = F.zip_with("values", "shared", lambda v, is_shared: F.when(is_shared, v))
    lines_of = compared.select("file_path", "now", F.xxhash64(text).alias("h0"), F.xxhash64(F.lit(1), text).alias("h1"))
    equal = lines_of.groupBy("file_path", "h0", "h1").agg(F.sum("now").alias("new"), F.sum(1 - F.col("now")).alias("old"))
    counts = equal.groupBy("file_path").agg(
        F.sum(F.least("new", "old")).alias("kept"), F.sum("new").alias("new"), F.sum("old").alias("old")
    )
    kept, new, old = (F.coalesce(c, F.lit(0)) for c in ("kept", "new", "old"))
    return versions.join(counts, "file_path", "left").select(
        "source_table", "file_path", "previous_path", kept.alias("rows_kept"), (new - kept).alias("rows_added"), (old - kept).alias("rows_removed"),
        ((old > 0) & (kept == 0)).alias("disjoint"),
    )


def replace_sources(lines: DataFrame, root: str = DATASET_ROOT) -> DataFrame:
    """Per source: the contributing file, files it replaced and its line count."""
    heads = file_headers(lines, root)
    win = contributing_files(heads)
    counts = (
        data_lines(lines, root)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return win.join(counts, "file_path", "left").select(
        "source_table",
        "file_path",
        F.col("files_replaced").cast("bigint"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )


def load_raw(
    lines: DataFrame,
    root: str = DATASET_ROOT,
    shift: int = HEADER_GROUP_LABELS,
    missing_tokens: list[str] | None = None,
) -> DataFrame:
    """The raw match-log table: all-text rows of the contributing files.

    Columns: source_table, file_path, line_no and the 37 log columns. Empty
    text and the missing-value tokens become NULL; other text is kept as is.
    """
    tokens = MISSING_TOKENS if missing_tokens is None else missing_tokens
    last = F.max(F.struct("load_folder", "file_path")).over(Window.partitionBy("source_table"))
    lay = layouts(file_headers(lines, root), shift).withColumn("_last", last)
    keep = lay.where(F.col("_last.file_path") == F.col("file_path")).drop("load_folder", "_last")
    return _extract(lines, root, keep, ["source_table", "file_path", "line_no"], tokens)


def union_sources(tables: list[DataFrame]) -> DataFrame | None:
    """Union per-source raw tables by column name, keeping duplicates."""
    if not tables:
        return None
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def header_validation(
    lines: DataFrame, root: str = DATASET_ROOT, shift: int = HEADER_GROUP_LABELS
) -> DataFrame:
    """Per counted file: number of names and whether the layout is expected.

    ``ok``: the names after the group labels are exactly the log columns in
    order. ``missing_columns``: the log columns with some left out, order
    kept. ``unexpected``: anything else. ``missing`` lists the absent log
    columns (empty for ok, NULL for unexpected).
    """
    expected = F.array(*[F.lit(c) for c in LOG_COLUMNS])
    heads = file_headers(lines, root)
    names = header_names(F.col("header"), shift)
    pos = F.transform(F.col("_names"), lambda x: F.array_position(expected, x))
    subsequence = (
        (F.size(F.array_except(F.col("_names"), expected)) == 0)
        & (F.size(F.array_distinct(F.col("_names"))) == F.size(F.col("_names")))
        & (pos == F.array_sort(pos))
    )
    status = (
        F.when(F.col("_names") == expected, F.lit("ok"))
        .when(subsequence, F.lit("missing_columns"))
        .otherwise(F.lit("unexpected"))
    )
    missing = F.filter(expected, lambda x: ~F.array_contains(F.col("_names"), x))
    return (
        heads.select("file_path", names.alias("_names"))
        .withColumn("status", status)
        .select(
            "file_path",
            F.size("_names").cast("int").alias("n_names"),
            "status",
            F.when(F.col("status") != F.lit("unexpected"), missing).alias("missing"),
        )
    )
