"""Jobs over stored index and match-log pages."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import pages as pg
from ..plans.fact import performance_fact
from ..plans.matchlogs import parse
from ..plans.ratings import ratings
from ..schemas import HEADER_GROUP_LABELS, LOG_COLUMNS, MODEL_ALL, MODEL_FACT, MODEL_PARSED, MODEL_RATINGS
from ..sources import html
from ..sources import publish as pub
from ..sources.manifest import write_json_arrays
from ..operators import audit
from ..storage import filesystem
from .common import materialize, read_table, work_root

# Group labels written in front of the column names of a match-log CSV header.
GROUP_LABELS = [
    "header_match", "header_performance", "header_shot_stopping", "header_penalties",
    "header_launched", "header_passes", "header_goal_kicks", "header_crosses", "header_sweeper",
]

MOVERS = 16  # files moved to their names at once


def _index(spark, data_dir):
    return read_table(spark, data_dir, "index_pages")


def _logs(spark, data_dir):
    return read_table(spark, data_dir, "log_pages")


def html_link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """hrefs of links in player cells of the stored index pages."""
    return html.extract_links(_index(spark, data_dir))


def entity_url_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player id and slug of each player link of the exact site form."""
    return pg.link_paths(html.extract_links(_index(spark, data_dir)))


def dedup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per player id from the parsed links."""
    return pg.dedup_last_wins(pg.link_paths(html.extract_links(_index(spark, data_dir))))


def players_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player manifest from index pages; also written as JSON arrays."""
    previous = read_table(spark, data_dir, "player_manifest")
    manifest = pg.players_manifest(_index(spark, data_dir), previous)
    write_json_arrays(manifest, work_root(spark) + "/players.json")
    return manifest


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names and raw body rows of each page's match-log table."""
    ex = html.extract_tables(_logs(spark, data_dir))
    return ex.where(F.col("row_index").isNotNull()).select(
        "page_id", "row_index", "headers", "row_classes", "cells"
    )


def table_row_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body rows without header/spacer rows, cells trimmed and de-commaed."""
    return pg.clean_rows(html.extract_tables(_logs(spark, data_dir)))


def page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and usable row count of each stored log page."""
    pages = _logs(spark, data_dir)
    return pg.page_status(pages, materialize(spark, html.extract_tables(pages), "extracted"))


def matchlog_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text match-log rows of every stored log page.

    Also writes the status of each page (``page_status/``) and one headed
    CSV per player and season from the latest ok page (``matchlogs/``).
    """
    pages = _logs(spark, data_dir)
    ex = materialize(spark, html.extract_tables(pages).drop("headers"), "extracted")
    status = pg.page_status(pages, ex)
    root = work_root(spark)
    status.write.parquet(f"{root}/page_status")
    name = F.concat(pg.slug_from_url(F.col("url")), F.lit("_"), pg.season_from_url(F.col("url")), F.lit(".csv"))
    chosen = pg.latest_ok_pages(pages, spark.read.parquet(f"{root}/page_status"), name)
    rows = pg.page_rows(pages, ex)
    named = rows.join(chosen, "page_id", "left_semi").join(pages.select("page_id", name.alias("file_name")), "page_id")
    write_log_csvs(named, f"{root}/matchlogs")
    return rows


def _current_page_rows(spark: SparkSession, pages: DataFrame, key) -> tuple[DataFrame, DataFrame]:
    """Rows of the latest ok page of each ``key``, and the status of every page.

    The status is stored because it decides which pages count each time their
    rows are read. Rows of other pages are dropped before the rest are numbered.
    """
    ex = materialize(spark, html.extract_tables(pages).drop("headers"), "extracted")
    status = materialize(spark, pg.page_status(pages, ex), "status")
    chosen = pg.latest_ok_pages(pages, status, key)
    rows = pg.page_rows(pages, ex.join(chosen, "page_id", "left_semi"))
    return rows, status


def csv_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one headed CSV per player and season; report rows per file.

    Rows of ok pages; for several pages of one slug and season the latest
    fetch counts. The files are named <slug>_<season>.csv, and their lines are
    in page order below a header of group labels and log columns.
    """
    pages = _logs(spark, data_dir)
    name = F.concat(pg.slug_from_url(F.col("url")), F.lit("_"), pg.season_from_url(F.col("url")), F.lit(".csv"))
    rows, _ = _current_page_rows(spark, pages, name)
    named = rows.join(pages.select("page_id", name.alias("file_name")), "page_id")
    out = write_log_csvs(named, work_root(spark) + "/matchlogs")
    return out


def write_log_csvs(rows: DataFrame, path: str) -> DataFrame:
    """Write rows (file_name, row_index, 37 log columns) as headed CSV files named ``file_name``.

    Spark writes a folder per file; once all are complete, each one's data
    file is moved to its own name, many at once, and the folders go.
    """
    header = GROUP_LABELS + LOG_COLUMNS
    width = len(header)
    cols = [F.col(c) for c in LOG_COLUMNS] + [F.lit(None).cast("string")] * (width - len(LOG_COLUMNS))
    laid = rows.select(
        "file_name", "row_index", *[c.alias(header[i]) for i, c in enumerate(cols)]
    )
    parts = f"{path}/_parts"
    (
        laid.repartition("file_name")
        .sortWithinPartitions("file_name", "row_index")
        .drop("row_index")
        .write.mode("errorifexists")
        .partitionBy("file_name")
        .option("header", True)
        .option("quote", "")
        .option("emptyValue", "")
        .option("mapreduce.fileoutputcommitter.algorithm.version", 2)  # tasks, not the driver, put the folders in place
        .csv(parts)
    )
    files, of = filesystem(rows.sparkSession, path)
    found = files.globStatus(of(f"{parts}/*/*.csv"))
    n = len(found)

    def move(first: int) -> None:
        for k in range(first, n, MOVERS):
            part = found[k].getPath()
            name = unquote(part.toString().split("/")[-2].removeprefix("file_name="))
            if not files.rename(part, of(f"{path}/{name}")):
                raise FileExistsError(f"{path}/{name}")

    with ThreadPoolExecutor(MOVERS) as pool:
        list(pool.map(move, range(MOVERS)))
    files.delete(of(parts), True)
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))


def pages_to_ratings(spark: SparkSession, data_dir: str, published_at: datetime | None = None) -> DataFrame:
    """From stored log pages to checked, published league ratings in one job.

    Page statuses are computed, the latest ok page of each source feeds the
    parse, the four models pass their not-null checks, and fact and ratings
    are written as Parquet and published as a history version and latest copy.
    """
    pages = _logs(spark, data_dir)
    rows, status = _current_page_rows(spark, pages, pg.source_from_url(F.col("url")))
    root = work_root(spark)
    status.write.mode("errorifexists").parquet(f"{root}/page_status")
    raw = rows.drop("page_id", "row_index")
    parsed = parse(raw)
    fact = materialize(spark, performance_fact(parsed), "fact")
    rated = ratings(fact)
    audit.require_passing(audit.not_null_audit([
        (raw, MODEL_ALL, ["source_table"]),
        (parsed, MODEL_PARSED, ["source_table", "goalkeeper", "season"]),
        (fact, MODEL_FACT, ["goalkeeper", "team"]),
        (rated, MODEL_RATINGS, ["goalkeeper", "team"]),
    ]))
    when = published_at or datetime.now(timezone.utc)
    pub.publish_snapshot(spark, {MODEL_FACT: fact, MODEL_RATINGS: rated}, root, when)
    return spark.read.parquet(f"{root}/latest/{MODEL_RATINGS}.parquet")


assert len(GROUP_LABELS) == HEADER_GROUP_LABELS
