"""Jobs over the player manifest and the object listings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import split_entity, split_season
from ..functions.timefmt import format_utc, parse_instant
from ..operators import incremental as inc
from ..plans import pages as pg
from ..sources import html
from ..sources.manifest import MANIFEST_COLUMNS, read_json_arrays, write_json_arrays
from ..storage import stored
from .common import raw_logs, read_table, work_root

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)
MAX_DAYS = 6
PREFIX = "public/"
LOCAL_ROOT = "cache"


def _manifest(spark, data_dir):
    return read_table(spark, data_dir, "player_manifest")


def url_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile URL and match-log URL template of each manifest entry."""
    m = _manifest(spark, data_dir)
    return m.select(
        "player_id",
        pg.profile_url(F.col("player_id"), F.col("player_slug")).alias("profile_url"),
        pg.log_url_template(F.col("player_id"), F.col("player_slug")).alias("log_url_template"),
    )


def utc_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest fetch times as instants and as UTC text."""
    m = _manifest(spark, data_dir)
    ts = parse_instant(F.col("last_scraped_date"))
    return m.select("player_id", ts.alias("last_scraped_at")).withColumn(
        "last_scraped_utc", format_utc(F.col("last_scraped_at"))
    )


def stale_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries due for a new fetch."""
    return inc.stale_entries(_manifest(spark, data_dir), AS_OF, MAX_DAYS).select(
        "player_id", "player_slug", "last_scraped_at"
    )


def scrape_worklist(spark: SparkSession, data_dir: str, seasons=("2025-2026",)) -> DataFrame:
    """Stale entries paired with the configured seasons."""
    stale = inc.stale_entries(_manifest(spark, data_dir), AS_OF, MAX_DAYS)
    return inc.worklist(stale, list(seasons))


def expand_worklist(spark: SparkSession, data_dir: str, seasons=("2024-2025", "2025-2026")) -> DataFrame:
    """Every manifest entry paired with each season to fetch."""
    return inc.worklist(_manifest(spark, data_dir), list(seasons))


def manifest_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest with fetch times moved forward for fully fetched players."""
    manifest = _manifest(spark, data_dir)
    items = scrape_worklist(spark, data_dir)
    pages = read_table(spark, data_dir, "log_pages")
    status = pg.page_status(pages, stored(html.extract_tables(pages)))
    out = stored(inc.touch_manifest(manifest, items, pages, status))
    write_json_arrays(out, work_root(spark) + "/players.json", MANIFEST_COLUMNS)
    return out


def manifest_json_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest as JSON arrays and read it back."""
    path = work_root(spark) + "/players.json"
    write_json_arrays(_manifest(spark, data_dir).select(*MANIFEST_COLUMNS), path)
    return read_json_arrays(spark, path)


def relative_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local mirror path of every listed remote key."""
    return inc.relative_paths(read_table(spark, data_dir, "remote_objects"), "public", LOCAL_ROOT)


def listing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download or skip for each remote object under the published prefix."""
    remote = read_table(spark, data_dir, "remote_objects")
    local = read_table(spark, data_dir, "local_objects")
    return inc.listing_diff(remote, local, PREFIX, LOCAL_ROOT)


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects a mirror sync downloads and skips; both lists are written as state."""
    diff = listing_diff(spark, data_dir).persist()
    summary = inc.sync_summary(diff)
    state = work_root(spark) + "/sync_state"
    diff.write.mode("errorifexists").partitionBy("action").parquet(state)
    diff.unpersist()
    return summary


def manifest_coverage(spark: SparkSession, data_dir: str, current: str = "2025_2026") -> DataFrame:
    """Per goalkeeper key, the players of the manifest that share it and the seasons loaded for it.

    No players: logs of nobody in the manifest. Several: namesakes whose logs
    are merged. No seasons: a player without logs.
    """
    key = F.lower(F.translate("player_slug", "-", "_")).alias("goalkeeper")
    players = _manifest(spark, data_dir).groupBy(key).agg(F.count("*").alias("players"))
    source = F.col("source_table")
    loaded = raw_logs(spark, data_dir).select(source).distinct().select(split_entity(source).alias("goalkeeper"), split_season(source).alias("season"))
    seasons = loaded.groupBy("goalkeeper").agg(
        F.count_distinct(F.nullif("season", F.lit(""))).alias("seasons_loaded"), F.bool_or(F.col("season") == current).alias("current_loaded")
    )
    return players.join(seasons, "goalkeeper", "full").select(
        "goalkeeper", F.coalesce("players", F.lit(0)).alias("players"), F.coalesce("seasons_loaded", F.lit(0)).alias("seasons_loaded"),
        F.coalesce("current_loaded", F.lit(False)).alias("current_loaded"),
    )
