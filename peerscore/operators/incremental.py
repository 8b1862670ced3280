"""Work avoidance: stale manifest entries, work lists, fetch times, mirror sync."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import join_path, normalize_prefix, strip_prefix
from ..functions.timefmt import format_utc, parse_instant


class EmptyListing(RuntimeError):
    """Raised when a sync finds no source object under its prefix."""


def stale_entries(manifest: DataFrame, as_of: datetime, max_days: int = 6) -> DataFrame:
    """Entries never fetched, or fetched at least ``max_days`` before ``as_of``.

    Exactly ``max_days`` old counts as stale; offsets in the stored text are
    honoured.
    """
    ts = parse_instant(F.col("last_scraped_date"))
    limit = F.lit(as_of) - F.make_dt_interval(F.lit(max_days))
    return manifest.withColumn("last_scraped_at", ts).where(
        F.col("last_scraped_at").isNull() | (F.col("last_scraped_at") <= limit)
    )


def worklist(entries: DataFrame, seasons: list[str]) -> DataFrame:
    """Each entry paired with each season: page URL and output file name."""
    s = F.explode(F.array(*[F.lit(x) for x in seasons])).alias("season")
    pairs = entries.select("player_id", "player_slug", "matchlogs_url", s)
    return pairs.select(
        "player_id",
        "season",
        F.replace(F.col("matchlogs_url"), F.lit("{season}"), F.col("season")).alias("url"),
        F.concat(F.col("player_slug"), F.lit("_"), F.col("season"), F.lit(".csv")).alias("out_name"),
    )


def touch_manifest(manifest: DataFrame, items: DataFrame, pages: DataFrame, status: DataFrame) -> DataFrame:
    """Move a player's fetch time forward only when all its work items succeeded.

    An item succeeded when a page with its URL has status ``ok``; the new
    time is the latest fetch among those pages, as UTC text to the second.
    """
    ok_pages = pages.join(status.where(F.col("status") == "ok"), "page_id", "left_semi").select(
        "url", "fetched_at"
    )
    per_url = ok_pages.groupBy("url").agg(F.max("fetched_at").alias("_fetched"))
    per_item = items.join(per_url, "url", "left")
    per_player = per_item.groupBy("player_id").agg(
        F.bool_and(F.col("_fetched").isNotNull()).alias("_all_ok"),
        F.max("_fetched").alias("_latest"),
    )
    j = manifest.join(per_player, "player_id", "left")
    new = F.when(F.coalesce(F.col("_all_ok"), F.lit(False)), format_utc(F.col("_latest"))).otherwise(
        F.col("last_scraped_date")
    )
    return j.select(
        "player_id", "player_slug", "player_url", "matchlogs_url", new.alias("last_scraped_date")
    )


def relative_paths(listing: DataFrame, prefix: str, local_root: str) -> DataFrame:
    rel = strip_prefix(F.col("key"), prefix)
    return listing.select("key", rel.alias("rel_path")).withColumn(
        "local_path", join_path(local_root, F.col("rel_path"))
    )


def listing_diff(remote: DataFrame, local: DataFrame, prefix: str, local_root: str) -> DataFrame:
    """Mark each remote object under ``prefix`` for download or skip.

    Download when the mirror lacks its relative path or the remote copy is
    strictly newer; equal times skip. Mirror-only files give no rows.
    """
    p = normalize_prefix(prefix)
    key = F.col("key")
    objs = remote.where(key.startswith(p) & ~key.endswith("/")).select(
        "key", strip_prefix(key, prefix).alias("rel_path"), F.col("last_modified").alias("_remote_ts")
    ).where(F.col("rel_path") != "")
    loc = local.select("rel_path", F.col("last_modified").alias("_local_ts"))
    j = objs.join(loc, "rel_path", "left")
    action = F.when(
        F.col("_local_ts").isNull() | (F.col("_remote_ts") > F.col("_local_ts")), F.lit("download")
    ).otherwise(F.lit("skip"))
    return j.select("key", "rel_path", join_path(local_root, F.col("rel_path")).alias("local_path"), action.alias("action"))


def sync_summary(diff: DataFrame) -> DataFrame:
    """Downloaded and skipped counts; an empty source listing is an error."""
    row = diff.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("action") == "download").alias("downloaded"),
        F.count_if(F.col("action") == "skip").alias("skipped"),
    )
    first = row.first()
    if first["_n"] == 0:
        raise EmptyListing("the source listing holds no object under the prefix")
    return row.select("downloaded", "skipped")
