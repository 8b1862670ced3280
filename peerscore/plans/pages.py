"""Stored web pages -> clean match-log rows, page statuses and player manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trim_unicode
from ..schemas import LOG_COLUMNS
from ..sources.html import extract_links, extract_tables

ORIGIN = "https://data.example.com"
SKIPPED_ROW_CLASSES = ["thead", "spacer"]


def clean_rows(extracted: DataFrame) -> DataFrame:
    """Drop header and spacer rows, trim and de-comma cells, drop empty rows.

    Input is :func:`extract_tables` output; marker rows (no body row) are
    dropped. Keeps ``page_id``, ``row_index`` and the cleaned ``cells``.
    """
    skip = F.array(*[F.lit(c) for c in SKIPPED_ROW_CLASSES])
    rows = extracted.where(F.col("row_index").isNotNull()).where(
        ~F.arrays_overlap(F.coalesce(F.col("row_classes"), F.array().cast("array<string>")), skip)
    )
    clean = lambda cell: F.replace(trim_unicode(cell), F.lit(","), F.lit(""))
    # Looks at raw cells, up to the first with text: a filter on the cleaned ones would clean them all twice.
    filled = rows.where(F.exists("cells", lambda c: clean(c) != F.lit("")))
    return filled.select("page_id", "row_index", F.transform("cells", clean).alias("cells"))


def page_status(pages: DataFrame, extracted: DataFrame) -> DataFrame:
    """Status per page: ``no_table``, ``empty`` or ``ok``, with its kept row count."""
    found = extracted.groupBy("page_id").agg(F.max(F.col("table_found").cast("int")).alias("_found"))
    kept = clean_rows(extracted).groupBy("page_id").agg(F.count(F.lit(1)).alias("_rows"))
    j = pages.select("page_id").join(found, "page_id", "left").join(kept, "page_id", "left")
    n = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.coalesce(F.col("_found"), F.lit(0)) == 0, F.lit("no_table"))
        .when(n == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return j.select("page_id", status.alias("status"), F.when(status == "ok", n).otherwise(F.lit(0).cast("bigint")).alias("row_count"))


def source_from_url(url: Column) -> Column:
    """Source name of a log page URL: <slug>_<season>, lower-cased, '-' as '_'."""
    parts = F.split(url, "/")
    slug = F.regexp_replace(F.element_at(parts, -1), "-Match-Logs$", "")
    season = F.element_at(parts, -2)
    return F.concat(
        F.translate(F.lower(slug), "-", "_"), F.lit("_"), F.translate(season, "-", "_")
    )


def slug_from_url(url: Column) -> Column:
    return F.regexp_replace(F.element_at(F.split(url, "/"), -1), "-Match-Logs$", "")


def season_from_url(url: Column) -> Column:
    return F.element_at(F.split(url, "/"), -2)


def page_rows(pages: DataFrame, extracted: DataFrame | None = None) -> DataFrame:
    """Kept rows of each page as raw text rows with the 37 log columns.

    ``row_index`` counts kept rows of a page from 1; cell i is the i-th log
    column and missing or empty cells are NULL.
    """
    ex = extract_tables(pages) if extracted is None else extracted
    kept = clean_rows(ex)
    w = Window.partitionBy("page_id").orderBy("row_index")
    kept = kept.withColumn("row_index", F.row_number().over(w).cast("int"))
    meta = pages.select("page_id", source_from_url(F.col("url")).alias("source_table"))
    j = kept.join(meta, "page_id")
    values = [F.get(F.col("cells"), i) for i in range(len(LOG_COLUMNS))]
    return j.select(
        "page_id",
        "row_index",
        "source_table",
        *[F.when(v != F.lit(""), v).alias(c) for v, c in zip(values, LOG_COLUMNS)],
    )


def latest_ok_pages(pages: DataFrame, status: DataFrame, key: Column) -> DataFrame:
    """Among ok pages sharing ``key``, the latest fetch (ties: greatest page_id)."""
    ok = pages.join(status.where(F.col("status") == "ok").select("page_id"), "page_id", "left_semi")
    best = ok.select(key.alias("_k"), "fetched_at", "page_id").groupBy("_k").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("_b")
    )
    return best.select(F.col("_b.page_id").alias("page_id"))


def link_paths(links: DataFrame, origin: str = ORIGIN) -> DataFrame:
    """Player id and slug of links of the exact form /en/players/<id>/<slug>."""
    path = F.regexp_replace(F.col("href"), "^" + origin.replace(".", r"\.").replace("/", r"\/"), "")
    pattern = r"^/en/players/([^/?#]+)/([^/?#]+)$"
    return (
        links.select("page_id", "position", path.alias("path"))
        .where(F.col("path").rlike(pattern))
        .select(
            "page_id",
            "position",
            F.regexp_extract("path", pattern, 1).alias("player_id"),
            F.regexp_extract("path", pattern, 2).alias("player_slug"),
            "path",
        )
    )


def dedup_last_wins(parsed_links: DataFrame) -> DataFrame:
    """One record per player id: slug of its last link, place of its first."""
    order = F.struct("page_id", "position")
    return parsed_links.groupBy("player_id").agg(
        F.max_by("player_slug", order).alias("player_slug"),
        F.min(order).alias("_first"),
        F.count(F.lit(1)).alias("n_links"),
    ).select(
        "player_id",
        "player_slug",
        F.col("_first.page_id").alias("first_page_id"),
        F.col("_first.position").cast("int").alias("first_position"),
        "n_links",
    )


def profile_url(player_id: Column, slug: Column, origin: str = ORIGIN) -> Column:
    return F.concat(F.lit(origin + "/en/players/"), player_id, F.lit("/"), slug)


def log_url_template(player_id: Column, slug: Column, origin: str = ORIGIN) -> Column:
    """Match-log URL with a literal ``{season}`` placeholder."""
    return F.concat(
        F.lit(origin + "/en/players/"), player_id, F.lit("/matchlogs/{season}/"), slug, F.lit("-Match-Logs")
    )


def players_manifest(index_pages: DataFrame, previous: DataFrame | None, origin: str = ORIGIN) -> DataFrame:
    """Player manifest from index pages, carrying earlier fetch times forward."""
    links = link_paths(extract_links(index_pages), origin)
    order = F.struct("page_id", "position")
    last = links.groupBy("player_id").agg(
        F.max_by(F.struct("player_slug", "path"), order).alias("_l")
    ).select("player_id", F.col("_l.player_slug").alias("player_slug"), F.col("_l.path").alias("path"))
    out = last.select(
        "player_id",
        "player_slug",
        F.concat(F.lit(origin), F.col("path")).alias("player_url"),
        log_url_template(F.col("player_id"), F.col("player_slug"), origin).alias("matchlogs_url"),
    )
    if previous is None:
        return out.withColumn("last_scraped_date", F.lit(None).cast("string"))
    prev = previous.select("player_id", "last_scraped_date")
    return out.join(prev, "player_id", "left")
