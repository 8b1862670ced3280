"""Names derived from paths, URLs and source keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_SUFFIX = r"_([0-9]{4}_[0-9]{4})$"


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def parent_folder(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -2)


def source_name(path: Column, suffix: str = ".csv") -> Column:
    """File stem lower-cased (Unicode rules) with '-' replaced by '_'."""
    stem = F.regexp_replace(file_name(path), F.lit(_regex_escape(suffix) + "$"), F.lit(""))
    return F.translate(F.lower(stem), "-", "_")


def split_entity(source: Column) -> Column:
    """Entity key: the source name without a trailing _YYYY_YYYY."""
    return F.regexp_replace(source, SEASON_SUFFIX, "")


def split_season(source: Column) -> Column:
    """Season YYYY_YYYY from a trailing suffix, or '' when there is none."""
    return F.regexp_extract(source, SEASON_SUFFIX, 1)


def normalize_prefix(prefix: str) -> str:
    """'public' and 'public//' become 'public/'; '' stays ''."""
    stripped = prefix.rstrip("/")
    return stripped + "/" if stripped else ""


def strip_prefix(key: Column, prefix: str) -> Column:
    """The key without a normalised prefix when it starts with it."""
    p = normalize_prefix(prefix)
    if not p:
        return key
    return F.when(key.startswith(p), F.substring(key, len(p) + 1, 1 << 30)).otherwise(key)


def join_path(root: str, rel: Column) -> Column:
    return F.concat(F.lit(root.rstrip("/") + "/"), rel)


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
