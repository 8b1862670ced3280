"""Captured addresses joined with dated filter lists.

A list changes: entries are added and withdrawn. The dated changes of an entry
become intervals in which it is active, and every capture is judged by the
entries active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str) -> Column:
    """Lower-case host of an address, without user, port and final dot."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1))


def intervals(changes: DataFrame) -> DataFrame:
    """``pattern, category, active_from, active_to`` from ``changes(pattern, category, changed_at, listed)``.

    An entry is active from a change that lists it up to, not including, the
    next change; the last interval has no end. Of changes at the same time the
    listing one counts. Changes without pattern or time are ignored.
    """
    known = changes.where("pattern is not null and changed_at is not null")
    once = known.groupBy(F.lower("pattern").alias("pattern"), "category", "changed_at").agg(F.max("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("pattern", "category").orderBy("changed_at"))
    return once.withColumn("active_to", following).where("listed").select("pattern", "category", F.col("changed_at").alias("active_from"), "active_to")


def patterns_of(url: str) -> Column:
    """What a list may name to cover an address: its host, each parent domain, and the host with each leading folder."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*/([^?#]*)", 1)
    folders = F.filter(F.split(F.lower(path), "/"), lambda x: x != "")
    below = F.transform(F.sequence(F.lit(0), F.size(folders)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(folders, 1, i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.filter(below, lambda x: ~x.endswith("/")))))


def filter_captures(captures: DataFrame, changes: DataFrame, keys: list[str], url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """The list entries that covered each capture when it was fetched.

    Returns ``keys``, the address, the time, ``categories`` (sorted, of all active
    entries), ``entry`` (the longest of them) and ``kept``: whether there is none.
    A capture without a valid address or time matches nothing and is kept.
    Repeated rows are judged alike.
    """
    rows = captures.select(*keys, F.col(url_column).alias("url"), F.col(time_column).alias("fetched_at"))
    asked = rows.select("url", "fetched_at", F.explode(patterns_of("url")).alias("pattern")).distinct()
    active = asked.join(intervals(changes), "pattern").where("fetched_at >= active_from and (active_to is null or fetched_at < active_to)")
    found = active.groupBy("url", "fetched_at").agg(
        F.sort_array(F.collect_set("category")).alias("categories"), F.max(F.struct(F.length("pattern").alias("n"), "pattern"))["pattern"].alias("entry")
    )
    joined = rows.join(found, ["url", "fetched_at"], "left")
    return joined.select(*keys, "url", "fetched_at", F.coalesce("categories", F.array().cast("array<string>")).alias("categories"), "entry", F.isnull("entry").alias("kept"))
