"""Presentation operators: selection, formatting, display rounding, labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..storage import stored
from ..functions.text import one_decimal, shortest_decimal, title_case


def format_metric(col: Column, fmt: str) -> Column:
    """Display text of a metric: ``pct1`` one decimal and %, ``dec1`` one decimal."""
    if fmt == "pct1":
        return one_decimal(col, "%")
    if fmt == "dec1":
        return one_decimal(col)
    return shortest_decimal(col)


def requested_names(requests: DataFrame, names: str = "goalkeepers", limit: int = 5) -> DataFrame:
    """(request_id, pos, name) of the first ``limit`` non-NULL names of each request."""
    kept = F.slice(F.filter(F.col(names), lambda x: x.isNotNull()), 1, limit)
    return requests.select("request_id", F.posexplode(kept).alias("_pos", "goalkeeper"))


def resolve_selection(asked: DataFrame, known: DataFrame, key: str = "goalkeeper") -> DataFrame:
    """Keep known names, drop later repeats, number the kept names from 1.

    A request holds at most a handful of names, so the per-request window is
    bounded; a name asked for by many requests is only a join key.
    """
    valid = asked.join(known.select(key).distinct(), key, "left_semi")
    first = valid.groupBy("request_id", key).agg(F.min("_pos").alias("_pos"))
    w = Window.partitionBy("request_id").orderBy("_pos")
    return first.select(
        "request_id", F.row_number().over(w).cast("int").alias("slot"), key
    )


def top_n(ratings: DataFrame, n: int, key: str = "goalkeeper", rank: str = "overall_rank") -> DataFrame:
    """The n best-ranked entities (rank ascending, then key); ties are cut at n."""
    best = (
        ratings.where(F.col(key).isNotNull() & F.col(rank).isNotNull())
        .select(key, rank)
        .orderBy(F.col(rank).asc(), F.col(key).asc())
        .limit(n)
    )
    w = Window.orderBy(F.col(rank).asc(), F.col(key).asc())
    # at most n rows reach this window
    return best.select(key, rank, F.row_number().over(w).cast("int").alias("ord"))


def symmetric_extent(values: DataFrame, group: str, z_cols: list[str]) -> DataFrame:
    """Largest |z| per group over all z columns, ignoring NULLs; 1.0 if 0 or none."""
    biggest = F.greatest(*[F.abs(F.col(c)) for c in z_cols]) if len(z_cols) > 1 else F.abs(F.col(z_cols[0]))
    agg = values.groupBy(group).agg(F.max(biggest).alias("_m"))
    return agg.select(
        group,
        F.coalesce(F.when(F.col("_m") != 0.0, F.col("_m")), F.lit(1.0)).alias("extent"),
    )


def metric_profile(ratings: DataFrame, key: str, metrics: list[tuple[str, str]]) -> DataFrame:
    """One row per entity and metric: position, metric, value text, z, pct."""
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(m).alias("metric"),
            format_metric(F.col(m), fmt).alias("value_text"),
            F.col(f"z_{m}").alias("z"),
            F.col(f"pct_{m}").alias("pct"),
        )
        for i, (m, fmt) in enumerate(metrics)
    ]
    return ratings.select(key, F.inline(F.array(*items)))


def titled(df: DataFrame, columns: list[str], suffix: str = "_title") -> DataFrame:
    return df.select("*", *[title_case(F.col(c)).alias(c + suffix) for c in columns])


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def adaptive_rounding(df: DataFrame, decimals: int = 1, tolerance: float = 1e-8) -> DataFrame:
    """Whole-valued numeric columns to integers, others rounded half-even.

    One aggregate pass decides, per column, whether every non-NULL value is
    within ``tolerance`` above a whole number; only those flags (one per
    column) reach the driver. Rounding uses ``rint`` on the scaled binary
    value, like NumPy. All-NULL columns are left as they are.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    if not numeric:
        return df
    flags = df.agg(
        *[
            F.bool_and(F.pmod(F.col(c).cast("double"), F.lit(1.0)) <= F.lit(tolerance)).alias(c)
            for c in numeric
        ]
    ).first()
    scale = float(10 ** decimals)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        flag = flags[f.name] if f.name in numeric else None
        if flag is None:
            out.append(c)
        elif flag:
            out.append(F.rint(c.cast("double")).cast("bigint").alias(f.name))
        else:
            out.append((F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)).alias(f.name))
    return df.select(*out)


def ordinal_by(df: DataFrame, order: list[Column], name: str = "ord") -> DataFrame:
    """1-based place of each row in a total order, computed per sorted range.

    The rows are sorted once and stored with an id that holds their partition
    and their place in it. One row count per partition then gives the places,
    and both come from the same stored rows.
    """
    ordered = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(prior), F.lit(0)).alias("_before"))
    placed = ordered.withColumn("_part", part).join(offsets, "_part")
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return placed.select(*df.columns, place.cast("int").alias(name))
