"""Exact ranks and percentiles without a single-partition window.

``rank() over (order by v)`` with no partition sends every row to one task.
Here the rank of a value is the number of rows with a strictly smaller
value, found in four distributed steps:

1. count rows per distinct (group, value), which also folds ties, so a value
   held by a third of all rows is one row from then on;
2. cut each group's distinct values into buckets at approximate quantiles
   (the cut points only balance the buckets, they never change the result);
3. inside each bucket take a running sum of the counts, and add the total of
   all earlier buckets of the group (a table of groups x buckets rows);
4. join the rank of each distinct value back to the rows.

NULL values rank after every value: ``1 + number of non-NULL values``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_V = "_rank_v"


def _buckets(spark, buckets: int | None) -> int:
    """Default bucket count: twice the shuffle partitions, between 8 and 4096."""
    if buckets:
        return max(1, int(buckets))
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return min(4096, max(8, 2 * n))


def _same_group(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Inner join on ``by`` in which NULL equals NULL."""
    keyed = right.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(by)], *[c for c in right.columns if c not in by])
    on = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(by)]
    return left.join(keyed, on).drop(*[f"_k{i}" for i in range(len(by))])


def value_ranks(
    df: DataFrame,
    value: str,
    by: list[str] | None = None,
    descending: bool = False,
    buckets: int | None = None,
    accuracy: int = 10000,
) -> tuple[DataFrame, DataFrame]:
    """Distinct values with the count of strictly smaller (or greater) values.

    Returns ``(ranked, groups)``: ``ranked`` has ``by + [_rank_v, _less]``
    and ``groups`` has ``by + [_nonnull]``. ``_rank_v`` is the value, negated
    when ``descending``.
    """
    by = list(by or [])
    b = _buckets(df.sparkSession, buckets)
    v = -F.col(value) if descending else F.col(value)
    vals = df.select(*by, v.cast("double").alias(_V)).where(F.col(_V).isNotNull())
    counts = vals.groupBy(*by, _V).agg(F.count(F.lit(1)).alias("_c"))

    probs = [i / b for i in range(1, b)]
    if probs:
        edges = F.array_sort(F.array_distinct(F.percentile_approx(_V, probs, accuracy)))
    else:
        edges = F.array().cast("array<double>")
    cuts = counts.groupBy(*by).agg(edges.alias("_e")) if by else counts.agg(edges.alias("_e"))
    # one row per group, holding at most `b` edges
    with_edges = _same_group(counts, cuts, by) if by else counts.crossJoin(F.broadcast(cuts))
    bucketed = _with_count_below(with_edges, "_e", _V, b - 1, "_b", inclusive=True).drop("_e")

    within_w = (
        Window.partitionBy(*by, "_b")
        .orderBy(_V)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = bucketed.withColumn(
        "_within", F.coalesce(F.sum("_c").over(within_w), F.lit(0))
    )
    totals = bucketed.groupBy(*by, "_b").agg(F.sum("_c").alias("_bt"))
    prior_w = (
        Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    )
    # groups x buckets rows
    offsets = totals.select(
        *by, "_b", F.coalesce(F.sum("_bt").over(prior_w), F.lit(0)).alias("_off")
    )
    ranked = _same_group(within, offsets, [*by, "_b"]).select(
        *by, _V, "_c", (F.col("_off") + F.col("_within")).alias("_less")
    )
    groups = totals.groupBy(*by).agg(F.sum("_bt").alias("_nonnull"))
    return ranked, groups


def with_rank(
    df: DataFrame,
    value: str,
    out: str,
    by: list[str] | None = None,
    descending: bool = False,
    buckets: int | None = None,
    count_out: str | None = None,
    hot_rows: int | None = None,
    max_salts: int = 1024,
) -> DataFrame:
    """Add ``out`` = 1 + rows of the same group with a strictly smaller value.

    With ``descending`` the comparison is strictly greater. NULL values get
    1 + the number of non-NULL values of their group. ``count_out`` adds the
    group's row count (NULLs included). ``hot_rows`` turns on explicit
    salting of values held by more rows than that in the join back to the
    rows; without it the join relies on adaptive skew splitting.
    """
    by = list(by or [])
    ranked, groups = value_ranks(df, value, by, descending, buckets)
    v = -F.col(value) if descending else F.col(value)
    keyed = df.withColumn(_V, v.cast("double"))
    # Rows without a value never match a ranked value; keeping them out of
    # the join stops them from piling into the one shuffle partition that
    # NULL keys hash to.
    missing = keyed.where(F.col(_V).isNull()).withColumn("_less", F.lit(None).cast("bigint"))
    left = keyed.where(F.col(_V).isNotNull()).alias("l")
    if hot_rows is None:
        r = ranked.alias("r")
        on = F.col(f"l.{_V}") == F.col(f"r.{_V}")
        for k in by:
            on = on & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        joined = left.join(r, on, "left").select(
            *[F.col(f"l.{c}") for c in keyed.columns], F.col("r._less").cast("bigint").alias("_less")
        )
        return _finish(joined.unionByName(missing), df, by, groups, out, count_out)
    # A value held by more than ``hot_rows`` rows is split over several
    # salts: its ranked row is repeated once per salt and its rows pick a
    # salt by hash, so no join task receives all of them. Only the hot list
    # is broadcast; it has at most (rows / hot_rows) entries.
    hot = ranked.where(F.col("_c") > F.lit(hot_rows)).select(
        *by, _V, F.least(F.ceil(F.col("_c") / F.lit(hot_rows)), F.lit(max_salts)).cast("int").alias("_salts")
    )
    hot_cond = F.col(f"l.{_V}") == F.col(f"h.{_V}")
    for k in by:
        hot_cond = hot_cond & F.col(f"l.{k}").eqNullSafe(F.col(f"h.{k}"))
    salts = F.coalesce(F.col("h._salts"), F.lit(1))
    left = left.join(F.broadcast(hot).alias("h"), hot_cond, "left").select(
        "l.*", F.pmod(F.xxhash64(*[F.col(f"l.{c}") for c in keyed.columns]), salts).cast("int").alias("_salt")
    ).alias("l")
    r_hot = ranked.alias("r").join(hot.alias("h"), [F.col(f"r.{_V}") == F.col(f"h.{_V}")] + [
        F.col(f"r.{k}").eqNullSafe(F.col(f"h.{k}")) for k in by
    ], "left").select("r.*", F.col("h._salts"))
    r = r_hot.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).alias("r")
    on = (F.col(f"l.{_V}") == F.col(f"r.{_V}")) & (F.col("l._salt") == F.col("r._salt"))
    for k in by:
        on = on & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    joined = left.join(r, on, "left").select(
        *[F.col(f"l.{c}") for c in keyed.columns], F.col("r._less").cast("bigint").alias("_less")
    )
    return _finish(joined.unionByName(missing), df, by, groups, out, count_out)


def _finish(joined: DataFrame, df: DataFrame, by: list[str], groups: DataFrame, out: str, count_out: str | None) -> DataFrame:
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    per_group = sizes.join(groups, by, "left") if by else sizes.crossJoin(groups)
    per_group = per_group.select(
        *by, "_n", F.coalesce(F.col("_nonnull"), F.lit(0)).alias("_nonnull")
    )
    if by:
        g = per_group.alias("g")
        j = joined.alias("j")
        on_g = None
        for k in by:
            cond = F.col(f"j.{k}").eqNullSafe(F.col(f"g.{k}"))
            on_g = cond if on_g is None else on_g & cond
        out_df = j.join(g, on_g, "left").select("j.*", "g._n", "g._nonnull")
    else:
        out_df = joined.crossJoin(F.broadcast(per_group))
    rank = F.lit(1) + F.coalesce(F.col("_less"), F.col("_nonnull"))
    out_df = out_df.withColumn(out, rank.cast("bigint"))
    out_df = out_df.drop(_V, "_less", "_nonnull")
    if count_out:
        return out_df.withColumnRenamed("_n", count_out)
    return out_df.drop("_n")


def percent_from_rank(rank: Column, n: Column) -> Column:
    """(rank - 1) / (n - 1) * 100, and 0 when the group has one row."""
    return F.when(n <= 1, F.lit(0.0)).otherwise(
        (rank - 1).cast("double") / (n - 1).cast("double") * F.lit(100.0)
    )


def long_percentiles(
    df: DataFrame,
    keys: list[str],
    metrics: list[str],
    by: list[str] | None = None,
    prefix: str = "pct_",
    buckets: int | None = None,
) -> DataFrame:
    """Percentile of every metric, ranking all metrics in one set of shuffles.

    The metrics are unpivoted to (keys, metric, value) so one pass of
    :func:`with_rank` grouped by metric ranks all of them, then pivoted back
    with a hash aggregate.
    """
    by = list(by or [])
    long = df.select(*keys, *by, *metrics).unpivot(
        [*keys, *by], metrics, "_metric", "_value"
    )
    ranked = with_rank(long, "_value", "_rank", by=[*by, "_metric"], buckets=buckets, count_out="_cnt")
    ranked = ranked.withColumn("_pct", percent_from_rank(F.col("_rank"), F.col("_cnt")))
    return ranked.groupBy(*keys, *by).agg(
        *[
            F.max(F.when(F.col("_metric") == F.lit(m), F.col("_pct"))).alias(prefix + m)
            for m in metrics
        ]
    )


def approx_long_percentiles(
    df: DataFrame,
    keys: list[str],
    metrics: list[str],
    cuts: int = 500,
    accuracy: int = 10000,
    prefix: str = "pct_",
) -> DataFrame:
    """Percentiles from a quantile sketch, within 100 * (1/(2*cuts) + 1/accuracy).

    One ``percentile_approx`` per metric gives ``cuts - 1`` quantiles of the
    non-NULL values. The share of values below ``v`` lies between j/cuts and
    (j+1)/cuts (plus the sketch error), j being the number of quantiles below
    ``v``; the midpoint is used. The quantile arrays (metrics x cuts numbers)
    are the only data broadcast, and each row finds its place with a binary
    search over them. NULLs get the exact value of the exact rule.
    """
    probs = [i / cuts for i in range(1, cuts)]
    stats = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(m).alias(f"_nn_{m}") for m in metrics],
        *[
            F.array_sort(F.percentile_approx(m, probs, accuracy)).alias(f"_q_{m}")
            for m in metrics
        ],
    )
    out = df.select(*keys, *metrics).crossJoin(F.broadcast(stats))
    for m in metrics:
        out = _with_count_below(out, f"_q_{m}", m, len(probs), f"_j_{m}")
    n = F.col("_n")
    cols = []
    for m in metrics:
        nn = F.col(f"_nn_{m}")
        est_less = nn * (F.col(f"_j_{m}").cast("double") + F.lit(0.5)) / F.lit(float(cuts))
        est_less = F.least(F.greatest(est_less, F.lit(0.0)), (nn - 1).cast("double"))
        approx = percent_from_rank(est_less + F.lit(1.0), n)
        exact_null = percent_from_rank((nn + 1).cast("double"), n)
        cols.append(F.when(F.col(m).isNull(), exact_null).otherwise(approx).alias(prefix + m))
    return out.select(*keys, *cols)


def _with_count_below(
    df: DataFrame, arr: str, value: str, size: int, out: str, inclusive: bool = False
) -> DataFrame:
    """Add ``out`` = number of elements of the sorted array ``arr`` below ``value``.

    ``inclusive`` counts elements equal to ``value`` too. ``size`` bounds the
    array length (shorter arrays are fine). A binary search written as one
    column per halving step, so each row costs log2(size) comparisons inside
    generated code.
    """
    df = df.withColumn(out, F.lit(0))
    step = 1
    while step * 2 <= size:
        step *= 2
    n = F.size(F.col(arr))
    while step >= 1:
        probe = F.col(out) + F.lit(step)
        elem = F.try_element_at(F.col(arr), probe)
        below = elem <= F.col(value) if inclusive else elem < F.col(value)
        cond = (probe <= n) & below
        df = df.withColumn(out, F.when(cond, probe).otherwise(F.col(out)))
        step //= 2
    return df
