"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words, and each document a number of copies
to expect: so many that the source meets its target, fewer for longer documents,
so that many texts make up a source and not a few long ones. The whole part of
that number is taken for certain, the rest is the probability of one more copy.
For that copy, documents are ranked by the odds of a random number over the
odds of their probability, and the first ones are taken as long as they fit
into what the target leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import stored

RANGES = 4096


def source_targets(sources: DataFrame, weights: Sequence[float], most_copies: int, share: float = 1.0) -> DataFrame:
    """Target words of each row of ``sources(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn, and
    split ``share`` of all words by weight. None gets more than
    ``most_copies`` times its size; what it leaves is split among the others.
    With sources sorted by the level at which they fill up, that is one
    running sum: those below the final level are full, the others get their
    weight times the level.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1))
    weighted = weighted.withColumn("room", F.col("source_size") * float(most_copies))
    order = Window.orderBy(F.col("room") / F.col("weight"), "source")
    upto, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled, lighter = F.coalesce(F.sum("room").over(upto), F.lit(0.0)), F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    total = F.sum("source_size").over(everything) * share
    level = (total - filled) / (F.sum("weight").over(everything) - lighter)
    ratio = F.col("room") / F.col("weight")
    stops = weighted.withColumn("stop", F.when(level <= ratio, F.struct(ratio.alias("ratio"), filled.alias("filled"), level.alias("level"))))
    final = F.min("stop").over(everything)["level"]  # the first source that isn't full, in that order
    return stops.withColumn("level", final).select(
        "source", "source_size", place.alias("source_no"), F.least("room", F.coalesce(F.col("level") * F.col("weight"), "room")).alias("target")
    )


def expected_copies(classes: DataFrame, most_copies: int) -> DataFrame:
    """Copies to expect of documents in each row of ``classes(source_no, weight, words, target)``.

    They are in proportion to ``weight`` within a source, up to ``most_copies``, and
    make up the target. Classes fill up in the order of their weights, as
    sources do in :func:`source_targets`.
    """
    source = Window.partitionBy("source_no")
    lighter = source.orderBy(F.desc("weight")).rowsBetween(Window.unboundedPreceding, -1)
    parts = F.col("weight") * F.col("words")
    full, before = F.coalesce(F.sum("words").over(lighter), F.lit(0)) * most_copies, F.coalesce(F.sum(parts).over(lighter), F.lit(0.0))
    level = (F.col("target") - full) / (F.sum(parts).over(source) - before)
    levels = classes.withColumn("stop", F.when(level * F.col("weight") < most_copies, F.struct(-F.col("weight"), level.alias("level"))))
    copies = F.least(F.lit(float(most_copies)), F.coalesce(F.min("stop").over(source)["level"] * F.col("weight"), F.lit(float(most_copies))))
    return levels.select("source_no", "weight", F.greatest(copies, F.lit(0.0)).alias("expected"))


def _fitting(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """The first of each source's rows, in rank order, whose sizes sum to at most its gap.

    Sums are taken over ranges of ranks first, so only the rows of the range
    in which a source's gap closes are put in order.
    """
    fitting = rows.join(gaps, "source_no").where("size <= gap")
    ranges = fitting.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored(ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))))
    ranged = fitting.join(ranges, ["source_no", "range"]).where("before < gap")
    upto = Window.partitionBy("source_no").orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, 0)
    closing = ranged.where("before + words > gap").withColumn("reached", F.col("before") + F.sum("size").over(upto)).where("reached <= gap")
    return ranged.where("before + words <= gap").select("key", "source_no", "size").union(closing.select("key", "source_no", "size"))


def draw(rows: DataFrame, gaps: DataFrame, tolerance: float) -> DataFrame:
    """Keys of ``rows(key, source_no, size, rank, range)`` that fill ``gaps(source_no, gap, target)``.

    Rows are taken in rank order; later ones that still fit follow, until a gap
    is within the tolerance or no row fits. In the end one row more is
    taken where it brings the sum nearer to the target.
    """
    taken, gaps = [], stored(gaps)
    while True:
        gaps = gaps.where(F.col("gap") > tolerance * F.col("target"))
        more = stored(_fitting(rows, gaps.select("source_no", "gap")))
        used = more.groupBy("source_no").agg(F.sum("size").alias("used"))
        left = stored(gaps.join(used, "source_no", "left").select("source_no", (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap"), "target", F.col("used").isNotNull().alias("moved")))
        near = left.where(F.col("gap") > tolerance * F.col("target")).select("source_no", "gap")
        rows = stored(rows.join(near, "source_no").where("size < 2 * gap").drop("gap").join(more.select("key"), "key", "left_anti"))
        taken.append(more.select("key"))
        if left.where("moved").isEmpty():
            break
        gaps = left.drop("moved")
    nearest = rows.join(near, "source_no").groupBy("source_no").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "rank", "key")).alias("best"))
    return reduce(DataFrame.union, taken).union(nearest.select("best.key"))


def draw_key(id_column: str, text_column: str, source_column: str) -> Column:
    """What tells documents apart: rows alike in id, text and source are drawn as one."""
    return F.xxhash64(*(F.col(f"`{c}`").cast("string") for c in (id_column, text_column, source_column)))


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 0,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", tolerance: float = 0.001,
) -> DataFrame:
    """Number of copies of each document in a mixture of sources.

    Returns per row ``doc_id, size`` (words between ASCII white space; null: 0),
    ``source_size, target, copies, key`` (of :func:`draw_key`). Documents without a
    source form a source of their own. A source meets its target within the
    ``tolerance``, or as nearly as one document more or less allows. The
    choice depends only on ``seed`` and the documents. An empty table gives no
    rows. Other columns are ignored.
    """
    words = F.coalesce(F.expr(f"regexp_count(`{text_column}`, '[^\\\\x20\\\\x09-\\\\x0D]+')"), F.lit(0)).cast("long")
    sized = stored(docs.select(
        F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{source_column}`").cast("string").alias("source"), words.alias("size"),
        draw_key(id_column, text_column, source_column).alias("key"),
    )).withColumn("weight", F.pow(F.lit(2.0), -F.floor(4 * F.log2(F.col("size") + 1)) / 8))  # about one over the root of the size
    classes = stored(sized.groupBy("source", "weight").agg(F.sum("size").alias("words")))
    targets = stored(source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies))
    of_source = F.col("source").eqNullSafe(F.col("of"))
    shares = classes.join(targets.withColumnRenamed("source", "of"), of_source)
    expected = expected_copies(shares.where("words > 0"), most_copies)
    shares = stored(shares.join(expected, ["source_no", "weight"], "left").select(
        "of", F.col("weight").alias("class"), "source_no", "source_size", "target", "words", F.coalesce("expected", F.lit(0.0)).alias("expected")
    ))
    joined = sized.join(shares, of_source & (F.col("weight") == F.col("class"))).withColumn("sure", F.floor("expected"))

    u, chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + 0.5) / float(1 << 53), F.col("expected") - F.col("sure")
    rank = (u / (1 - u)) / (chance / (1 - chance))
    rows = joined.where((chance > 0) & (F.col("size") > 0)).groupBy("key", "source_no").agg(F.sum("size").alias("size"), F.first(rank).alias("rank"))
    rows = stored(rows.withColumn("range", F.floor(RANGES * F.col("rank") / (1 + F.col("rank")))))
    gaps = shares.groupBy("source_no").agg(F.first("target").alias("target"), F.sum(F.floor("expected") * F.col("words")).alias("sure"))
    drawn = draw(rows, gaps.select("source_no", (F.col("target") - F.col("sure")).alias("gap"), "target"), tolerance)
    out = joined.join(stored(drawn).withColumn("more", F.lit(1)), "key", "left")
    return out.select("doc_id", "size", "source_size", "target", (F.col("sure") + F.coalesce("more", F.lit(0))).cast("long").alias("copies"), "key")
