"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links(a, b)``.

    Returns ``(id, component)`` for every node that has a link to another
    node. Rows with a null end or equal ends are no links. Alternates two
    steps until nothing changes: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. The number of steps grows
    with the logarithm of the longest path, and each step only takes minima
    per node, which Spark combines before the shuffle.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = stored(small.select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct())
