"""Sharding along a Hilbert curve, so that filters on several columns prune files.

Each metadata column is one dimension, cut into cells that hold about equally
many rows. Rows are sorted by the place of their cell on a Hilbert curve,
which passes from each cell to a neighbouring one, and the sorted rows are cut
into runs. The rows of a run, and of each file within it, are alike in every
dimension: the least and greatest values in a file's footer are close
together, whichever of the columns a reader filters on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import in_order


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point whose coordinates have ``bits`` bits.

    J. Skilling, "Programming the Hilbert curve" (2004): undo the turns of the
    finer levels from the highest bit down, Gray-encode, interleave the bits.
    """
    n = len(cells)
    turns = [F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(n)]

    def turn(point: Column, step: Column) -> Column:
        here, low = F.get(point, step["axis"]), step["bit"] - 1
        is_set = here.bitwiseAND(step["bit"]) != 0
        change = F.when(is_set, low).otherwise(F.get(point, F.lit(0)).bitwiseXOR(here).bitwiseAND(low))
        return F.transform(point, lambda x, i: F.when((i == 0) | ((i == step["axis"]) & ~is_set), x.bitwiseXOR(change)).otherwise(x))

    def interleave(point: Column) -> Column:
        gray = [reduce(Column.bitwiseXOR, [point[j] for j in range(i + 1)]) for i in range(n)]
        flips = [F.when(gray[-1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0) for b in range(1, bits)]
        flip = reduce(Column.bitwiseXOR, flips, F.lit(0))
        placed = [F.shiftleft(F.shiftright(g.bitwiseXOR(flip), b).bitwiseAND(1).cast("long"), b * n + n - 1 - i) for i, g in enumerate(gray) for b in range(bits)]
        return reduce(Column.bitwiseOR, placed)

    point = F.array(*(c.cast("int") for c in cells))
    return F.aggregate(F.array(*turns), point, turn, interleave) if turns else F.transform(F.array(point), interleave)[0]


def _cuts(docs: DataFrame, column: str, cells: int) -> list:
    """For each cell but the first the least value in it or, if a frequent value before it takes its place, in the next one.

    Cells hold about equally many rows.
    """
    values = docs.select(F.col(f"`{column}`").alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("rows"))
    least = in_order(values, ["value"], "rows").groupBy(F.expr(f"_before * {cells} div _total").alias("cell")).agg(F.min("value").alias("value"))
    cuts, filled = [], 0
    for cell, value in sorted(least.where("cell > 0").collect()):  # fewer than ``cells`` rows
        cuts += [value] * (cell - filled)
        filled = cell
    return cuts


def _cell(value: Column, cuts: list) -> Column:
    """Number of cuts up to the value; 0 for null."""
    upto = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value)) if cuts else F.lit(0)
    return F.when(value.isNull(), 0).otherwise(upto)


def shard(docs: DataFrame, dimensions: list[str], shards: int, id_column: str = "doc_id", bits: int = 6) -> DataFrame:
    """``docs`` with the ``shard`` (from 0) of each row and its ``slot`` in there (from 0, without gaps).

    Shards differ by one row at most. ``dimensions`` are columns of any type that
    can be sorted; a null lies in the first cell. Rows of one cell are in the
    order of their ids, rows that repeat an id side by side. With fewer rows than
    shards some shards stay empty, and an empty table gives no rows. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    cells = [_cell(F.col(f"`{name}`"), _cuts(docs, name, 1 << bits)) for name in dimensions]
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    rows = in_order(docs.select(hilbert_index(cells, bits).alias("place"), F.col(f"`{id_column}`").alias("id"), whole), ["place", "id"])
    number = F.expr(f"_before * {shards} div _total")
    first = F.expr(f"(shard * _total + {shards} - 1) div {shards}")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.withColumn("shard", number).select(*kept, F.col("shard").cast("int").alias("shard"), (F.col("_before") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`shard` as Parquet, a folder per shard, each file in the order of slots."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
