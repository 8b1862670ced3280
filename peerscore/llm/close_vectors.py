"""Near-duplicate embeddings by an exact range join in metric space.

Unit vectors of cosine c are sqrt(2 - 2c) apart, so the threshold is a
distance. Every vector belongs to the cell of its nearest pivot, and is copied
into each other cell that its distance doesn't rule out: by the triangle
inequality, a neighbour within r of the cell's border lies in it only if the
vector itself is no further than r from that border. Cells are then joined one
by one, and large ones in blocks, so a task holds two blocks at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import stored
from .components import components

BLOCK = 4096
MOST_PIVOTS = 256
SLACK = 1e-6


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1 in double precision; null for those without a direction."""
    for batch in batches:
        units = []
        for vector in batch.column(2):
            values = np.array(vector.as_py() or [], dtype=object)
            unit = None
            if len(values) and not any(v is None for v in values):
                values = values.astype(np.float64)
                with np.errstate(all="ignore"):
                    values = values / np.abs(values).max()
                    values = values / np.sqrt(values @ values)
                unit = values.tobytes() if np.isfinite(values).all() else None
            units.append(unit)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary())], ["id", "label", "unit"])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _cells(pivots: dict[int, np.ndarray], radius: float):
    """The cell of each vector (``home``) and the cells it must be copied to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cells, home = [], [], []
            widths = np.array([len(v.as_buffer()) // 8 for v in batch.column(2)], np.int64)
            for width in np.unique(widths):
                at, points = np.flatnonzero(widths == width), pivots.get(int(width), np.eye(1, int(width)))
                cosine = _matrix(pd.Series([batch.column(2)[int(i)].as_py() for i in at])) @ points.T
                own = cosine.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * points @ points.T, 0))[own]
                near = cosine.max(axis=1)[:, None] - cosine <= (radius + SLACK) * apart + SLACK  # distance to the border
                near[np.arange(len(at)), own] = True
                i, cell = np.nonzero(near)
                rows.append(at[i]), cells.append(cell), home.append(cell == own[i])
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(at) for k in range(4)), pa.array(np.concatenate(cells)), pa.array(np.concatenate(home))],
                    ["id", "label", "unit", "copies", "cell", "home"],
                )

    return run


def _smallest(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix, the smallest id that its links reach."""
    most = np.iinfo(np.int64).max
    while True:
        first = np.minimum(rows, np.where(linked, columns[None, :], most).min(axis=1))
        second = np.minimum(columns, np.where(linked, first[:, None], most).min(axis=0))
        if (first == rows).all() and (second == columns).all():
            return first, second
        rows, columns = first, second


def _join_blocks(cosine: float):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        """Links of the home vectors of one block with the vectors of another."""
        found = []
        for _, same in block.groupby(block["unit"].str.len()):
            left, right = same[same["side"] == 0], same[same["side"] == 1]
            if left.empty or right.empty:
                continue
            ids, copies, vectors = right["id"].to_numpy(), right["copies"].to_numpy(), _matrix(right["unit"])
            for start in range(0, len(left), 512):
                part = left.iloc[start : start + 512]
                own = part["id"].to_numpy()
                linked = (_matrix(part["unit"]) @ vectors.T >= cosine) & (own[:, None] != ids[None, :])
                column = np.flatnonzero(linked.any(axis=0))
                if len(column):
                    firsts, seconds = _smallest(linked[:, column], own, ids[column])
                    found.append(pd.DataFrame({"id": own, "other": firsts, "n": linked @ copies}))
                    found.append(pd.DataFrame({"id": ids[column], "other": seconds, "n": 0}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "other": [], "n": []}, dtype="int64")

    return run


def close_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``cosine``.

    Returns per row ``vec_id, n_links, component_id, kept``: the number of other
    vectors linked directly, the smallest id reachable over links, and whether
    the row bears it. Vectors that are null, empty, zero or have a null or
    non-finite component, and those without a label, link with nothing; nor do
    vectors of different lengths. Equal vectors are joined once and counted as
    often as they occur. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).cast("array<double>").alias("v"))
    units = stored(rows.mapInArrow(_unit, "id long, label string, unit binary"))
    classes = stored(units.where("label is not null and unit is not null").groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "label", "unit", "copies"))

    # pivots: vectors picked by hash, more of them for more vectors, at most 256 for each vector length
    sizes = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    wanted = int(min(MOST_PIVOTS, max(1, sizes // BLOCK)))
    widths = [r[0] for r in classes.select(F.length("unit").alias("w")).distinct().collect()]
    pivots = {}
    for width in widths:
        picked = classes.where(F.length("unit") == width).orderBy(F.xxhash64("unit")).limit(wanted).select("unit").distinct().collect()
        pivots[width // 8] = np.array([np.frombuffer(r[0], np.float64) for r in picked])
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    celled = stored(classes.mapInArrow(_cells(pivots, radius), "id long, label string, unit binary, copies long, cell long, home boolean"))
    blocks = celled.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = celled.join(blocks, ["label", "cell"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    keep = ["label", "cell", "id", "unit", "copies"]
    left = dealt.where("home").select(*keep, F.lit(0).alias("side"), F.col("own").alias("i"), every.alias("j"))
    right = dealt.select(*keep, F.lit(1).alias("side"), F.col("own").alias("j"), every.alias("i"))
    links = stored(left.unionByName(right).groupBy("label", "cell", "i", "j").applyInPandas(_join_blocks(cosine), "id long, other long, n long"))

    counted = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    of_class = reduce(lambda a, b: a.join(b, "id", "left"), (classes, counted, groups)).select(
        "label", "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = units.join(of_class, ["label", "unit"]).select("id", "n_links", "component_id")
    alone = units.where("label is null or unit is null").select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
