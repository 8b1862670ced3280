"""Exact nearest neighbours of profiles, without comparing every two of them.

Space is cut into boxes that hold about equally many profiles. The nearest ones
in its own box give each profile a reach, and only boxes within that reach can
hold nearer ones. Equal profiles are one point, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import stored

BOX = 2000
MOST_CUTS = 12
SAMPLE = 50_000
DIGITS = 6


class Boxes:
    """Boxes from cutting a sample at its medians, ``depth`` times. The sample decides only how even they are."""

    def __init__(self, sample: np.ndarray, depth: int):
        axes, self.depth = sample.shape[1], depth
        self.axis, self.cut = np.zeros((1 << depth) - 1, int), np.zeros((1 << depth) - 1)
        self.low, self.high = np.full((1, axes), -np.inf), np.full((1, axes), np.inf)
        parts = [sample]
        for level in range(depth):
            nodes, halves = range((1 << level) - 1, (2 << level) - 1), []
            self.low, self.high = np.repeat(self.low, 2, axis=0), np.repeat(self.high, 2, axis=0)
            for i, (node, part) in enumerate(zip(nodes, parts)):
                if len(part):
                    self.axis[node] = np.ptp(part, axis=0).argmax()
                    self.cut[node] = np.median(part[:, self.axis[node]])
                above = part[:, self.axis[node]] > self.cut[node]
                halves += [part[~above], part[above]]
                self.high[2 * i, self.axis[node]] = self.low[2 * i + 1, self.axis[node]] = self.cut[node]
            parts = halves

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - ((1 << self.depth) - 1)

    def within(self, point: np.ndarray, reach: float) -> np.ndarray:
        """Boxes with a place at most ``reach`` from the point."""
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero(np.sqrt((outside**2).sum(axis=1)) <= reach)


def _matrix(profiles: pd.Series) -> np.ndarray:
    return np.stack(profiles.to_list()).astype(float)


def _nearest(queries: pd.DataFrame, points: pd.DataFrame, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of queries, of their ``k`` nearest other points, and the distances. Points are in the order of names."""
    q, p = _matrix(queries["profile"]), _matrix(points["profile"])
    own = queries["name"].to_numpy()[:, None] == points["name"].to_numpy()
    for start in range(0, len(q), max(1, 2_000_000 // len(p))):
        rows = slice(start, start + max(1, 2_000_000 // len(p)))
        square = sum((q[rows, None, axis] - p[None, :, axis]) ** 2 for axis in range(q.shape[1]))
        distance = np.where(own[rows], np.inf, np.round(np.sqrt(square), DIGITS))
        best = np.argsort(distance, axis=1, kind="stable")[:, :k]
        yield np.arange(start, start + len(best)), best, np.take_along_axis(distance, best, axis=1)


def nearest(entities: DataFrame, name: str, metrics: list[str], k: int) -> DataFrame:
    """The ``k`` other entities with the most similar values of ``metrics``.

    Returns ``name, place, neighbour, distance``: the Euclidean distance, rounded
    to 6 digits, with ties in the order of names. An entity without a name or
    without one of the values has no neighbours and is none. Names are distinct.
    """
    complete = entities.dropna(subset=[name, *metrics])
    named = stored(complete.select(F.col(name).cast("string").alias("name"), F.array(*((F.col(m).cast("double") + 0.0) for m in metrics)).alias("profile")))
    first = F.row_number().over(Window.partitionBy("profile").orderBy("name"))
    some = named.withColumn("place", first).where(F.col("place") <= k + 1)  # of equal profiles, these are all that can be needed
    points = some.groupBy("profile").agg(F.sort_array(F.collect_list("name")).alias("names")).select(F.col("names")[0].alias("name"), "profile", "names")
    points = stored(points)
    count = points.count()
    if not count:
        return entities.sparkSession.createDataFrame([], "name string, place int, neighbour string, distance double").withColumnRenamed("name", name)
    sample = points.select("profile").sample(min(1.0, 2 * SAMPLE / count), seed=1).limit(SAMPLE).toPandas()["profile"]
    depth = min(MOST_CUTS, max(0, int(np.ceil(np.log2(count / BOX))))) if len(sample) else 0
    boxes = Boxes(_matrix(sample) if len(sample) else np.zeros((0, len(metrics))), depth)

    def boxed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(box=boxes.of(_matrix(rows["profile"])))

    def visits(box: pd.DataFrame) -> pd.DataFrame:
        reach = np.full(len(box), np.inf)
        for rows, _, distance in _nearest(box, box, k):
            if distance.shape[1] == k:
                reach[rows] = distance[:, -1] + 10.0**-DIGITS
        visited = [boxes.within(p, r) for p, r in zip(_matrix(box["profile"]), reach)]
        return box[["name", "profile"]].assign(box=visited).explode("box").astype({"box": "int64"})

    def met(queries: pd.DataFrame, box: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"name": [], "near": [], "distance": []})]
        if len(queries) and len(box):
            box = box.sort_values("name")
            names, near = queries["name"].to_numpy(), box["name"].to_numpy()
            for rows, best, distance in _nearest(queries, box, k):
                pairs = pd.DataFrame({"name": np.repeat(names[rows], best.shape[1]), "near": near[best.ravel()], "distance": distance.ravel()})
                found.append(pairs[np.isfinite(pairs["distance"])])
        return pd.concat(found)

    in_boxes = stored(points.select("name", "profile").mapInPandas(boxed, "name string, profile array<double>, box long"))
    queries = in_boxes.groupBy("box").applyInPandas(visits, "name string, profile array<double>, box long")
    pairs = queries.groupBy("box").cogroup(in_boxes.groupBy("box")).applyInPandas(met, "name string, near string, distance double")
    order = Window.partitionBy("name").orderBy("distance", "near")
    near = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("name", "near", "distance")
    near = near.union(points.select("name", "name", F.lit(0.0)))
    listed = near.join(points.select(F.col("name").alias("near"), "names"), "near").select("name", F.explode("names").alias("neighbour"), "distance")
    lists = listed.groupBy("name").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "neighbour"))), 1, k + 1).alias("near"))
    of_profile = points.select(F.col("name").alias("first"), "profile").join(lists.withColumnRenamed("name", "first"), "first")
    others = F.slice(F.filter("near", lambda n: n["neighbour"] != F.col("name")), 1, k)
    placed = named.join(of_profile, "profile").select("name", F.posexplode(others).alias("place", "other"))
    return placed.select(F.col("name").alias(name), (F.col("place") + 1).alias("place"), "other.neighbour", "other.distance")
