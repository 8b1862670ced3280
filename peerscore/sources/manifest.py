"""Player manifests as JSON arrays, written and read in parallel.

Each output file is one JSON array of objects, one file per partition, so
no step gathers the whole manifest into a single task. Reading uses
``multiLine`` with a declared all-string schema.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_COLUMNS = ["player_id", "player_slug", "player_url", "matchlogs_url", "last_scraped_date"]
MANIFEST_SCHEMA = ", ".join(f"{c} string" for c in MANIFEST_COLUMNS)


def _as_arrays(batches):
    """Wrap one partition's JSON objects in '[', ',' and ']' lines."""
    first = True
    for batch in batches:
        values = batch.column("value").to_pylist()
        lines = []
        for v in values:
            lines.append(("[" if first else ",") + v)
            first = False
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=["value"])
    if not first:
        yield pa.RecordBatch.from_arrays([pa.array(["]"], pa.string())], names=["value"])


def write_json_arrays(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write rows as JSON arrays (NULL fields are left out of each object)."""
    cols = columns or df.columns
    objs = df.select(F.to_json(F.struct(*cols)).alias("value"))
    objs.mapInArrow(_as_arrays, "value string").write.mode("errorifexists").text(path)


def read_json_arrays(spark: SparkSession, path: str, schema: str = MANIFEST_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).json(path, multiLine=True)
