"""Size of the batches in which texts and pages go to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Limit batches to 4 MB in this session, unless it has a lower limit.

    A batch is in memory several times, on both sides, so that the default of
    64 MB takes hundreds of megabytes for each core. A longer text is a batch of its own.
    """
    if int(spark.conf.get(_BYTES).rstrip("b")) > TEXT_BYTES:
        spark.conf.set(_BYTES, TEXT_BYTES)
