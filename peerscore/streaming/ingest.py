"""Ingest raw match-log lines continuously as files land.

Landing data holds whole files as line rows (``file_path``, ``line_no``,
``line``); each landing file may carry any number of whole log files, in any
order. A file-source stream picks them up and ``foreachBatch`` stores each
micro-batch:

* the counted lines are appended to ``<table>/lines/batch=<id>``; the write
  overwrites exactly that batch's partition, so replaying a batch after a
  crash gives the same folder, never a duplicate;
* the streaming checkpoint records which landing files are done, so a
  restart resumes after the last committed batch.

The raw table is then read through source replacement: of all stored files
of a source, only the one in the greatest load folder contributes. A newer
file therefore replaces its source whole however late an older folder
lands, and non-CSV files are skipped on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import log_lines as ll

LINE_SCHEMA = "file_path string, line_no int, line string"


def _store_batch(table_path: str, root: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        counted = ll.counted_lines(batch, root).withColumn("batch", F.lit(batch_id))
        (
            counted.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{table_path}/lines")
        )

    return store


def start_ingest(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    root: str = ll.DATASET_ROOT,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; returns the running query."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_path)
    writer = (
        stream.writeStream.foreachBatch(_store_batch(table_path, root))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """All stored lines, without the batch column."""
    return spark.read.schema(LINE_SCHEMA + ", batch long").parquet(f"{table_path}/lines").drop("batch")


def current_raw(spark: SparkSession, table_path: str, root: str = ll.DATASET_ROOT) -> DataFrame:
    """The raw match-log table over everything ingested so far."""
    return ll.load_raw(stored_lines(spark, table_path), root)
