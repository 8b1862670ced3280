"""Tables kept in the cluster's shared folder between the steps of a job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_own: dict[str, str] = {}
_stored: list[str] = []  # paths of the tables that this process has stored


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Plain local mode may leave it unset and then gets a temporary folder. On
    a cluster executors and driver share no local disk, so it must be set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    return _own.setdefault(spark.sparkContext.applicationId, tempfile.mkdtemp(prefix="peerscore-"))


def run_folder(spark: SparkSession) -> str:
    """A new path in the shared folder, used by nothing else."""
    return f"{shared_folder(spark)}/peerscore-runs/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared folder, and read from there.

    Later steps read only the columns they need, and a lost executor costs
    no recomputation of what came before.
    """
    path = run_folder(df.sparkSession)
    _stored.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the class of its paths."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return paths(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), paths


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes what :func:`stored` writes within the block, once the block has ended."""
    first = len(_stored)
    try:
        yield
    finally:
        for path in _stored[first:]:
            files, of = filesystem(spark, path)
            files.delete(of(path), True)
        del _stored[first:]
