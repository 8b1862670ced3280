"""Shared readers and model builders used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.fact import performance_fact
from ..plans.matchlogs import parse
from ..plans.ratings import ratings
from ..sources.log_lines import load_raw
from ..storage import run_folder, stored


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw(read_table(spark, data_dir, "log_lines"))


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(raw_logs(spark, data_dir))


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table, materialised once per call.

    Every rating step reads the fact several times (statistics, ranks,
    scores). It is written once as Parquet below the shared checkpoint
    folder and read back: one job, lineage cut back to the raw lines, and
    the stored files survive the loss of an executor.
    """
    return materialize(spark, performance_fact(parsed_logs(spark, data_dir)), "fact")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once as Parquet in the shared folder."""
    return stored(df)


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings(fact_table(spark, data_dir))


def work_root(spark: SparkSession) -> str:
    """A fresh folder for this run's outputs, in the cluster's shared folder."""
    return run_folder(spark)
