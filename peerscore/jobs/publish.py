"""Jobs that check, store and publish the models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit
from ..operators import labels as lb
from ..schemas import MODEL_ALL, MODEL_FACT, MODEL_PARSED, MODEL_RATINGS
from ..sources import publish as pub
from .common import fact_table, materialize, parsed_logs, raw_logs, read_table, work_root

PUBLISH_FILTER = [
    [("matches_played", ">=", 30), ("save_pct", ">", 70)],
    [("team", "==", "Brook & Vale")],
    [("goalkeeper", "in", ["tavoren_kaldermann"])],
]


def _published(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    fact = fact_table(spark, data_dir)
    return {MODEL_FACT: fact, MODEL_RATINGS: ratings_table_from(fact)}


def ratings_table_from(fact: DataFrame) -> DataFrame:
    from ..plans.ratings import ratings

    return ratings(fact)


def model_checks(raw: DataFrame, parsed: DataFrame, fact: DataFrame, ratings: DataFrame) -> DataFrame:
    return audit.not_null_audit([
        (raw, MODEL_ALL, ["source_table"]),
        (parsed, MODEL_PARSED, ["source_table", "goalkeeper", "season"]),
        (fact, MODEL_FACT, ["goalkeeper", "team"]),
        (ratings, MODEL_RATINGS, ["goalkeeper", "team"]),
    ])


def not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight not-null checks over the four models; any failure is an error."""
    raw = raw_logs(spark, data_dir)
    parsed = parsed_logs(spark, data_dir)
    fact = fact_table(spark, data_dir)
    return audit.require_passing(materialize(spark, model_checks(raw, parsed, fact, ratings_table_from(fact)), "checks"))


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per loaded source and per exported table."""
    raw = raw_logs(spark, data_dir)
    fact = fact_table(spark, data_dir)
    exported = [
        (MODEL_FACT, fact.count()),
        (MODEL_RATINGS, ratings_table_from(fact).count()),
    ]
    exp = spark.createDataFrame(
        [("export", n, c) for n, c in exported], "scope string, name string, row_count bigint"
    )
    return audit.rows_per_source(raw).unionByName(exp)


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the two marts to Parquet and report rows written per table."""
    out = work_root(spark) + "/public"
    return pub.export_tables(spark, _published(spark, data_dir), out)


def parquet_filtered_scan(spark: SparkSession, data_dir: str, filters=None) -> DataFrame:
    """Read the published fact table back with an OR-of-AND-groups filter."""
    out = work_root(spark) + "/public"
    pub.export_tables(spark, {MODEL_FACT: fact_table(spark, data_dir)}, out)
    chosen = PUBLISH_FILTER if filters is None else filters
    return pub.read_filtered(spark, f"{out}/{MODEL_FACT}.parquet", chosen)


def snapshot_publish(spark: SparkSession, data_dir: str, published_at: datetime | None = None) -> DataFrame:
    """Publish the marts as a timestamped history version and the latest copy."""
    when = published_at or datetime.now(timezone.utc)
    return pub.publish_snapshot(spark, _published(spark, data_dir), work_root(spark), when)


def snapshot_as_of(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    """The history object of each published file that was current at ``at``."""
    when = at or datetime(2026, 6, 1, tzinfo=timezone.utc)
    return pub.as_of_history(read_table(spark, data_dir, "remote_objects"), when)


def materialize_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging models as views and store the marts as tables."""
    root = work_root(spark)
    raw = raw_logs(spark, data_dir)
    parsed = parsed_logs(spark, data_dir)
    raw.createOrReplaceTempView(MODEL_ALL)
    parsed.createOrReplaceTempView(MODEL_PARSED)
    rows = [
        (MODEL_ALL, "view", spark.table(MODEL_ALL).count()),
        (MODEL_PARSED, "view", spark.table(MODEL_PARSED).count()),
    ]
    for name, df in _published(spark, data_dir).items():
        path = f"{root}/models/{name}"
        n = pub.write_counted(df, path)
        spark.read.parquet(path).createOrReplaceTempView(name)
        rows.append((name, "table", n))
    return spark.createDataFrame(rows, "model string, kind string, row_count bigint")


EXPLORE_SQL = """
SELECT goalkeeper, season, count(*) AS appearances, sum(gk_saves) AS saves
FROM stg_matchlogs__parsed
WHERE competition = ? AND minutes_played >= ?
GROUP BY goalkeeper, season
"""


def sql_query(spark: SparkSession, data_dir: str, sql: str = EXPLORE_SQL, args=("Premier League", 1)) -> DataFrame:
    """Ad hoc SQL with positional parameters over the registered models."""
    parsed_logs(spark, data_dir).createOrReplaceTempView(MODEL_PARSED)
    raw_logs(spark, data_dir).createOrReplaceTempView(MODEL_ALL)
    fact = fact_table(spark, data_dir)
    fact.createOrReplaceTempView(MODEL_FACT)
    ratings_table_from(fact).createOrReplaceTempView(MODEL_RATINGS)
    return spark.sql(sql, args=list(args))


def label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name and description of each fact column from the dictionary.

    The fact table is also stored with each label and description as column
    metadata (``labelled_fact/``), which Parquet keeps.
    """
    docs = read_table(spark, data_dir, "column_docs")
    fact = fact_table(spark, data_dir)
    labels = lb.label_map(docs, MODEL_FACT, fact.columns)
    lb.with_column_metadata(fact, labels).write.parquet(work_root(spark) + "/labelled_fact")
    return lb.display_names(lb.model_dictionary(docs, [(MODEL_FACT, fact.columns)]))


def column_dictionary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of the published models, also written as JSON and as metadata.

    The dictionary goes to ``public/table_metadata.json`` (JSON lines) beside
    the published tables, and each table is written with its labels and
    descriptions as column metadata.
    """
    docs = read_table(spark, data_dir, "column_docs")
    out = work_root(spark) + "/public"
    tables = _published(spark, data_dir)
    models = [(name, df.columns) for name, df in tables.items()]
    dictionary = lb.model_dictionary(docs, models).persist()
    dictionary.coalesce(1).write.mode("errorifexists").json(f"{out}/table_metadata.json")
    for name, df in tables.items():
        labels = lb.label_map(docs, name, df.columns)
        lb.with_column_metadata(df, labels).write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    return dictionary
