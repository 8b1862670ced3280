"""Column dictionary: labels and descriptions of model columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def model_dictionary(docs: DataFrame, models: list[tuple[str, list[str]]]) -> DataFrame:
    """One row per (model, column) of the given models, in column order.

    ``docs`` is the dictionary table (model, column_name, label,
    description), matched exactly; repeated entries are copies and count
    once. Entries of other models or unknown columns produce nothing.
    """
    spark = docs.sparkSession
    layout = spark.createDataFrame(
        [(m, c, i + 1) for m, cols in models for i, c in enumerate(cols)],
        "model string, column_name string, position int",
    )
    entries = docs.select("model", "column_name", "label", "description").dropDuplicates(
        ["model", "column_name"]
    )
    return layout.join(entries, ["model", "column_name"], "left").select(
        "model", "column_name", "position", "label", "description"
    )


def label_map(docs: DataFrame, model: str, columns: list[str]) -> dict[str, tuple[str | None, str | None]]:
    """column -> (label, description) for one model; one small row per column."""
    rows = model_dictionary(docs, [(model, columns)]).collect()
    return {r["column_name"]: (r["label"], r["description"]) for r in rows}


def display_names(dictionary: DataFrame) -> DataFrame:
    """Display name: the label when present (text unchanged), else the column name."""
    return dictionary.select(
        "position",
        "column_name",
        F.coalesce(F.col("label"), F.col("column_name")).alias("display_name"),
        "description",
    )


def with_column_metadata(df: DataFrame, labels: dict[str, tuple[str | None, str | None]]) -> DataFrame:
    """Attach label and description as column metadata (kept by Parquet)."""
    out = df
    for c in df.columns:
        label, desc = labels.get(c, (None, None))
        meta = {}
        if label is not None:
            meta["label"] = label
        if desc is not None:
            meta["description"] = desc
        if meta:
            out = out.withMetadata(c, meta)
    return out


def rename_to_labels(df: DataFrame, labels: dict[str, tuple[str | None, str | None]]) -> DataFrame:
    """Rename documented columns to their labels; others keep their names."""
    mapping = {c: labels[c][0] for c in df.columns if c in labels and labels[c][0] is not None}
    return df.withColumnsRenamed(mapping)
