"""Data checks: not-null audits and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class AuditFailed(RuntimeError):
    """Raised when a data check finds failing rows."""


def not_null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """(model, column_name, failures) for each column, in one pass over df."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(model).alias("model"),
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("bigint").alias("failures"),
                    )
                    for c in columns
                ]
            )
        )
    )


def not_null_audit(checks: list[tuple[DataFrame, str, list[str]]]) -> DataFrame:
    out = None
    for df, model, cols in checks:
        part = not_null_counts(df, model, cols)
        out = part if out is None else out.unionByName(part)
    return out


def require_passing(audit: DataFrame) -> DataFrame:
    """Fail the build when any check has failures; return the audit otherwise."""
    bad = audit.where(F.col("failures") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['model']}.{r['column_name']}={r['failures']}" for r in bad)
        raise AuditFailed(f"not-null checks failed: {detail}")
    return audit


def write_without_nulls(df: DataFrame, path: str, model: str, columns: list[str]) -> None:
    """Write Parquet and fail if a column has NULLs, counted during the write."""
    seen = Observation()
    df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).write.parquet(path)
    bad = {c: n for c, n in seen.get.items() if n}
    if bad:
        raise AuditFailed(f"not-null checks failed in {model}: {bad}")


def rows_per_source(raw: DataFrame, column: str = "source_table") -> DataFrame:
    return raw.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("source").alias("scope"), F.col(column).alias("name"), "row_count"
    )
