"""Jobs that tell how far the ratings can be trusted: chance, choice of weights, data faults."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import with_rank
from ..operators.scoring import weighted_sum
from ..plans.fact import appearances, performance_fact
from ..plans.ratings import rated_entities, z_scores
from ..preset import GOALKEEPER
from ..sources import log_lines as ll
from ..storage import stored
from .common import fact_table, parsed_logs, read_table
from .rating import season_ratings

KEY = "goalkeeper"
METRICS = GOALKEEPER.rated_metrics


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst rank of each rated goalkeeper when any of the six weights are doubled."""
    z = stored(z_scores(rated_entities(fact_table(spark, data_dir))).select(KEY, *(f"z_{m}" for m in METRICS)))
    weighted = z.withColumn("doubled", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(METRICS) - 1))))
    times = [F.when(F.col("doubled").bitwiseAND(1 << i) != 0, 2.0).otherwise(1.0) for i in range(len(METRICS))]
    score = weighted_sum([(t * F.col(f"z_{m}"), w) for t, (m, w) in zip(times, GOALKEEPER.weights)])
    ranked = with_rank(stored(weighted.select(KEY, "doubled", score.alias("score"))), "score", "rank", by=["doubled"], descending=True)
    return ranked.groupBy(KEY).agg(F.max(F.when(F.col("doubled") == 0, F.col("rank"))).alias("overall_rank"), F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"))


def metric_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each rated metric between a season and the next, over goalkeepers rated in both."""
    rated = stored(season_ratings(spark, data_dir).select(KEY, "season", *METRICS))
    years = F.split("season", "_")
    following = F.concat_ws("_", (F.get(years, F.lit(0)).cast("int") - 1).cast("string"), (F.get(years, F.lit(1)).cast("int") - 1).cast("string"))
    later = rated.where("season <> ''").select(KEY, following.alias("season"), *(F.col(m).alias(f"next_{m}") for m in METRICS))
    pairs = rated.join(later, [KEY, "season"]).select("season", F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("x"), F.col(f"next_{m}").alias("y")) for m in METRICS))))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))  # corr() fails on equal values
    return pairs.groupBy("season", "metric").agg(F.count_if(both).alias("goalkeepers"), F.when(varies, F.round(correlation, 6)).alias("correlation"))


def metric_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jackknife standard error of each rated metric: how much it moves when one appearance is left out."""
    metrics = [GOALKEEPER.metric(m) for m in METRICS]
    parts = {m.name: (m.num, GOALKEEPER.exposure if m.kind == "rate" else m.den) for m in metrics}
    columns = sorted({c for pair in parts.values() for c in pair})
    apps = stored(appearances(parsed_logs(spark, data_dir)))
    totals = apps.groupBy(KEY).agg(F.count("*").alias("n"), *(e for c in columns for e in (F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}"))))

    def without(c: str) -> Column:
        """The sum over all other appearances; null if none of them has a value."""
        others = F.col(f"n_{c}") - F.col(c).isNotNull().cast("int")
        return F.when(others > 0, F.col(f"sum_{c}") - F.coalesce(c, F.lit(0))).cast("double")

    left_out = {m.name: (without(parts[m.name][0]), without(parts[m.name][1])) for m in metrics}
    values = [F.struct(F.lit(m.name).alias("metric"), (a - b if m.kind == "diff" else F.try_divide(a, b) * m.scale).alias("t")) for m, (a, b) in ((m, left_out[m.name]) for m in metrics)]
    each = apps.join(totals, KEY).select(KEY, "n", F.inline(F.array(*values)))
    spread = each.groupBy(KEY, "metric").agg(F.max("n").alias("matches_played"), F.count("t").alias("known"), F.var_pop("t").alias("variance"))
    error = F.when(F.col("known") == F.col("matches_played"), F.round(F.sqrt((F.col("matches_played") - 1) * F.col("variance")), 6))
    rated = rated_entities(performance_fact(apps)).select(KEY, F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS))))
    return rated.join(spread, [KEY, "metric"]).select(KEY, "metric", "matches_played", "value", error.alias("std_error"))


def percentage_check(spark: SparkSession, data_dir: str, tolerance: float = 0.06) -> DataFrame:
    """Per raw file, how many printed percentages can be checked against their counts, and how many are wrong.

    Wrong ones show values that stand under another column's name.
    """
    lines = read_table(spark, data_dir, "log_lines")
    printed = {
        "gk_save_pct": ("gk_saves", "gk_shots_on_target_against"), "gk_passes_pct_launched": ("gk_passes_completed_launched", "gk_passes_launched"),
        "gk_crosses_stopped_pct": ("gk_crosses_stopped", "gk_crosses"),
    }
    number = lambda c: F.when(F.col(c).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), F.col(c).try_cast("double"))
    wrong = [F.when(number(b) > 0, F.abs(number(p) - 100 * number(a) / number(b)) > tolerance) for p, (a, b) in printed.items()]
    total = lambda columns: F.sum(reduce(Column.__add__, columns)).alias
    counts = ll.header_shift_repair(lines).groupBy("file_path").agg(
        total([w.isNotNull().cast("bigint") for w in wrong])("checks"), total([F.coalesce(w, F.lit(False)).cast("bigint") for w in wrong])("failures")
    )
    files = ll.file_headers(lines).select("file_path")
    return files.join(counts, "file_path", "left").select("file_path", F.coalesce("checks", F.lit(0)).alias("checks"), F.coalesce("failures", F.lit(0)).alias("failures"))
