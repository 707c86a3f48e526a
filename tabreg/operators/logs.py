"""Trainer logs: clean learning curves, per-run summaries, CV comparisons.

Restarted runs log a stretch of iterations again as identical rows, so the
log is reduced to one row per (run, metric set, iteration) with a partial
aggregate.  Curves use a running-minimum window partitioned by run and
metric set; a run's log is bounded by its iteration count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.numbers import nan_to_null

LOG_KEY = ["run_id", "metric_set", "iteration"]


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per (run_id, metric_set, iteration), NaN rmse as NULL.

    Rows repeated by a restart are identical copies, so ``distinct`` removes them.
    """
    return log.distinct().withColumn("rmse", nan_to_null(F.col("rmse")))


def learning_curves(log: DataFrame) -> DataFrame:
    """rmse and best-so-far rmse per iteration of each run and metric set."""
    w = Window.partitionBy("run_id", "metric_set").orderBy("iteration").rowsBetween(Window.unboundedPreceding, 0)
    d = dedup_log(log)
    return d.select(
        "run_id", "metric_set", "iteration", "rmse", F.min("rmse").over(w).alias("best_so_far"), "passed_ms"
    )


def run_summary(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Completion, final and best losses, timing and restarts per run."""
    raw = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("__raw"),
        F.max("passed_ms").alias("total_ms"),
    )
    d = dedup_log(log)
    learn = F.col("metric_set") == "learn"
    test_ok = (F.col("metric_set") == "test") & F.col("rmse").isNotNull()
    per_run = d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("__distinct"),
        F.count_distinct(F.when(learn, F.col("iteration"))).cast("int").alias("logged_iterations"),
        F.max_by(F.when(learn, F.col("rmse")), F.when(learn, F.col("iteration"))).alias("final_learn_rmse"),
        F.min_by(
            F.when(test_ok, F.struct(F.col("rmse"), F.col("iteration"))),
            F.when(test_ok, F.struct(F.col("rmse"), F.col("iteration"))),
        ).alias("__best"),
    )
    stats = raw.join(per_run, "run_id")
    out = runs.join(stats, "run_id", "left")
    logged = F.coalesce(F.col("logged_iterations"), F.lit(0))
    return out.select(
        "run_id",
        "family",
        "iterations",
        logged.alias("logged_iterations"),
        (logged == F.col("iterations")).alias("completed"),
        "final_learn_rmse",
        F.col("__best.rmse").alias("best_test_rmse"),
        F.col("__best.iteration").alias("best_test_iteration"),
        F.coalesce(F.col("__raw") > F.col("__distinct"), F.lit(False)).alias("restarted"),
        F.col("total_ms").cast("bigint").alias("total_ms"),
        F.when(logged > 0, F.col("total_ms") / logged).alias("ms_per_iteration"),
    )


def cv_scores(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Mean and best final held-out rmse of each grid configuration over its folds."""
    cv_runs = runs.where(F.col("cv_fold").isNotNull() & F.col("has_test_set"))
    d = dedup_log(log).where(F.col("metric_set") == "test")
    final = d.groupBy("run_id").agg(F.max_by("rmse", "iteration").alias("score"))
    scored = cv_runs.join(final, "run_id").where(F.col("score").isNotNull())
    config = ["family", "label_column", "iterations", "depth", "learning_rate"]
    agg = scored.groupBy(*config).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.count_distinct("cv_fold").cast("bigint").alias("n_folds"),
        F.avg("score").alias("mean_rmse"),
        F.min("score").alias("min_rmse"),
    )
    w = Window.partitionBy("label_column").orderBy(
        F.col("mean_rmse").asc(), F.col("iterations").asc(), F.col("depth").asc(), F.col("learning_rate").asc_nulls_first()
    )
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))
