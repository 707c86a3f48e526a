"""Jobs over the trainer's run table and per-iteration logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.operators import logs
from tabreg.sources.tables import read_table


def training_log_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learning curves without restart repeats, with best-so-far loss."""
    return logs.learning_curves(read_table(spark, base_dir, "training_log"))


def training_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion, losses and timing per training run."""
    return logs.run_summary(read_table(spark, base_dir, "training_runs"), read_table(spark, base_dir, "training_log"))


def cv_scores_from_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid configurations compared by mean final held-out rmse over folds."""
    return logs.cv_scores(read_table(spark, base_dir, "training_runs"), read_table(spark, base_dir, "training_log"))
