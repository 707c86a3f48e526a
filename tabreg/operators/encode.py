"""Encoding text columns by the mean of the label, without leaking it.

A row's own label must not show in its encoding while a model is fitted and
judged.  So each cross-validation fold gets means of the other folds, and one
more set of means over all rows serves rows from elsewhere.  One number takes
the place of a column of any width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for "no fold held out".
ALL_FOLDS = -1


def mean_encodings(rows: DataFrame, features: list[str], label: str, k: int, fold: str = "fold") -> DataFrame:
    """``held_out_fold``, ``feature``, ``level``, ``fit_rows`` and ``encoding`` from rows with folds 0..k-1.

    An encoding is the level's label sum plus one mean label, over its rows
    plus one.  A null level stands for values without rows and gets the mean.
    Rows have a label and no null text.  Sums per fold are taken first, so
    only one row per level and fold is copied to the other folds.
    """
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("level")) for f in features])
    sums = rows.select(fold, label, F.explode(items).alias("__i")).groupBy(fold, "__i.feature", "__i.level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("total")
    )
    others = F.filter(F.sequence(F.lit(ALL_FOLDS), F.lit(k - 1)), lambda held: held != F.col(fold))
    fitted = sums.withColumn("held_out_fold", F.explode(others)).groupBy("held_out_fold", "feature", "level").agg(F.sum("n").alias("fit_rows"), F.sum("total").alias("total"))
    means = fitted.where(F.col("feature") == features[0]).groupBy("held_out_fold").agg((F.sum("total") / F.sum("fit_rows")).alias("mean"))
    encoding = (F.col("total") + F.col("mean")) / (F.col("fit_rows") + 1)
    known = fitted.join(F.broadcast(means), "held_out_fold").select("held_out_fold", "feature", "level", "fit_rows", encoding.alias("encoding"))
    unseen = means.select(
        "held_out_fold",
        F.explode(F.array(*map(F.lit, features))).alias("feature"),
        F.lit(None).cast("string").alias("level"),
        F.lit(0).cast("bigint").alias("fit_rows"),
        F.col("mean").alias("encoding"),
    )
    return known.unionByName(unseen)


def encode_by_mean(rows: DataFrame, encodings: DataFrame, features: list[str], held_out_fold: int = ALL_FOLDS) -> DataFrame:
    """``rows`` with each text column replaced by its encoding for one held-out fold."""
    chosen = encodings.where(F.col("held_out_fold") == held_out_fold)
    for feature in features:
        own = chosen.where((F.col("feature") == feature) & F.col("level").isNotNull()).select(F.col("level").alias(feature), F.col("encoding").alias("__known"))
        unseen = chosen.where((F.col("feature") == feature) & F.col("level").isNull()).select(F.col("encoding").alias("__unseen"))
        joined = rows.join(own, feature, "left").crossJoin(F.broadcast(unseen))
        rows = joined.withColumn(feature, F.coalesce("__known", "__unseen")).select(rows.columns)
    return rows
