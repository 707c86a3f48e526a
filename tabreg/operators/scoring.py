"""Spark wrappers around compiled tree ensembles.

Feature columns are handed to functions of Arrow batches as one struct column,
numbers as doubles.  ASCII text is cleaned there, other text by built-in
expressions before.  The compiled ensemble travels inside the function; PySpark ships
a large closure as a broadcast variable, and its size is fixed by the model,
not by the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.text import clean_ascii, clean_unless_ascii
from tabreg.operators.trees import TreeEnsemble


#: Most rows that one task explains.
TASK_ROWS = 20_000


def spread(df: DataFrame, keys: list[str], per_core: int = 4) -> DataFrame:
    """Hash-partition rows on ``keys`` into enough tasks for a CPU-heavy Python stage.

    Adaptive execution packs small inputs into few partitions by size; a
    stage whose cost is per row rather than per byte needs the rows spread
    over every core, and in more tasks the more rows there are.  An explicit
    partition count is left as it is by adaptive coalescing.
    """
    n = df.sparkSession.sparkContext.defaultParallelism * per_core
    return df.repartition(max(n, -(-df.count() // TASK_ROWS)), *keys)


def feature_struct(ens: TreeEnsemble, df: DataFrame, clean: bool = True) -> Column:
    """Struct of the ensemble's features: text (NULL as 'Nan') and doubles.

    ``feature_batch`` does the rest of the cleaning.  With ``clean=False``
    text columns are taken as already clean.
    """
    fields = []
    for name, is_cat in zip(ens.features, ens.is_categorical):
        if name in df.columns:
            if is_cat:
                col = clean_unless_ascii(F.col(name)) if clean else F.coalesce(F.col(name).cast("string"), F.lit("Nan"))
            else:
                col = F.col(name).cast("double")
        else:
            col = F.lit(None).cast("string" if is_cat else "double")
        fields.append(col.alias(name))
    return F.struct(*fields)


def feature_batch(ens: TreeEnsemble, features: pa.StructArray, clean: bool = True) -> pa.RecordBatch:
    """The columns of a batch of ``feature_struct``, with clean text."""
    columns = zip(features.flatten(), ens.is_categorical, strict=True)
    return pa.RecordBatch.from_arrays([clean_ascii(c) if clean and is_cat else c for c, is_cat in columns], ens.features)


def prediction(
    ens: TreeEnsemble, df: DataFrame, in_millions: bool = True, n_trees: int | None = None, clean: bool = True
) -> Column:
    """Column with the ensemble's prediction for each row (millions by default)."""
    scale = ens.units_per_million if in_millions else 1.0
    light = ens.for_scoring()

    @F.arrow_udf(T.DoubleType())
    def _predict(x: pa.Array) -> pa.Array:
        num, codes = light.encode(feature_batch(light, x, clean))
        return pa.array(light.predict_raw(num, codes, n_trees) / scale, from_pandas=True)

    return _predict(feature_struct(ens, df, clean))


def contributions(ens: TreeEnsemble, df: DataFrame, in_millions: bool = True, clean: bool = True) -> Column:
    """Column with an array of per-feature Shapley contributions, in feature order."""
    scale = ens.units_per_million if in_millions else 1.0
    light = ens.for_explaining()

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def _shap(x: pa.Array) -> pa.Array:
        num, codes = light.encode(feature_batch(light, x, clean))
        phi = light.shap(num, codes) / scale
        starts = np.arange(len(phi) + 1, dtype=np.int32) * phi.shape[1]
        return pa.ListArray.from_arrays(starts, phi.reshape(-1))

    return _shap(feature_struct(ens, df, clean))


def base_value(ens: TreeEnsemble, in_millions: bool = True) -> float:
    """Base value plus the tree ensemble's expected output (the SHAP base)."""
    scale = ens.units_per_million if in_millions else 1.0
    return (ens.base_value + ens.expected_value) / scale


def contributions_long(
    ens: TreeEnsemble, df: DataFrame, id_cols: list[str], in_millions: bool = True, clean: bool = True
) -> DataFrame:
    """One row per input row and feature: ids, feature, position, contribution, base_value_m.

    ``posexplode_outer`` is used on purpose: the arrays are never empty, and
    the inner variant lets the optimizer infer a non-empty filter that it
    pushes below the shuffle, which would evaluate the UDF twice.
    """
    names = F.array(*[F.lit(f) for f in ens.features])
    df = spread(df, id_cols)
    wide = df.select(*id_cols, contributions(ens, df, in_millions, clean).alias("__c"))
    return wide.select(
        *id_cols,
        F.posexplode_outer("__c").alias("position", "contribution"),
    ).select(
        *id_cols,
        F.element_at(names, F.col("position") + 1).alias("feature"),
        F.col("position").cast("int").alias("position"),
        "contribution",
        F.lit(base_value(ens, in_millions)).alias("base_value_m"),
    )


def staged_squared_errors(
    ens: TreeEnsemble, df: DataFrame, label: str, in_millions: bool = True
) -> DataFrame:
    """Sum of squared errors and row count after each number of trees 0..T.

    Each Arrow batch accumulates its rows into T+1 partial sums (a map-side
    partial aggregate written in NumPy); Spark adds the partials per tree
    count.  Rows are never expanded to one row per tree.
    """
    scale = ens.units_per_million if in_millions else 1.0
    data = df.select(feature_struct(ens, df).alias("x"), F.col(label).cast("double").alias("y"))
    n_t = len(ens.roots)
    ens = ens.for_scoring()

    def _partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_t + 1)
        count = 0
        for b in batches:
            if len(b) == 0:
                continue
            num, codes = ens.encode(feature_batch(ens, b["x"]))
            leaf = ens.leaf_values(num, codes)
            staged = ens.base_value + np.concatenate([np.zeros((len(b), 1)), np.cumsum(leaf, axis=1)], axis=1)
            err = b["y"].to_numpy(zero_copy_only=False)[:, None] - staged / scale
            sums += (err * err).sum(axis=0)
            count += len(b)
        trees, counts = np.arange(n_t + 1, dtype=np.int32), np.full(n_t + 1, count, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"trees": trees, "sse": sums, "n": counts})

    partial = data.mapInArrow(_partials, "trees int, sse double, n bigint")
    return partial.groupBy("trees").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n"))
