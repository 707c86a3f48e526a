"""Clipping and outlier flags against 1%-99% bounds.

Bounds are a one-row DataFrame (one column pair per input column) joined
with a broadcast cross join, so the operators stay lazy and no value is
collected to the Spark driver.  The bounds row has a fixed size: two
doubles per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.profile import quantile_bounds


def bounds_row(bounds: DataFrame, cols: list[str]) -> DataFrame:
    """Pivot long bounds (column_name, lower, upper) into one row of ``<c>__lo``/``<c>__hi``."""
    aggs = []
    for c in cols:
        aggs.append(F.max(F.when(F.col("column_name") == c, F.col("lower"))).alias(f"{c}__lo"))
        aggs.append(F.max(F.when(F.col("column_name") == c, F.col("upper"))).alias(f"{c}__hi"))
    return bounds.agg(*aggs)


def with_bounds(df: DataFrame, bounds: DataFrame, cols: list[str]) -> DataFrame:
    """Attach the one-row bounds to every row (broadcast nested-loop join of one row)."""
    return df.crossJoin(F.broadcast(bounds_row(bounds, cols)))


def drop_bounds(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.drop(*[f"{c}__lo" for c in cols], *[f"{c}__hi" for c in cols])


def outside(col, lo, hi):
    """Strictly below ``lo`` or above ``hi``; NULL and NaN are never outside."""
    v = col.cast("double")
    return F.coalesce(~F.isnan(v) & ((v < lo) | (v > hi)), F.lit(False))


def winsorize(df: DataFrame, cols: list[str], bounds: DataFrame | None = None, lo=0.01, hi=0.99) -> DataFrame:
    """Clamp each column to its bounds; NULL and NaN pass through, every row is kept."""
    if bounds is None:
        bounds = quantile_bounds(df, cols, lo, hi)
    joined = with_bounds(df, bounds, cols)
    clipped = {}
    for c in cols:
        v, lo_c, hi_c = F.col(c), F.col(f"{c}__lo"), F.col(f"{c}__hi")
        dtype = df.schema[c].dataType
        clipped[c] = (
            F.when(v.isNull() | F.isnan(v), v)
            .when(v < lo_c, lo_c.cast(dtype))
            .when(v > hi_c, hi_c.cast(dtype))
            .otherwise(v)
        )
    return drop_bounds(joined.withColumns(clipped), cols).select(*df.columns)


def flag_outliers(df: DataFrame, cols: list[str], bounds: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add one boolean per column (``names[c]``) for values outside the bounds, plus ``n_out``."""
    joined = with_bounds(df, bounds, cols)
    flags = {names[c]: outside(F.col(c), F.col(f"{c}__lo"), F.col(f"{c}__hi")) for c in cols}
    out = joined.withColumns(flags)
    n = sum((F.col(names[c]).cast("int") for c in cols), F.lit(0))
    return drop_bounds(out.withColumn("n_out", n.cast("int")), cols)
