"""Price requests: hard limits, range warnings, model-ready rows and quotes.

All checks are column expressions evaluated in one map-only pass; the only
inputs besides the request are a one-row table of listing bounds and the
compiled model, both of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.formatting import format_currency, format_millions
from tabreg.functions.text import clean_text
from tabreg.operators.clean import drop_bounds, outside, with_bounds

RANGE_COLUMNS = ["year", "mileage_km", "engine_cc"]
RANGE_FLAGS = {"year": "year_unusual", "mileage_km": "mileage_unusual", "engine_cc": "engine_unusual"}


def hard_limits(current_year: int) -> list[tuple[str, Column]]:
    """The app's input limits in check order: (name, passes)."""
    return [
        ("year", F.col("year").between(1950, current_year + 1)),
        ("mileage_km", F.col("mileage_km") >= 0),
        ("engine_cc", F.col("engine_cc") >= 50),
    ]


def validate_requests(df: DataFrame, current_year: int) -> DataFrame:
    """Add ``violations`` (failed checks in order; NULL fails) and ``is_valid``."""
    failed = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in hard_limits(current_year)]
    return df.withColumn("violations", F.array_compact(F.array(*failed))).withColumn(
        "is_valid", F.size("violations") == 0
    )


def flag_ranges(df: DataFrame, bounds: DataFrame, cols=RANGE_COLUMNS, names=RANGE_FLAGS) -> DataFrame:
    """Add one advisory flag per column (strictly outside its bounds) and ``n_flags``."""
    joined = with_bounds(df, bounds, cols)
    out = joined.withColumns({names[c]: outside(F.col(c), F.col(f"{c}__lo"), F.col(f"{c}__hi")) for c in cols})
    n = sum((F.col(names[c]).cast("int") for c in cols), F.lit(0))
    return drop_bounds(out.withColumn("n_flags", n.cast("int")), cols)


def align_features(df: DataFrame, features: list[tuple[str, bool, str]], keep: list[str]) -> DataFrame:
    """``keep`` columns then the features in order: clean text, typed numbers, NULL if absent."""
    cols = [F.col(k) for k in keep]
    for name, is_cat, sql_type in features:
        if name in df.columns:
            c = clean_text(F.col(name)) if is_cat else F.col(name).cast(sql_type)
        else:
            c = F.lit(None).cast("string" if is_cat else sql_type)
        cols.append(c.alias(name))
    return df.select(*cols)


def quote_columns(predicted: Column, valid: Column, band: float = 0.10) -> list[Column]:
    """predicted_m, its +-band range and display strings; NULL for invalid rows."""
    p = F.when(valid, predicted)
    return [
        p.alias("predicted_m"),
        (F.lit(1.0 - band) * p).alias("low_m"),
        (F.lit(1.0 + band) * p).alias("high_m"),
        format_millions(p).alias("price_text"),
        format_currency(p).alias("lkr_text"),
    ]
