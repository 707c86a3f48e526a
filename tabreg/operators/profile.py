"""Profiling: shapes, missing values, distinct values, distributions.

All statistics are computed as one or two aggregates over the whole table.
Multi-column results are produced in long form (one row per column) by
unpivoting inside the plan, never by looping over columns with separate
jobs.  Exact percentiles are taken over (value, frequency) pairs, so hot
values and duplicate rows are folded map-side, and positions come from counts
per range of values rather than from one task per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.formatting import percent
from tabreg.functions.text import clean_text
from tabreg.operators.ranking import global_rank
from tabreg.session import stored


def table_shape(df: DataFrame, stage: str | None = None) -> DataFrame:
    """One row: row count, column count and the column names in order."""
    out = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.col("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "*")
    return out


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ``order`` with their 1-based rank (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def _is_missing(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN for floating columns), with share."""
    total = F.count(F.lit(1)).alias("__total")
    aggs = [F.count_if(_is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(total, *aggs)
    stack = ", ".join(f"'{c}', {i}, m{i}" for i, c in enumerate(df.columns))
    long = wide.selectExpr("__total", f"stack({len(df.columns)}, {stack}) AS (column_name, position, missing)")
    return long.select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        F.col("missing").cast("bigint").alias("missing"),
        percent(F.col("missing"), F.col("__total"), 2).alias("missing_pct"),
    )


def text_long(df: DataFrame, cols: list[str], extra: list[str] = (), clean: bool = True, null_as="Nan") -> DataFrame:
    """(column_name, value, *extra) with one row per input row and text column.

    ``extra`` names columns carried along.  The unpivot is a single
    ``explode`` over one scan of ``df``.
    """
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (clean_text(F.col(c), null_as) if clean else F.col(c).cast("string")).alias("value"),
            )
            for c in cols
        ]
    )
    exploded = df.select(F.explode(items).alias("__i"), *extra)
    return exploded.select(F.col("__i.column_name").alias("column_name"), F.col("__i.value").alias("value"), *extra)


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact distinct clean values per text column (NULL counts as 'Nan')."""
    pairs = text_long(df, cols).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))


def approx_distinct_counts(df: DataFrame, text_cols: list[str], id_cols: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates, one pass, at relative standard error ``rsd``.

    Text values are reduced to a 64-bit hash first; the sketch is cheaper on
    longs, and 64-bit collisions are negligible next to the sketch's error.
    """
    aggs = [F.approx_count_distinct(F.col(c), rsd).alias(c) for c in id_cols]
    aggs += [F.approx_count_distinct(F.xxhash64(clean_text(F.col(c))), rsd).alias(c) for c in text_cols]
    wide = df.agg(*aggs)
    names = id_cols + text_cols
    stack = ", ".join(f"'{c}', `{c}`" for c in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (column_name, estimate)").select(
        "column_name", F.col("estimate").cast("bigint"), F.lit(rsd).alias("relative_standard_error")
    )


def _least(col: str) -> Column:
    """Aggregate: the smallest value, a missing one before all others."""
    return F.when(F.count(col) == F.count(F.lit(1)), F.min(col))


def first_seen(df: DataFrame, cols: list[str], time_col: str = "scraped_at", id_col: str = "listing_id") -> DataFrame:
    """Distinct clean values per column in order of first appearance.

    The first time of every value is found before the first id at that time.
    Both are plain values, so tasks fold rows as they read them; the least
    pair of the two would have to be found by sorting all rows.
    """
    value = ["column_name", "value"]
    first_time = text_long(df, cols, [time_col]).groupBy(*value).agg(
        _least(time_col).alias("first_scraped_at"), F.count(F.lit(1)).alias("rows")
    )
    first_time = stored(first_time, "first-times")
    times = first_time.select(F.col("first_scraped_at").alias("__t")).distinct()
    early = text_long(df.join(times, F.col(time_col).eqNullSafe(F.col("__t")), "left_semi"), cols, [time_col, id_col])
    first_id = early.groupBy(*value, F.col(time_col).alias("first_scraped_at")).agg(_least(id_col).alias("first_listing_id"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*value, "first_scraped_at"]]
    per_value = first_time.alias("a").join(first_id.alias("b"), same).select("a.*", "first_listing_id")
    ranked = global_rank(
        per_value,
        [F.col("column_name"), F.col("first_scraped_at"), F.col("first_listing_id"), F.col("value")],
        "__g",
    )
    starts = ranked.groupBy("column_name").agg(F.min("__g").alias("__start"))
    return ranked.join(F.broadcast(starts), "column_name").select(
        "column_name",
        "value",
        (F.col("__g") - F.col("__start") + 1).cast("bigint").alias("appearance"),
        "first_scraped_at",
        "first_listing_id",
        F.col("rows").cast("bigint"),
    )


def numeric_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) as DOUBLE, NULL and NaN dropped, from one scan of ``df``."""
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    out = df.select(F.explode(items).alias("__i")).select("__i.column_name", "__i.value")
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_percentiles(long: DataFrame, quantiles: list[float]) -> DataFrame:
    """Linearly interpolated percentiles per column_name, as ``q<i>`` columns.

    Values are folded to (value, frequency) with a partial aggregate, so hot
    values and copies collapse map-side.  The folded table is cut into ranges
    of values and written once.  How many values each range holds tells which
    of them have the two neighbours of a target position ``q * (n - 1)``, and
    only those are sorted.  No task holds a whole column.
    """
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__f"))
    ranges = freq.repartitionByRange("column_name", "value").withColumn("__range", F.spark_partition_id())
    ranges = stored(ranges, "value-counts")

    column = Window.partitionBy("column_name")
    held = ranges.groupBy("column_name", "__range").agg(F.min("value").alias("__least"), F.sum("__f").alias("__held"))
    held = held.select(
        "column_name",
        "__range",
        "__held",
        (F.sum("__held").over(column.orderBy("__least").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__held")).alias("__before"),
        F.sum("__held").over(column).alias("__n"),
    )
    positions = [F.lit(float(q)) * (F.col("__n") - 1) for q in quantiles]
    wanted = [(F.ceil(p) >= F.col("__before")) & (F.floor(p) < F.col("__before") + F.col("__held")) for p in positions]
    near = ranges.join(F.broadcast(held.where(reduce(Column.__or__, wanted))), ["column_name", "__range"])

    within = Window.partitionBy("column_name", "__range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    spans = near.withColumn("__end", F.col("__before") + F.sum("__f").over(within))

    def value_at(place: Column) -> Column:
        return F.max(F.when((place < F.col("__end")) & (place >= F.col("__end") - F.col("__f")), F.col("value")))

    picked = spans.groupBy("column_name", "__n").agg(
        *[value_at(F.floor(p)).alias(f"__lo{i}") for i, p in enumerate(positions)],
        *[value_at(F.ceil(p)).alias(f"__hi{i}") for i, p in enumerate(positions)],
    )
    return picked.select(
        "column_name",
        *[(F.col(f"__lo{i}") + (F.col(f"__hi{i}") - F.col(f"__lo{i}")) * (p - F.floor(p))).alias(f"q{i}") for i, p in enumerate(positions)],
    )


def _per_column(stats: DataFrame, cols: list[str]) -> DataFrame:
    """``stats`` with a row for every column; one without values has ``n`` 0 and no statistics."""
    names = stats.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def quantile_bounds(df: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Exact ``lo`` and ``hi`` percentiles per column, with the count of values used."""
    long = numeric_long(df, cols)
    counts = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    pct = exact_percentiles(long, [lo, hi])
    return _per_column(counts.join(pct, "column_name"), cols).select(
        "column_name", "n", F.col("q0").alias("lower"), F.col("q1").alias("upper")
    )


def approx_quantile_bounds(
    df: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99, accuracy: int = 100000
) -> DataFrame:
    """Greenwald-Khanna bounds (``percentile_approx``): actual values, rank error below 1/accuracy."""
    long = numeric_long(df, cols)
    bounds = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(F.lit(lo), F.lit(hi)), accuracy).alias("__p"),
    )
    return _per_column(bounds, cols).select("column_name", "n", F.col("__p")[0].alias("lower"), F.col("__p")[1].alias("upper"))


def describe(df: DataFrame, cols: list[str], percentiles=(0.01, 0.05, 0.5, 0.95, 0.99)) -> DataFrame:
    """Count, mean, sample std, min, interpolated percentiles and max per column."""
    long = numeric_long(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    pct = exact_percentiles(long, list(percentiles))
    names = [f"p{int(round(q * 100)):02d}" for q in percentiles]
    return _per_column(stats.join(pct, "column_name"), cols).select(
        "column_name",
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        *[F.col(f"q{i}").alias(n) for i, n in enumerate(names)],
        "max",
    )


def variant_report(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per clean value: rows, distinct raw spellings, most common spelling and its share."""
    raw = text_long(df, cols, clean=False).where(F.col("value").isNotNull())
    spellings = raw.groupBy("column_name", F.col("value").alias("raw")).agg(F.count(F.lit(1)).alias("cnt"))
    spellings = spellings.withColumn("value", clean_text(F.col("raw")))
    agg = spellings.groupBy("column_name", "value").agg(
        F.sum("cnt").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("raw_spellings"),
        F.min_by(F.struct(F.col("raw"), F.col("cnt")), F.struct(-F.col("cnt"), F.col("raw"))).alias("__top"),
    )
    return agg.select(
        "column_name",
        "value",
        "rows",
        "raw_spellings",
        F.col("__top.raw").alias("top_spelling"),
        (F.col("__top.cnt") / F.col("rows")).alias("top_share"),
    )


def positions_within(df: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's 0-based position among the rows of its ``key``, in ``order``; no task holds a whole key."""
    ranked = global_rank(df, [F.col(key), *order], "__g")
    starts = ranked.groupBy(key).agg(F.min("__g").alias("__start"))
    position = (F.col("__g") - F.col("__start")).cast("int")
    return ranked.join(F.broadcast(starts), key).withColumn(name, position).drop("__g", "__start")


def vocabulary(df: DataFrame, cols: list[str], fallbacks: dict[str, list[str]]) -> DataFrame:
    """Sorted distinct clean values per column; fixed fallbacks where a column has none."""
    spark = df.sparkSession
    values = text_long(df, cols).distinct()
    ranked = positions_within(values, "column_name", [F.col("value")], "position").select("column_name", "position", "value", F.lit(False).alias("is_fallback"))
    rows = [(c, i, v) for c in cols for i, v in enumerate(fallbacks.get(c, []))]
    fb = spark.createDataFrame(rows, "column_name string, position int, value string").withColumn(
        "is_fallback", F.lit(True)
    )
    present = values.select("column_name").distinct()
    fb = fb.join(F.broadcast(present), "column_name", "left_anti")
    return ranked.unionByName(fb)


def dependent_vocabulary(df: DataFrame, parent: str, child: str, null_as="Nan") -> DataFrame:
    """For each clean parent value, its sorted distinct clean child values."""
    pairs = df.select(clean_text(F.col(parent), null_as).alias(parent), clean_text(F.col(child), null_as).alias(child))
    pairs = pairs.distinct()
    return pairs.groupBy(parent).agg(
        F.count(F.lit(1)).cast("int").alias(f"n_{child}s"),
        F.sort_array(F.collect_list(child)).alias(f"{child}s"),
    )


def ranked_percentiles(long: DataFrame, key: str, value: str, quantiles: list[float]) -> DataFrame:
    """Exact interpolated percentiles per ``key`` from a distributed sort.

    For continuous values with few repeats, folding to frequencies saves
    nothing, so the values are range-sorted by (key, value), given global
    positions, and only the two neighbours of each target position
    ``q * (n - 1)`` are picked out.  No task holds a whole group.
    """
    counts = long.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    ranked = global_rank(long.select(key, value), [F.col(key), F.col(value)], "__g")
    starts = ranked.groupBy(key).agg(F.min("__g").alias("__s"))
    spark = long.sparkSession
    qdf = spark.createDataFrame([(i, float(q)) for i, q in enumerate(quantiles)], "__qi int, __q double")
    targets = counts.crossJoin(F.broadcast(qdf)).join(starts, key).select(
        key,
        "__qi",
        (F.col("__q") * (F.col("__n") - 1)).alias("__pos"),
        "__s",
    ).select(
        key,
        "__qi",
        "__pos",
        (F.col("__s") + F.floor("__pos")).cast("bigint").alias("__lo"),
        (F.col("__s") + F.ceil("__pos")).cast("bigint").alias("__hi"),
    )
    picks = ranked.select(F.col(key).alias("__k"), F.col("__g"), F.col(value).alias("__v"))
    lo = picks.select("__k", F.col("__g").alias("__lo"), F.col("__v").alias("__vlo"))
    hi = picks.select("__k", F.col("__g").alias("__hi"), F.col("__v").alias("__vhi"))
    joined = (
        targets.join(lo, (F.col(key) == F.col("__k")) & (targets["__lo"] == lo["__lo"]))
        .drop("__k")
        .join(hi, (F.col(key) == F.col("__k")) & (targets["__hi"] == hi["__hi"]))
    )
    frac = F.col("__pos") - F.floor("__pos")
    value_at = F.col("__vlo") + (F.col("__vhi") - F.col("__vlo")) * frac
    wide = joined.groupBy(key).pivot("__qi", list(range(len(quantiles)))).agg(F.first(value_at))
    return wide.select(key, *[F.col(str(i)).alias(f"q{i}") for i in range(len(quantiles))])
