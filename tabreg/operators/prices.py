"""Repair of prices typed in the wrong unit, and a price index for like cars."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.ranking import global_cumsum
from tabreg.session import stored

#: Units that prices are typed in, as factors to millions; the first wins a tie.
FACTORS = [1.0, 0.000001, 0.001, 1000.0]


def group_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys``, ``median`` and ``n`` per group; keys are not null.

    Equal values are counted first.  The counts are summed up over all groups in
    one distributed order, where each group's middle is looked up, so a hot
    group spreads over tasks.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__f"))
    placed = global_cumsum(counts, [F.col(c) for c in [*keys, value]], "__f", "__end")
    groups = placed.groupBy(*keys).agg(F.min(F.col("__end") - F.col("__f")).alias("__start"), F.sum("__f").alias("n"))
    first, last = F.expr("__start + (n - 1) div 2"), F.expr("__start + n div 2")
    middle = placed.join(groups, keys).where((F.col("__end") > first) & (F.col("__end") - F.col("__f") <= last))
    return middle.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias("median"), F.first("n").alias("n"))


def repair_prices(listings: DataFrame, least: int = 4) -> DataFrame:
    """Listings with ``median_m``, ``factor`` and ``repaired_m``: the price in the unit nearest to that of like cars.

    Brand and model are clean.  The median is that of all finite prices above 0
    of the pair, and null if there are fewer than ``least``; without it, or
    without such a price, nothing is repaired and ``repaired_m`` is null.
    """
    price = F.col("price_m")
    counts = (price > 0) & (price < float("inf"))
    medians = group_medians(listings.where(counts), ["brand", "model"], "price_m").where(F.col("n") >= least)
    joined = listings.join(medians.select("brand", "model", F.col("median").alias("median_m")), ["brand", "model"], "left")

    def tried(place: int, factor: float):
        distance = F.abs(F.ln(price) + math.log(factor) - F.ln("median_m"))
        return F.struct(distance.alias("distance"), F.lit(place).alias("place"), F.lit(factor).alias("factor"))

    nearest = F.least(*[tried(i, factor) for i, factor in enumerate(FACTORS)])["factor"]
    repaired = joined.withColumn("factor", F.when(counts & F.col("median_m").isNotNull(), nearest))
    return repaired.withColumn("repaired_m", price * F.col("factor"))


def price_index(rows: DataFrame, alike: list[str]) -> DataFrame:
    """``month``, ``n_rows`` and ``price_index``: price levels of like cars, 100 in the earliest month.

    Fits log price = level of the month + level of the group of like cars by
    least squares.  Group levels are eliminated in Spark; what remains is one
    equation for each month, solved here.  Months that share no group with the
    earliest, not even through others, have no index.  ``rows`` has ``month``,
    ``price`` above 0 and the columns ``alike``.
    """
    cells = rows.groupBy(*alike, "month").agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln("price")).alias("s"))
    # A group has at most one cell for each month, however many rows it has.
    cell = F.struct("month", "n", "s")
    groups = cells.groupBy(*alike).agg(F.collect_list(cell).alias("cells"), F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    groups = stored(groups.select("cells", "all_n", "all_s"), "like-cars")
    one = groups.select("*", F.explode("cells").alias("a"))
    totals = one.groupBy("a.month").agg(
        F.sum("a.n").alias("n"), F.sum(F.col("a.s") - F.col("a.n") * F.col("all_s") / F.col("all_n")).alias("excess")
    )
    shared = one.select("a", "all_n", F.explode("cells").alias("b")).groupBy(F.col("a.month").alias("m"), F.col("b.month").alias("o"))
    shared = shared.agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("all_n")).alias("weight"))

    months = totals.orderBy("month").collect()
    place = {row["month"]: i for i, row in enumerate(months)}
    weights = np.zeros((len(months), len(months)))
    for row in shared.collect():
        weights[place[row["m"]], place[row["o"]]] = row["weight"]
    levels = _levels(weights, np.array([row["n"] for row in months], float), np.array([row["excess"] for row in months]))
    found = [(row["month"], row["n"], None if math.isnan(a) else 100 * math.exp(a)) for row, a in zip(months, levels)]
    return rows.sparkSession.createDataFrame(found, "month date, n_rows bigint, price_index double")


def _levels(weights: np.ndarray, n: np.ndarray, excess: np.ndarray) -> np.ndarray:
    """Levels less that of the first month; NaN for months that nothing links to it."""
    levels = np.full(len(n), np.nan)
    if len(n) == 0:
        return levels
    linked = np.arange(len(n)) == 0
    while (more := linked | (weights[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = more
    others = np.flatnonzero(linked)[1:]
    levels[0] = 0.0
    levels[others] = np.linalg.solve((np.diag(n) - weights)[np.ix_(others, others)], excess[others])
    return levels
