"""How far the values of groups of rows lie from those of a baseline.

Text is compared by shares (total variation distance), numbers by their
distribution functions (Kolmogorov-Smirnov distance); both go from 0, the same
distribution, to 1, nothing shared.  All work is on counts of distinct values,
so copies and hot values fold before they are shuffled, and running sums are
global ones: no column is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.ranking import global_cumsum
from tabreg.session import stored


def _counted(rows: DataFrame, features: list[str], kind: str, by: list[str]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in features])
    return rows.select(*by, F.explode(items).alias("__i")).groupBy(*by, "__i.feature", "__i.value").agg(F.count(F.lit(1)).alias("n"))


def text_distance(baseline: DataFrame, rows: DataFrame, features: list[str], by: str) -> DataFrame:
    """``by``, ``feature``, ``present``, ``missing`` and ``distance`` of text columns, where null is a value like others."""
    held = _counted(baseline, features, "string", [])
    totals = held.groupBy("feature").agg(F.sum("n").alias("all"))
    held = held.join(F.broadcast(totals), "feature").select("feature", "value", (F.col("n") / F.col("all")).alias("held"))
    seen = stored(_counted(rows, features, "string", [by]), "drift-text")
    sizes = seen.groupBy(by, "feature").agg(F.sum("n").alias("present"))
    # Values that no row of the group has add their whole baseline share: all of it, less the shares met.
    both = seen.join(sizes, [by, "feature"]).alias("a").join(
        held.alias("b"), (F.col("a.feature") == F.col("b.feature")) & F.col("a.value").eqNullSafe(F.col("b.value")), "left"
    )
    share, known = F.col("n") / F.col("present"), F.coalesce("held", F.lit(0.0))
    sums = both.groupBy(f"a.{by}", "a.feature", "present").agg(F.sum(F.abs(share - known) - known).alias("sum"))
    distance = F.when(F.col("all") > 0, F.greatest(F.lit(0.0), (F.col("sum") + 1) / 2))
    return sums.join(F.broadcast(totals), "feature", "left").select(by, "feature", "present", F.lit(0).cast("bigint").alias("missing"), distance.alias("distance"))


def _share_below(counts: DataFrame, groups: list[str], n: str, name: str) -> DataFrame:
    """``counts`` with the share of ``n`` up to each value (``name``) and before it (``name``_before), within each group."""
    order = [F.col(c) for c in [*groups, "value"]]
    summed = stored(global_cumsum(counts, order, n, "__sum"), "drift-sums")
    ends = summed.groupBy(*groups).agg(F.min(F.col("__sum") - F.col(n)).alias("__start"), F.sum(n).alias("__all"))
    upto = F.col("__sum") - F.col("__start")
    with_ends = summed.join(F.broadcast(ends), groups)
    return with_ends.withColumns({name: upto / F.nullif("__all", F.lit(0)), f"{name}_before": (upto - F.col(n)) / F.nullif("__all", F.lit(0))}).drop("__sum", "__start", "__all")


def number_distance(baseline: DataFrame, rows: DataFrame, features: list[str], by: str) -> DataFrame:
    """``by``, ``feature``, ``present``, ``missing`` and ``distance`` of numeric columns; null and NaN are missing.

    The distance is null where either side has no value.  ``by`` has few values.
    """
    present = F.col("value").isNotNull() & ~F.isnan("value")
    seen = stored(_counted(rows, features, "double", [by]), "drift-numbers")
    sizes = seen.groupBy(by, "feature").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("present"), F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("missing")
    )
    seen = seen.where(present)
    held = _counted(baseline, features, "double", []).where(present)
    values = held.unionByName(seen.select("feature", "value", F.lit(0).cast("bigint").alias("n"))).groupBy("feature", "value").agg(F.sum("n").alias("held_n"))
    known = _share_below(values, ["feature"], "held_n", "held")
    # The group's share only changes at its own values, so the greatest difference is at one of them or just before it.
    both = _share_below(seen, ["feature", by], "n", "seen").join(known, ["feature", "value"])
    most = F.max(F.greatest(F.abs(F.col("held") - F.col("seen")), F.abs(F.col("held_before") - F.col("seen_before"))))
    return sizes.join(both.groupBy(by, "feature").agg(most.alias("distance")), [by, "feature"], "left").select(by, "feature", "present", "missing", "distance")
