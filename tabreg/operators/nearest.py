"""The nearest rows of another table by one number, within equal keys.

No pairs of a whole key are formed.  The candidates' distinct numbers are
given positions in one global order of key and number; each sought number then
knows how many lie before it and is joined with its next few positions on both
sides.  A key of any size is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.operators.ranking import global_cumsum
from tabreg.session import stored


def nearest_within(left: DataFrame, right: DataFrame, keys: list[str], number: str, left_id: str, right_id: str, k: int) -> DataFrame:
    """``left_id``, ``rank`` 1..k, ``right_id`` and ``gap``: the nearest rows of ``right`` for each of ``left``.

    Rows match if all ``keys`` are equal; null keys equal nothing.  They are
    ordered by the absolute difference of ``number``, then by ``right_id``.
    Rows without a finite number take no part, and rows of ``left`` without a
    match have no result.  Ids are unique on their side.
    """
    point = [*keys, number]

    def finite(rows: DataFrame, row_id: str) -> DataFrame:
        usable = F.abs(number) < float("inf")
        return rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys], usable)).select(row_id, *keys, F.col(number).cast("double").alias(number))

    # Of rows with one number only the first k ids can be among the nearest.
    first = Window.partitionBy(*point).orderBy(right_id)
    held = finite(right, right_id).withColumn("__n", F.row_number().over(first)).where(F.col("__n") <= k).drop("__n")
    held = stored(held, "nearest-candidates")
    sought = finite(left, left_id)
    points = held.select(*point, F.lit(1).alias("__held")).unionByName(sought.select(*point, F.lit(0).alias("__held")))
    points = points.groupBy(*point).agg(F.max("__held").cast("bigint").alias("__held"))
    placed = stored(global_cumsum(points, [F.col(c) for c in point], "__held", "__place"), "nearest-places")
    steps = F.explode(F.sequence(F.col("__place") - k, F.col("__place") + k)).alias("__place")
    around = placed.join(sought.select(*point).distinct(), point, "left_semi").select(*[F.col(c).alias(f"__{c}") for c in point], steps)
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"__{c}") for c in keys])
    near = around.join(placed.where("__held = 1").drop("__held"), "__place").where(same)
    gap = F.abs(F.col(number) - F.col(f"__{number}")).alias("gap")
    near = near.join(held, point).select(*[F.col(f"__{c}").alias(c) for c in point], right_id, gap)
    order = Window.partitionBy(*point).orderBy("gap", right_id)
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return sought.join(near, point).select(left_id, "rank", right_id, "gap")
