"""Global positions without a single-partition window.

A ``row_number()`` over an unpartitioned window moves every row into one
task.  Two distributed alternatives are provided:

``hash_rank`` orders rows by a uniform 64-bit hash.  Rows are bucketed by
the hash's top bits, a deterministic function of the row, so the bucket
counts, their running offsets (a table of at most ``2**bits`` rows) and the
row numbers inside each bucket do not depend on physical partitioning.
Buckets of a uniform hash are equally full and hold few rows each, so every
task gets its share of them, also when a table is small.

``global_rank`` handles any total order.  It range-sorts the rows, tags each
row with its sorted partition and position, and cuts the lineage with a
reliable checkpoint so partition sizes and positions come from the same
materialised data, even when tasks are retried.  Use it on aggregated
tables (pairs, values) rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.session import checkpoint_dir

_PID = "__pid"
_IDX = "__idx"


def hash_rank(df: DataFrame, hash_col: str, tie_cols: list[str], name: str = "rank", rows_per_bucket: int = 20_000, n_rows: int | None = None) -> DataFrame:
    """1-based position of each row in (hash, *tie_cols) order."""
    if n_rows is None:
        n_rows = df.count()
    bits = max(0, min(20, (max(1, n_rows // rows_per_bucket)).bit_length()))
    bucket = F.shiftright(F.col(hash_col), 64 - bits) if bits else F.lit(0)
    tagged = df.withColumn("__bucket", bucket.cast("bigint"))
    counts = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__bucket",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    w = Window.partitionBy("__bucket").orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    ranked = tagged.withColumn("__pos", F.row_number().over(w))
    out = ranked.join(F.broadcast(offsets), "__bucket").withColumn(name, (F.col("__off") + F.col("__pos")).cast("bigint"))
    return out.drop("__bucket", "__off", "__pos")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` column giving each row's position in ``order``."""
    checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.withColumn(_PID, F.spark_partition_id()).withColumn(_IDX, F.monotonically_increasing_id())
    tagged = tagged.withColumn(_IDX, F.col(_IDX) - F.shiftleft(F.col(_PID).cast("bigint"), 33)).checkpoint(eager=True)
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    out = tagged.join(F.broadcast(offsets), _PID).withColumn(name, (F.col("__off") + F.col(_IDX) + 1).cast("bigint"))
    return out.drop(_PID, _IDX, "__off")


def global_cumsum(df: DataFrame, order: list[Column], weight: str, name: str = "cum") -> DataFrame:
    """Add ``name``: the running sum of ``weight`` over all rows in ``order`` (inclusive).

    Same scheme as ``global_rank``: range-sort, checkpoint, running sums inside
    each sorted partition, plus the total of all earlier partitions.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn(_PID, F.spark_partition_id()).withColumn(
        _IDX, F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    within = Window.partitionBy(_PID).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("__local", F.sum(weight).over(within))
    totals = tagged.groupBy(_PID).agg(F.sum(weight).alias("__t"))
    offsets = totals.select(
        _PID,
        F.coalesce(
            F.sum("__t").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    out = local.join(F.broadcast(offsets), _PID).withColumn(name, F.col("__off") + F.col("__local"))
    return out.drop(_PID, _IDX, "__off", "__local")
