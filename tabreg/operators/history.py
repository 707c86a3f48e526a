"""Every version of every ad: a stored table that grows, and its timeline.

Versions are kept one per listing and time, the one that would win in the
current-listing snapshot.  Their order is worked out when the table is read, so
a late version finds its place between its neighbours by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.operators.snapshot import SNAPSHOT_VALUES, merge_versions
from tabreg.session import stored
from tabreg.sources.runs import add_run, read_runs

#: What tells one delivered version from another.
IDENTITY = ["listing_id", "scraped_at", "source", "file_name", "line_no"]
TIMELINE_COLUMNS = ["listing_id", "version", "valid_from", "valid_to", "source", *SNAPSHOT_VALUES, "previous_price_m"]


def add_versions(candidates: DataFrame, path: str) -> None:
    """Add snapshot candidates to the history at ``path``; repeated ones add nothing."""
    add_run(candidates, path, IDENTITY, merge_versions)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """One row per listing and time; an error if there is no history."""
    rows = read_runs(spark, path)
    if rows is None:
        raise FileNotFoundError(f"no listing history at {path}")
    return merge_versions(rows)


def timeline(versions: DataFrame) -> DataFrame:
    """Versions numbered by time within each listing, with the time each was replaced and the price before it.

    Rows are dealt by ranges of listing and time, so a listing with very many
    versions spreads over tasks.  Only the listings cut by a border of two
    ranges, fewer than there are ranges, need totals of their earlier parts.
    """
    dealt = versions.repartitionByRange("listing_id", "scraped_at").withColumn("__part", F.spark_partition_id())
    dealt = stored(dealt, "versions-by-time")
    carried = F.broadcast(_carried(dealt))
    here = Window.partitionBy("listing_id", "__part").orderBy("scraped_at")
    earlier = here.rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumns(
        {
            "__nth": F.row_number().over(here),
            "__next": F.lead("scraped_at").over(here),
            "__price": F.last("price_m", ignorenulls=True).over(earlier),
        }
    ).join(carried, ["listing_id", "__part"], "left")
    return placed.withColumns(
        {
            "version": (F.col("__nth") + F.coalesce("__rows_before", F.lit(0))).cast("int"),
            "valid_from": F.col("scraped_at"),
            "valid_to": F.coalesce("__next", "__next_part"),
            "previous_price_m": F.coalesce("__price", "__price_before"),
        }
    ).select(*TIMELINE_COLUMNS)


def _carried(dealt: DataFrame) -> DataFrame:
    """For each part of a listing that lies in several ranges: what its other parts add."""
    ends = dealt.groupBy("__part").agg(F.array_distinct(F.array(F.min("listing_id"), F.max("listing_id"))).alias("__ids"))
    cut = ends.select(F.explode("__ids").alias("listing_id")).groupBy("listing_id").count().where("count > 1")
    parts = dealt.join(F.broadcast(cut.select("listing_id")), "listing_id", "left_semi").groupBy("listing_id", "__part").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("scraped_at").alias("__first"),
        F.max_by("price_m", F.when(F.col("price_m").isNotNull(), F.col("scraped_at"))).alias("__last_price"),
    )
    order = Window.partitionBy("listing_id").orderBy("__part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(
        "listing_id",
        "__part",
        F.sum("__n").over(before).alias("__rows_before"),
        F.lead("__first").over(order).alias("__next_part"),
        F.last("__last_price", ignorenulls=True).over(before).alias("__price_before"),
    )
