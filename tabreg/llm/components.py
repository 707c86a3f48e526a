"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.session import stored


def _shape(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low")), F.sum(F.pmod(F.xxhash64("low", "node"), F.lit(1 << 31)))).first()
    return tuple(row)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, from edges ``a``, ``b``.

    Nodes that are the smallest of their component, and those without edges,
    have no row.  Each step ties a node's neighbours to the smallest of them,
    first the larger ones, then the smaller, until all edges of a component
    meet in its smallest node.  Neighbours are never listed in one place, so a
    node may have any number of them.
    """
    ends = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")
    links = stored(edges.where("a != b").select(*ends).distinct(), "links")
    before = None
    while (shape := _shape(links)) != before:
        before = shape
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("low"))
        links = stored(larger.where("node != low").distinct(), "links")
        least = links.groupBy("node").agg(F.min("low").alias("least"))
        smaller = links.join(least, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        links = stored(smaller.unionByName(least.toDF("node", "low")).distinct(), "links")
    return links.toDF("node", "component")
