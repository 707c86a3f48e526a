"""Exported tree-ensemble bundles: metadata rows plus a table of nodes.

A bundle is a model of fixed size (its trees), independent of how much data
it scores.  Loading one collects only that bundle's node rows to the Spark
driver, compiles them into flat NumPy arrays (``TreeEnsemble``) and ships those to executors with the
scoring function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.trees import TreeEnsemble, compile_ensemble
from tabreg.sources.tables import read_table


class BundleError(RuntimeError):
    """A bundle is missing or structurally invalid."""


@dataclass
class BundleTables:
    bundles: DataFrame
    nodes: DataFrame


def bundle_tables(spark: SparkSession, base_dir: str) -> BundleTables:
    return BundleTables(read_table(spark, base_dir, "model_bundles"), read_table(spark, base_dir, "model_nodes"))


def load_ensemble(tables: BundleTables, bundle_id: int) -> TreeEnsemble:
    """Compile one bundle, as its tables are now, into arrays; raise ``BundleError`` if it is absent."""
    meta = tables.bundles.where(F.col("bundle_id") == bundle_id).limit(2).collect()
    if len(meta) != 1:
        raise BundleError(f"bundle {bundle_id}: expected one metadata row, found {len(meta)}")
    nodes = tables.nodes.where(F.col("bundle_id") == bundle_id).dropDuplicates(["tree_id", "node_id"])
    pdf = nodes.drop("bundle_id").toPandas()
    if pdf.empty:
        raise BundleError(f"bundle {bundle_id}: no nodes")
    m = meta[0].asDict(recursive=True)
    feats = sorted(m["features"], key=lambda f: f["position"])
    return compile_ensemble(
        pdf,
        bundle_id=int(m["bundle_id"]),
        family=m["family"],
        label_column=m["label_column"],
        units_per_million=float(m["units_per_million"]),
        base_value=float(m["base_value"]),
        features=[f["name"] for f in feats],
        is_categorical=[bool(f["is_categorical"]) for f in feats],
    )


def bundle_features(bundles: DataFrame) -> DataFrame:
    """(bundle_id, position, feature, is_categorical) from the bundles' feature lists."""
    return bundles.select("bundle_id", F.explode("features").alias("f")).select(
        "bundle_id",
        F.col("f.position").alias("position"),
        F.col("f.name").alias("feature"),
        F.col("f.is_categorical").alias("is_categorical"),
    )
