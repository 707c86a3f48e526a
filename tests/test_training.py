"""Training, export and explanation of MLlib models on small grids."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabreg.operators.ranking import hash_rank


def test_split_rows_are_spread_over_tasks(spark):
    rows = spark.range(100_000).withColumn("h", F.xxhash64("id"))
    tasks = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = hash_rank(rows, "h", ["id"]).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", tasks)
    assert ranked["task"].value_counts().max() < 45_000
    assert list(ranked.sort_values("h")["rank"]) == list(range(1, 100_001))


SMALL_FOREST_GRID = {"trees": [3, 6], "depth": [3], "min_split": [5, 10], "min_leaf": [2], "max_features": ["sqrt", "log2"]}
