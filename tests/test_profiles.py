"""Approximate profiles stay within their stated error of the exact ones."""

import os
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from tabreg.operators import profile
from tabreg.plans import listings


def test_approx_distinct_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    approx = {r["column_name"]: r for r in listings.approx_distinct_value_counts(spark, base).collect()}
    exact = {r["column_name"]: r["distinct_values"] for r in listings.distinct_value_counts(spark, base).collect()}
    exact["listing_id"] = listings.listings(spark, base).select("listing_id").distinct().count()
    for name, n in exact.items():
        assert abs(approx[name]["estimate"] - n) <= 0.05 * n
        assert approx[name]["relative_standard_error"] <= 0.05


def test_approx_bounds_are_values_near_the_exact_rank(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    df = listings.listings(spark, base)
    for r in listings.approx_quantile_bounds(spark, base).collect():
        vals = sorted(
            v[0]
            for v in df.select(F.col(r["column_name"]).cast("double")).collect()
            if v[0] is not None and v[0] == v[0]
        )
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.01, r["lower"]), (0.99, r["upper"])):
            target = q * (n - 1)
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, "bound is not one of the values"
            assert min(abs(i - target) for i in ranks) <= 0.001 * n


def test_columns_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, float("nan"))], "a double, b double")
    for profiled in (profile.describe, profile.quantile_bounds, profile.approx_quantile_bounds):
        rows = {r["column_name"]: r for r in profiled(df, ["a", "b"]).collect()}
        assert (rows["a"]["n"], rows["b"]["n"]) == (2, 0)
        assert all(v is None for v in rows["b"][2:])


def test_first_appearance_folds_rows_without_sorting_them(spark, monkeypatch):
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [(late, 1, "kia"), (early, 9, "Kia "), (early, 7, "KIA"), (late, 2, None), (early, 8, "audi"), (None, 5, "bmw"), (early, 3, "bmw")]
    df = spark.createDataFrame(rows, "scraped_at timestamp, listing_id bigint, brand string")
    plans = []
    stored = profile.stored

    def watched(table, name):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return stored(table, name)

    monkeypatch.setattr(profile, "stored", watched)
    got = {r["value"]: (r["appearance"], r["first_scraped_at"], r["first_listing_id"], r["rows"]) for r in profile.first_seen(df, ["brand"]).collect()}
    assert got == {"Bmw": (1, None, 5, 2), "Kia": (2, early, 7, 3), "Audi": (3, early, 8, 1), "Nan": (4, late, 2, 1)}
    assert len(plans) == 1 and "SortAggregate" not in plans[0]


def test_percentiles_equal_sorted_values_and_read_the_counts_twice(spark):
    frame = spark.range(3000).selectExpr("if(id % 3 = 0, 'a', 'b') column_name", "double(id * 7919 % 1009) / 8 value").repartition(8)
    found = profile.exact_percentiles(frame, [0.0, 0.05, 0.5, 1.0])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") + plan.count("LogicalRDD") == 2
    for row in found.collect():
        values = [r["value"] for r in frame.where(F.col("column_name") == row["column_name"]).collect()]
        assert np.allclose(row[1:], np.quantile(values, [0.0, 0.05, 0.5, 1.0]))
