"""Profiling, clipping, rare groups, splits and metrics on small hand-made rows."""

import math

import pytest

from tabreg.operators import clean, groups, profile, requests


def test_percentiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,), (float("nan"),)], "v double")
    d = profile.describe(df, ["v"]).first()
    assert d["n"] == 5 and d["mean"] == 22.0
    assert abs(d["std"] - 43.617657) < 1e-6
    assert [round(d[c], 6) for c in ["p01", "p05", "p50", "p95", "p99"]] == [1.04, 1.2, 3.0, 80.8, 96.16]


def test_winsorize_keeps_rows_nulls_and_nans(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, None, float("nan")])], "id int, v double")
    out = {r["id"]: r["v"] for r in clean.winsorize(df, ["v"]).collect()}
    assert out[0] == pytest.approx(1.04) and out[4] == pytest.approx(96.16)
    assert out[1] == 2.0 and out[5] is None and math.isnan(out[6])
    again = {r["id"]: r["v"] for r in clean.winsorize(clean.winsorize(df, ["v"]), ["v"], profile.quantile_bounds(df, ["v"])).collect()}
    assert again[4] == pytest.approx(96.16)


def test_range_flags_are_strict_and_ignore_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,)], "year double")
    bounds = profile.quantile_bounds(df, ["year"])
    req = spark.createDataFrame([(1, 1.0), (2, 100.0), (3, 2.0), (4, None), (5, 1.04)], "request_id int, year double")
    out = requests.flag_ranges(req, bounds, ["year"], {"year": "year_unusual"})
    assert {r["request_id"]: r["year_unusual"] for r in out.collect()} == {1: True, 2: True, 3: False, 4: False, 5: False}


def test_rare_groups_counts_and_removal(spark):
    sizes = {"a": 1, "b": 3, "c": 4, "d": 9, "e": 10}
    rows = [(k, "m") for k, n in sizes.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "brand string, model string")
    counts = groups.group_counts(df)
    rare = groups.rare_groups(counts, 10)
    assert [(r["brand"], r["n_rows"]) for r in rare.orderBy("rank").collect()] == [("a", 1), ("b", 3), ("c", 4), ("d", 9)]
    dist = {r["n_rows"]: r["pairs"] for r in groups.count_distribution(counts.where("n_rows < 10")).collect()}
    assert dist == {1: 1, 3: 1, 4: 1, 9: 1}
    assert groups.drop_rare_groups(df).count() == 23


def test_rare_groups_treat_null_keys_as_a_group(spark):
    df = spark.createDataFrame([(None, "x")] * 4 + [("b", None)], "brand string, model string")
    kept = groups.drop_rare_groups(df)
    assert kept.count() == 4


def test_validation_lists_failures_in_order(spark):
    df = spark.createDataFrame(
        [(1, 1950, 0.0, 50.0), (2, 2027, -1.0, 49.0), (3, None, None, None), (4, 2028, 10.0, 1500.0)],
        "request_id int, year int, mileage_km double, engine_cc double",
    )
    got = {r["request_id"]: (r["is_valid"], r["violations"]) for r in requests.validate_requests(df, 2026).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["mileage_km", "engine_cc"])
    assert got[3] == (False, ["year", "mileage_km", "engine_cc"])
    assert got[4] == (False, ["year"])
