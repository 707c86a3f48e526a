"""Repaired prices, the price index and recovered upload lines against values worked out by hand or by brute force."""

import datetime as dt
import random
import tempfile

import numpy as np
import pytest

from tabreg.operators import prices


def test_group_medians_of_hot_and_small_groups(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randrange(40))) for _ in range(501)] + [("even", 1.0), ("even", 4.0), ("one", 7.0)]
    got = {r["k"]: (r["median"], r["n"]) for r in prices.group_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()}
    for key in ("hot", "even", "one"):
        own = [v for k, v in rows if k == key]
        assert got[key] == (float(np.median(own)), len(own))


def test_prices_in_any_unit_are_repaired(spark):
    typed = [4.0, 4.0, 4.0, 3.0, 5.0, 4500000.0, 4500.0, 0.0045, 4.5, 9.0, 0.0, float("nan"), None, float("inf"), -2.0]
    rows = [("Kestra", "Corsel", p) for p in typed] + [("Kestra", "Rare", 1.0)] * 3
    out = prices.repair_prices(spark.createDataFrame(rows, "brand string, model string, price_m double")).collect()
    repaired = {r["price_m"]: r["repaired_m"] for r in out if r["model"] == "Corsel" and r["price_m"] == r["price_m"]}
    assert [repaired[p] for p in (4500000.0, 4500.0, 0.0045, 4.5, 9.0)] == pytest.approx([4.5, 4.5, 4.5, 4.5, 9.0])
    assert [repaired[p] for p in (0.0, None, float("inf"), -2.0)] == [None] * 4
    assert {(r["median_m"], r["repaired_m"]) for r in out if r["model"] == "Rare"} == {(None, None)}
    assert {r["median_m"] for r in out if r["model"] == "Corsel"} == {4.25}


def test_price_index_equals_least_squares(spark):
    rng = random.Random(11)
    months = [dt.date(2026, m, 1) for m in range(1, 7)]
    rows = [(rng.choice("abc"), rng.choice(months[:5]), rng.uniform(1, 9)) for _ in range(80)] + [("alone", months[5], 3.0)]
    got = prices.price_index(spark.createDataFrame(rows, "k string, month date, price double"), ["k"]).orderBy("month").collect()
    x = np.array([[m == c for c in months[1:5]] + [k == c for c in "abc"] for k, m, _ in rows[:-1]], float)
    levels = np.linalg.lstsq(x, np.log([p for *_, p in rows[:-1]]), rcond=None)[0][:4]
    assert [r["price_index"] for r in got[:5]] == pytest.approx([100, *100 * np.exp(levels)])
    assert got[5]["price_index"] is None and got[5]["n_rows"] == 1
    assert prices.price_index(spark.createDataFrame([], "k string, month date, price double"), ["k"]).count() == 0
