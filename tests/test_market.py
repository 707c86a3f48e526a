"""Jobs on current ads and requests, compared with plain computations on small made-up rows."""

import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabreg.operators import drift, encode, nearest
from tabreg.plans import listings, market


def test_nearest_rows_equal_brute_force(spark):
    random = np.random.default_rng(2)
    def rows(n, ids):
        return [(ids + i, str(random.choice(["a", "b", None], p=[0.8, 0.15, 0.05])), int(random.integers(0, 2)), float(random.integers(0, 40))) for i in range(n)]
    asked, held = rows(150, 0), [*rows(200, 1000), (5000, "c", 1, 3.0)]
    asked += [(900, "a", 1, float("nan")), (901, "a", None, 3.0), (902, "absent", 1, 3.0), (903, "c", 1, 9.5)]
    schema = "string, year int, km double"
    found = nearest.nearest_within(
        spark.createDataFrame(asked, f"ask bigint, name {schema}"), spark.createDataFrame(held, f"ad bigint, name {schema}"), ["name", "year"], "km", "ask", "ad", 5
    )
    expected = set()
    for ask, name, year, km in asked:
        if km == km and year is not None:
            near = sorted((abs(km - k), ad) for ad, n, y, k in held if (n, y) == (name, year))[:5]
            expected |= {(ask, i, ad, gap) for i, (gap, ad) in enumerate(near, 1)}
    assert {tuple(r) for r in found.select("ask", "rank", "ad", "gap").collect()} == expected


def test_number_distance_equals_brute_force(spark):
    random = np.random.default_rng(3)
    base = [float(v) for v in random.integers(0, 30, 300)] + [None, float("nan")]
    asked = [(m, float(v) if v < 35 else None) for m in (1, 2) for v in random.integers(5 * m, 40, 100)] + [(3, None)]
    rows = drift.number_distance(spark.createDataFrame([(v,) for v in base], "v double"), spark.createDataFrame(asked, "m int, v double"), ["v"], "m").collect()
    known = np.array([v for v in base if v is not None and v == v])
    for row in rows:
        values = np.array([v for m, v in asked if m == row["m"] and v is not None])
        assert (row["present"], row["present"] + row["missing"]) == (len(values), sum(m == row["m"] for m, _ in asked))
        if len(values):
            most = max(abs((known <= x).mean() - (values <= x).mean()) for x in range(-1, 45))
            assert row["distance"] == pytest.approx(most)
        else:
            assert row["distance"] is None
    assert len(rows) == 3


def test_text_distance_equals_brute_force(spark):
    base = ["a"] * 5 + ["b"] * 3 + ["c"] * 2
    asked = [(1, "a"), (1, "a"), (1, "x"), (2, "a"), (2, "b")]
    rows = drift.text_distance(spark.createDataFrame([(v,) for v in base], "v string"), spark.createDataFrame(asked, "m int, v string"), ["v"], "m").collect()
    for row in rows:
        own = Counter(v for m, v in asked if m == row["m"])
        total = sum(own.values())
        assert row["distance"] == pytest.approx(sum(abs(base.count(v) / 10 - own[v] / total) for v in "abcx") / 2)


def test_encodings_leave_the_held_out_fold_out(spark):
    rows = [(i % 3, "kv"[i % 2], str(i % 5), float(i)) for i in range(30)] + [(0, "only here", "1", 7.0)]
    found = encode.mean_encodings(spark.createDataFrame(rows, "fold int, a string, b string, y double"), ["a", "b"], "y", 3).collect()
    by_key = {(r["held_out_fold"], r["feature"], r["level"]): r for r in found}
    assert len(by_key) == len(found)
    for (held, feature, level), row in by_key.items():
        fitted = [r for r in rows if r[0] != held]
        mean = sum(r[3] for r in fitted) / len(fitted)
        own = [r[3] for r in fitted if r["ab".index(feature) + 1] == level]
        assert row["fit_rows"] == len(own)
        assert row["encoding"] == pytest.approx((sum(own) + mean) / (len(own) + 1))
    assert (0, "a", "only here") not in by_key and (1, "a", "only here") in by_key


def test_encoded_rows_have_numbers_for_unseen_values(spark):
    table = spark.createDataFrame([(-1, "a", "x", 1, 2.5), (-1, "a", None, 0, 4.0)], "held_out_fold int, feature string, level string, fit_rows bigint, encoding double")
    rows = spark.createDataFrame([("x", 1), ("new", 2), (None, 3)], "a string, n int")
    assert {tuple(r) for r in encode.encode_by_mean(rows, table, ["a"]).collect()} == {(2.5, 1), (4.0, 2), (4.0, 3)}


def test_fit_rows_of_all_folds_add_up(spark, sf001):
    counts = defaultdict(lambda: [0, 0])
    for row in listings.target_encode_categories(spark, sf001).collect():
        counts[row["feature"], row["level"]][row["held_out_fold"] == -1] += row["fit_rows"]
    assert all(folds == 3 * every for folds, every in counts.values())


def test_makes_with_twenty_errors_get_their_own_range(spark):
    rows = [("Twenty", 1.0 + i, 10.0) for i in range(20)] + [("Nineteen", 5.0, 10.0)] * 19 + [("Twenty", 1.0, 0.0)]
    ranges = market.error_ranges(spark.createDataFrame(rows, "brand string, actual double, predicted double"))
    found = {r["basis"]: (r["low"], r["high"]) for r in ranges.collect()}
    ratios = [r[1] / r[2] for r in rows if r[2] > 0]
    assert found == {
        "Twenty": pytest.approx((0.195, 1.905)),
        "*ALL*": pytest.approx(tuple(np.percentile(ratios, [5, 95]))),
    }
    quoted = spark.createDataFrame([(1, "Twenty", 2.0), (2, "Nineteen", 2.0), (3, "Twenty", -1.0)], "request_id bigint, brand string, predicted_m double")
    rows = {r["request_id"]: r for r in market.with_ranges(quoted, ranges).collect()}
    assert (rows[1]["basis"], rows[1]["low_m"]) == ("Twenty", pytest.approx(0.39))
    assert (rows[2]["basis"], rows[2]["high_m"]) == ("*ALL*", pytest.approx(2 * np.percentile(ratios, 95)))
    assert (rows[3]["low_m"], rows[3]["high_m"]) == (None, None)


def test_a_second_run_leaves_one_rating_for_each_ad(spark, sf001):
    path = tempfile.mkdtemp(prefix="ratings-") + "/table"
    first = market.rate_current_listings(spark, sf001, path).collect()
    again = market.rate_current_listings(spark, sf001, path).collect()
    assert sorted(first) == sorted(again)
    assert len({r["listing_id"] for r in again}) == len(again) > 0
    for row in again:
        within = 0.9 * row["predicted_m"] <= row["price_m"] <= 1.1 * row["predicted_m"]
        assert (row["rating"] == "within") == pytest.approx(within)
