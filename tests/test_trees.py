"""Tree-ensemble scoring, exact Shapley values and bundle checks."""

import itertools
import math
import os
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tabreg.sources.bundles import bundle_tables, load_ensemble


def _brute_force(ens, num, codes, row):
    """Exact Shapley values from the 2^F coalition values of the definition."""
    f = ens.n_features

    def expect(node, subset):
        fi = ens.feat[node]
        if fi < 0:
            return ens.value[node]
        if fi in subset:
            if ens.cat_row[node] >= 0:
                go = ens.left_mask[ens.cat_row[node], codes[row, fi]]
            else:
                v = num[row, fi]
                go = ens.missing_left[node] if math.isnan(v) else v <= ens.thr[node]
            return expect(ens.left[node] if go else ens.right[node], subset)
        return (ens.cover[ens.left[node]] * expect(ens.left[node], subset)
                + ens.cover[ens.right[node]] * expect(ens.right[node], subset)) / ens.cover[node]

    def v(subset):
        return sum(w * expect(r, subset) for w, r in zip(ens.tree_weight, ens.roots))

    phi = np.zeros(f)
    for j in range(f):
        others = [i for i in range(f) if i != j]
        for k in range(f):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(f - k - 1) / math.factorial(f)
                phi[j] += w * (v(set(s) | {j}) - v(set(s)))
    return phi


def test_shapley_values_equal_brute_force_on_a_real_bundle(spark, sf001):
    tables = bundle_tables(spark, sf001)
    ens = load_ensemble(tables, 3)
    listings = spark.read.parquet(os.path.join(sf001, "car_listings.parquet")).limit(4).toPandas()
    for c in ["brand", "model", "fuel_type", "transmission"]:
        listings[c] = listings[c].map(lambda s: "Nan" if s is None else s.strip().title())
    listings.loc[0, "mileage_km"] = None
    listings.loc[1, "model"] = "Never Seen"
    num, codes = ens.encode(listings)
    phi = ens.shap(num, codes)
    pred = ens.predict_raw(num, codes)
    assert np.allclose(phi.sum(axis=1) + ens.base_value + ens.expected_value, pred, atol=1e-9)
    for row in range(len(listings)):
        assert np.allclose(phi[row], _brute_force(ens, num, codes, row), atol=1e-9)


def test_predictions_follow_the_nodes(spark, sf001):
    tables = bundle_tables(spark, sf001)
    ens = load_ensemble(tables, 4)
    nodes = tables.nodes.where("bundle_id = 4").toPandas().set_index(["tree_id", "node_id"])
    rows = pd.DataFrame(
        {
            "brand": ["Kestra", "Nan", "Unknown Make"],
            "model": ["Corsel", "Nan", "X"],
            "year": [2015, None, 1990],
            "mileage_km": [50000.0, float("nan"), None],
            "fuel_type": ["Petrol", "Hybrid", "Gas"],
            "engine_cc": [1500.0, None, 0.0],
            "transmission": ["Automatic", "Manual", "Nan"],
        }
    )
    num, codes = ens.encode(rows)
    got = ens.predict_raw(num, codes)
    for i, r in rows.iterrows():
        total = ens.base_value
        for t in sorted({k[0] for k in nodes.index}):
            n = 0
            while True:
                node = nodes.loc[(t, n)]
                if node["feature"] is None:
                    total += node["tree_weight"] * node["value"]
                    break
                val = r[node["feature"]]
                if isinstance(val, str):
                    left = val in set(node["left_categories"])
                elif val is None or pd.isna(val):
                    left = bool(node["missing_left"])
                else:
                    left = val <= node["threshold"]
                n = int(node["left_child"] if left else node["right_child"])
        assert abs(total - got[i]) < 1e-9
