"""Request explanations agree with the contributions they are built from."""

import os

import pandas as pd

from tabreg.plans import requests


def test_drivers_are_the_top_and_bottom_contributions(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    contrib = requests.shap_contributions(spark, base).toPandas()
    drivers = requests.explain_price_requests(spark, base).toPandas()
    check = requests.explained_prediction_check(spark, base).toPandas()
    assert (check["abs_diff"] <= 1e-9 * check["predicted_m"].abs().clip(lower=1.0)).all()
    assert set(drivers["request_id"]) == set(contrib["request_id"])
    for rid, g in list(contrib.groupby("request_id"))[:50]:
        pos = g.sort_values(["contribution", "position"], ascending=[False, True]).head(5)
        neg = g.sort_values(["contribution", "position"], ascending=[True, True]).head(5)
        d = drivers[drivers["request_id"] == rid]
        got_pos = d[d["side"] == "positive"].sort_values("rank")
        got_neg = d[d["side"] == "negative"].sort_values("rank")
        assert list(got_pos["feature"]) == list(pos["feature"])
        assert list(got_neg["feature"]) == list(neg["feature"])
        assert list(got_pos["rank"]) == [1, 2, 3, 4, 5]
        explained = check.loc[check["request_id"] == rid, "explained_m"].iloc[0]
        assert abs(d["explained_m"].iloc[0] - explained) < 1e-9
    assert pd.api.types.is_float_dtype(contrib["base_value_m"])
    assert contrib["base_value_m"].nunique() == 1
