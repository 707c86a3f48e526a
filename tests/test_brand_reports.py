"""Reports per brand and day agree with the overall reports and with values worked out by hand."""

import datetime as dt
import statistics

import pytest

from tabreg.plans import market, models


def test_bundles_per_brand_agree_with_the_overall_reports(spark, sf001):
    rows = models.bundle_group_report(spark, sf001).collect()
    served = {r["brand"]: r for r in rows if r["bundle_id"] == models.SERVED_BUNDLE}
    for want in models.regression_report_by_brand(spark, sf001).collect():
        assert served[want["brand"]]["mae"] == pytest.approx(want["mae"])
        assert served[want["brand"]]["n_rows"] == want["n_rows"]
    every = {r["bundle_id"]: r for r in rows if r["brand"] == "*ALL*"}
    for want in models.bundle_comparison_report(spark, sf001).collect():
        assert every[want["bundle_id"]]["rmse"] == pytest.approx(want["rmse"])
    for brand in served:
        own = sorted((r for r in rows if r["brand"] == brand), key=lambda r: (r["mae"], r["bundle_id"]))
        assert [r["rank"] for r in own] == list(range(1, len(every) + 1))


def test_contributions_per_brand_add_up_to_the_summary(spark, sf001):
    rows = models.shap_summary_by_brand(spark, sf001).collect()
    for want in models.shap_summary(spark, sf001).collect():
        own = [r for r in rows if r["feature"] == want["feature"]]
        mean = sum(r["n_rows"] * r["mean_abs"] for r in own) / sum(r["n_rows"] for r in own)
        assert mean == pytest.approx(want["mean_abs"])


def test_daily_quotes(spark):
    day, other = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    rows = [(day, "Kestra", 2.0), (day, "Kestra", 5.0), (day, "Nan", 11.0), (other, "Kestra", 3.0)]
    got = {(r["day"], r["brand"]): tuple(r)[2:] for r in market.daily_quotes(spark.createDataFrame(rows, "day date, brand string, predicted_m double")).collect()}
    assert got[day, "Kestra"] == pytest.approx((2, 3.5, statistics.stdev([2, 5]), 2.0, 5.0))
    assert got[day, "*ALL*"] == pytest.approx((3, 6.0, statistics.stdev([2, 5, 11]), 2.0, 11.0))
    assert got[day, "Nan"] == (1, 11.0, None, 11.0, 11.0)
    assert len(got) == 5
