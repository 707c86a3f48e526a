"""Physical plans stay on the JVM except where a tree bundle is evaluated."""

import os

import pytest

from tabreg.plans import listings, models, requests
SCORING = [requests.quote_price_requests, models.regression_report_by_brand, requests.shap_contributions]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SCORING, ids=lambda f: f.__name__)
def test_scoring_uses_arrow_batches_only(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(listings.brand_model_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<brand:string,model:string>" in plan
