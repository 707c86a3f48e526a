"""Properties of splits, clipping and the rare-pair filter on generated rows."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabreg.operators import clean, groups

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1, max_size=60))
def test_clipping_keeps_rows_and_nulls(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    out = {r["id"]: r["v"] for r in clean.winsorize(df, ["v"]).collect()}
    assert len(out) == len(values)
    for i, v in enumerate(values):
        assert (out[i] is None) == (v is None)


@SETTINGS
@given(st.lists(st.sampled_from(["a", "b", "c", "d", None]), min_size=1, max_size=60))
def test_no_small_group_survives(spark, brands):
    df = spark.createDataFrame([(b, "m") for b in brands], "brand string, model string")
    kept = groups.drop_rare_groups(df)
    counts = {}
    for r in kept.collect():
        counts[r["brand"]] = counts.get(r["brand"], 0) + 1
    full = {b: brands.count(b) for b in set(brands)}
    assert all(c > 3 for c in counts.values())
    assert all(counts.get(b, 0) == (n if n > 3 else 0) for b, n in full.items())
