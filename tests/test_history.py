"""The stored listing history: any runs in any order end in the same versions."""

import datetime as dt
import random
import tempfile

import pytest

from tabreg.operators import history
from tabreg.sources import runs

SCHEMA = (
    "listing_id bigint, scraped_at timestamp, source string, file_name string, line_no int, brand string, model string, "
    "year int, mileage_km double, fuel_type string, engine_cc double, transmission string, price_m double"
)


def invented_versions(seed=7):
    """Made-up ads: one with most of the versions, equal times from several sources, missing prices."""
    rng = random.Random(seed)
    out = []
    for i in range(300):
        listing = 5 if rng.random() < 0.6 else rng.randrange(1, 12)
        at = dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(150))
        price = None if rng.random() < 0.4 else float(i)
        if rng.random() < 0.5:
            out.append((listing, at, "feed", rng.choice(["a.csv", "b.csv"]), i, "Kestra", None, 2015, 1.0, None, 2.0, None, price))
        elif not any(r[:3] == (listing, at, "listings") for r in out):
            out.append((listing, at, "listings", None, None, None, "Corsel", None, None, "Petrol", None, None, price))
    return out


def expected_timeline(rows):
    best = {}
    for r in rows:
        rank = (r[2] == "feed", r[3] or "", r[4] or 0)
        if (r[0], r[1]) not in best or rank > best[r[0], r[1]][0]:
            best[r[0], r[1]] = (rank, r)
    kept = [best[k][1] for k in sorted(best)]
    out = []
    for i, r in enumerate(kept):
        own = [x for x in kept[:i] if x[0] == r[0]]
        following = kept[i + 1][1] if i + 1 < len(kept) and kept[i + 1][0] == r[0] else None
        before = next((x[12] for x in reversed(own) if x[12] is not None), None)
        out.append((r[0], len(own) + 1, r[1], following, r[2], *r[5:], before))
    return out


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


@pytest.fixture
def many_ranges(spark):
    """Small tables keep all their partitions, so that one ad is cut into several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def test_runs_in_any_order_and_size_give_the_same_timeline(spark, many_ranges):
    rows = invented_versions()
    want = expected_timeline(rows)
    for cuts in ([300], [5, 20, 21, 200, 300]):
        path = tempfile.mkdtemp(prefix="history-")
        mixed = random.Random(len(cuts)).sample(rows, len(rows))
        for lo, hi in zip([0, *cuts], cuts):
            history.add_versions(spark.createDataFrame(mixed[max(0, lo - 3) : hi], SCHEMA), path)
        assert rows_of(history.timeline(history.read_versions(spark, path))) == want


def test_history_without_rows(spark):
    path = tempfile.mkdtemp(prefix="history-")
    assert runs.read_runs(spark, path) is None
    with pytest.raises(FileNotFoundError):
        history.read_versions(spark, path)
    history.add_versions(spark.createDataFrame([], SCHEMA), path)
    assert history.timeline(history.read_versions(spark, path)).count() == 0
