"""Jobs that add to stored tables: repeated and stopped runs end with the same rows."""

import tempfile

from tabreg.operators import  groups
from tabreg.sources.tables import append_new


def _rows(df):
    return sorted(df.collect(), key=str)


def test_new_rows_are_added_once(spark):
    path = tempfile.mkdtemp(prefix="append-") + "/table"
    schema = "name string, n int, v double"
    first = spark.createDataFrame([("a", 1, 1.0), (None, 1, 2.0)], schema)
    more = spark.createDataFrame([("a", 1, 9.0), (None, 1, 9.0), ("a", 2, 3.0), ("b", None, 4.0)], schema)
    append_new(first, path, ["name", "n"])
    append_new(more, path, ["name", "n"])
    table = append_new(more, path, ["name", "n"])
    assert sorted(r["v"] for r in table.collect()) == [1.0, 2.0, 3.0, 4.0]


def test_training_pairs_have_more_than_three_rows(spark):
    rows = [("kestra", "corsel")] * 3 + [(" Kestra ", "CORSEL")] + [("kestra", "rare")] * 3 + [(None, None)] * 4
    pairs = groups.training_pairs(spark.createDataFrame(rows, "brand string, model string"))
    assert _rows(pairs) == [("Kestra", "Corsel"), ("Nan", "Nan")]
