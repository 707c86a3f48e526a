from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tabreg.functions.numbers import DIGITS_PATTERN
from tabreg.functions.text import clean_text
from tabreg.session import checkpoint_dir, get_session


def test_a_preset_number_of_shuffle_partitions_stays(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        assert get_session("local[4]").conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_cluster_without_a_shared_folder_is_refused():
    session = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="local-cluster[2,1,1024]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)


def test_text_without_case_does_not_join_words(spark):
    rows = spark.createDataFrame([("日本toyota",), ("toyotaⅷx",), ("o'neil 2wd",)], "t string")
    assert [r[0] for r in rows.select(clean_text(F.col("t"))).collect()] == ["日本Toyota", "Toyotaⅷx", "O'Neil 2Wd"]


def test_digits_end_with_the_text(spark):
    rows = spark.createDataFrame([("123",), ("123\n",)], "t string")
    assert [r[0] for r in rows.select(F.col("t").rlike(DIGITS_PATTERN)).collect()] == [True, False]
