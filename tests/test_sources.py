"""Reading CSV uploads, the optional reference table, and saved models."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tabreg.functions.numbers import MISSING_TOKENS
from tabreg.sources.tables import LISTING_HEADERS, LISTING_SCHEMA, load_listing_csv, load_reference, read_csv_table

# Made-up upload rows for the test: quoted commas, doubled quotes, NA tokens, bad numbers.
CSV = '''Brand,Model,Year,Mileage (km),Price (M)
toyota,"Axio, G",2015,"45,000",4.5
 HONDA ,"Fit ""RS""",2018.0,NA,n/a
NA,Vitz,2015/01,1e3,inf
,#N/A,,12d,-1
'''


def test_csv_reader_nulls_tokens_and_parses_strictly(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "upload.csv")
    with open(path, "w") as fh:
        fh.write(CSV)
    schema = T.StructType(
        [
            T.StructField("brand", T.StringType()),
            T.StructField("model", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("mileage_km", T.DoubleType()),
            T.StructField("price_m", T.DoubleType()),
        ]
    )
    rename = {"Brand": "brand", "Model": "model", "Year": "year", "Mileage (km)": "mileage_km", "Price (M)": "price_m"}
    rows = read_csv_table(spark, path, schema, rename).collect()
    assert [r["brand"] for r in rows] == ["toyota", " HONDA ", None, None]
    assert [r["model"] for r in rows] == ["Axio, G", 'Fit "RS"', "Vitz", None]
    assert [r["year"] for r in rows] == [2015, 2018, None, None]
    assert [r["mileage_km"] for r in rows] == [None, None, 1000.0, None]
    assert [r["price_m"] for r in rows] == [4.5, None, float("inf"), -1.0]


def test_reference_table_is_optional(spark, data_root):
    assert load_reference(spark, os.path.join(tempfile.mkdtemp(prefix="ref-"), "absent.parquet")) is None
    ref = load_reference(spark, os.path.join(data_root, "sf0.001", "car_listings.parquet"))
    row = ref.where("brand is not null").select("brand", "year").first()
    assert row["brand"] == row["brand"].strip().title()
    assert isinstance(row["year"], float)


def test_csv_columns_are_matched_by_name(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "listings.csv")
    with open(path, "w") as fh:
        fh.write("model,brand,price_m\nAxio,Toyota,4.5\n")  # made up for the test
    schema = T.StructType([T.StructField("brand", T.StringType()), T.StructField("model", T.StringType()), T.StructField("price_m", T.DoubleType())])
    assert [tuple(r) for r in read_csv_table(spark, path, schema).collect()] == [("Toyota", "Axio", 4.5)]


def test_listing_files_with_other_column_orders_give_every_value_back(spark, data_root):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made up for the test: line breaks, quotes, commas, outer spaces, long ids and all digits.
    odd = [
        (9007199254740993, "2026-01-02 03:04:05.678901", None, ' "a",\r\nb\t', "\n", 2015, float("inf"), "  ", 0.1 + 0.2, "日本\r", 1.5e-7),
        (1, "2026-01-02 03:04:05", "2026-01-01 00:00:00.000001", "'x", '"', None, -0.0, "\\", 1e300, "a\\\"b", None),
    ]
    rows = spark.createDataFrame(odd, ", ".join(f"{f.name} {'string' if f.name.endswith('_at') else f.dataType.simpleString()}" for f in LISTING_SCHEMA))
    rows = rows.withColumns({c: F.col(c).cast("timestamp") for c in ("scraped_at", "posted_at")})
    rows = rows.unionByName(spark.read.parquet(os.path.join(data_root, "sf0.001", "car_listings.parquet")))
    headers = {name: header for header, name in LISTING_HEADERS.items()}
    texts = [F.col(f.name).cast("string").alias(headers.get(f.name, f.name)) for f in LISTING_SCHEMA]
    for part, order in enumerate((texts, texts[::-1])):
        chosen = rows.where(F.pmod("listing_id", F.lit(2)) == part).select(*order)
        chosen.write.mode("append").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder + "/files")
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    expected = rows.select([F.expr(f"if({f.name} in ({tokens}), null, {f.name})" if f.dataType == T.StringType() else f"nullif({f.name}, double('nan'))" if f.dataType == T.DoubleType() else f.name).alias(f.name) for f in LISTING_SCHEMA])
    loaded = load_listing_csv(spark, folder + "/files")
    assert loaded.schema == LISTING_SCHEMA
    assert sorted(map(str, loaded.collect())) == sorted(map(str, expected.collect()))


def test_a_file_without_a_needed_column_ends_the_load(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "listings.csv")
    with open(path, "w") as fh:
        fh.write("model,price\nAxio,4.5\n")  # made up for the test
    with pytest.raises(Exception, match="lacks"):
        read_csv_table(spark, path, T.StructType([T.StructField("brand", T.StringType())])).collect()


def test_reference_numbers_that_are_no_numbers_become_null(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ref-"), "reference.parquet")
    spark.createDataFrame([("toyota", "2015 model"), ("honda", "2018")], "brand string, year string").write.parquet(path)
    assert {tuple(r) for r in load_reference(spark, path).collect()} == {("Toyota", None), ("Honda", 2018.0)}
