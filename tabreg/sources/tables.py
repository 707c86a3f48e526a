"""Reading the listing, feed, request, model and log tables.

Parquet tables are read by name from a folder.  CSV input (the format
listings and uploads arrive in) is read with every column as text under a
declared schema, missing-value tokens are nulled, and typed columns are cast
with ``try_cast`` so a bad value becomes NULL instead of failing the job.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.numbers import is_missing_token, parse_number
from tabreg.functions.text import clean_text
from tabreg.sources import fs

LISTING_COLUMNS = [
    "listing_id",
    "scraped_at",
    "posted_at",
    "brand",
    "model",
    "year",
    "mileage_km",
    "fuel_type",
    "engine_cc",
    "transmission",
    "price_m",
]
TEXT_FEATURES = ["brand", "model", "fuel_type", "transmission"]
NUMERIC_FEATURES = ["year", "mileage_km", "engine_cc"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("mileage", T.StringType()),
        T.StructField("fuel", T.StringType()),
        T.StructField("engine", T.StringType()),
        T.StructField("transmission", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_headed_csv(spark: SparkSession, path: str, names: list[str], line_sep: str = "\n") -> DataFrame:
    """The columns ``names`` of headed CSV files as text, each found by its own file's header.

    ``path`` is a file or a folder of files.  Columns may stand in another
    order in every file, and values may hold line breaks, so each file is read
    by one task; deliver large tables in many files.  No file has more columns
    than the first.  A file whose header lacks one of the names ends the job.
    """
    reader = spark.read.option("escape", '"').option("multiLine", True).option("lineSep", line_sep)
    raw = reader.csv(path)
    raw = raw.select(*raw.columns, F.col("_metadata.file_path").alias("__file"))

    def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places = None, []
        for batch in batches:
            ends = pc.run_end_encode(batch["__file"])
            start = 0
            for end, own in zip(ends.run_ends.to_pylist(), ends.values.to_pylist(), strict=True):
                part = batch.slice(start, end - start)
                start = end
                if own != file:
                    header = [str(column[0]).removeprefix("\ufeff") for column in part.columns[:-1]]
                    if absent := set(names) - set(header):
                        raise ValueError(f"{own}: the header lacks {sorted(absent)}")
                    file, places, part = own, [header.index(name) for name in names], part.slice(1)
                yield pa.RecordBatch.from_arrays([part.column(place) for place in places], names)

    return raw.mapInArrow(by_header, T.StructType([T.StructField(name, T.StringType()) for name in names]))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV files with a declared schema, matching each file's columns by name.

    Every column is read as text first; missing-value tokens become NULL;
    numeric columns are parsed with the strict number rules and integral
    ones keep only whole values.  ``rename`` maps file headers to column
    names of ``schema``.  See ``read_headed_csv`` for what files may look like.
    """
    headers = {name: header for header, name in (rename or {}).items()}
    raw = read_headed_csv(spark, path, [headers.get(f.name, f.name) for f in schema.fields]).toDF(*schema.names)
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            out.append(F.when(is_missing_token(c), F.lit(None)).otherwise(c).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(parse_number(c).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            v = parse_number(c)
            # Digits alone are taken as they are: a double has too few for the longest whole numbers.
            out.append(F.coalesce(F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast(f.dataType)), F.when(v == F.floor(v), v.try_cast(f.dataType))).alias(f.name))
        else:
            out.append(F.when(is_missing_token(c), F.lit(None)).otherwise(c).try_cast(f.dataType).alias(f.name))
    return raw.select(*out)


def load_reference(
    spark: SparkSession,
    path: str,
    text_cols=TEXT_FEATURES,
    numeric_cols=NUMERIC_FEATURES,
) -> DataFrame | None:
    """Optional lookup table for dropdowns and range checks.

    Reads a Parquet table, cleans whichever text columns exist and turns
    whichever numeric ones exist into doubles, NULL where a text is no number.  Returns None only when the path
    does not exist; any other failure is raised.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    df = spark.read.parquet(path)
    cols = {c: clean_text(F.col(c)) for c in text_cols if c in df.columns}
    cols.update({c: parse_number(F.col(c).cast("string")) for c in numeric_cols if c in df.columns})
    return df.withColumns(cols)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` the Parquet table at ``path`` lacks, and return the table.

    The table is created if it is absent.  Null keys equal each other.
    """
    spark = rows.sparkSession
    new = rows
    if fs.exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).select([F.col(k).alias(f"__held_{k}") for k in keys])
        new = rows.join(held, [F.col(k).eqNullSafe(F.col(f"__held_{k}")) for k in keys], "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


#: Headers of listing files whose names differ from the table's columns.
LISTING_HEADERS = {
    "Brand": "brand",
    "Model": "model",
    "Year": "year",
    "Mileage (km)": "mileage_km",
    "Fuel type": "fuel_type",
    "Engine capacity (CC)": "engine_cc",
    "Transmission": "transmission",
    "Price (M)": "price_m",
}

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("mileage_km", T.DoubleType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("engine_cc", T.DoubleType()),
        T.StructField("transmission", T.StringType()),
        T.StructField("price_m", T.DoubleType()),
    ]
)


def load_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed listings table from headed CSV files, whatever the order of their columns."""
    return read_csv_table(spark, path, LISTING_SCHEMA, LISTING_HEADERS)
