"""Jobs over asking prices: repair of mistyped ones, and how the market moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.text import clean_columns
from tabreg.operators import prices
from tabreg.plans.listings import LISTING_KEY, listings
from tabreg.session import scratch_path
from tabreg.sources.tables import TEXT_FEATURES
from tabreg.sources.versions import replace_rows


def repaired_listings(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Write every listing version once, in clean text and with its repaired price, as a table to train on.

    The table at ``table_path``, a new one in the checkpoint folder if none is
    named, is replaced in one step and returned; its label is ``repaired_m``.
    """
    versions = clean_columns(listings(spark, base_dir).dropDuplicates(LISTING_KEY), TEXT_FEATURES)
    return replace_rows(prices.repair_prices(versions), table_path or scratch_path(spark, "repaired-listings"), LISTING_KEY, keep_others=False)


def repair_listing_prices(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Asking prices beside the median of like cars, and the price in the unit that was most likely meant."""
    return repaired_listings(spark, base_dir, table_path).select(*LISTING_KEY, "price_m", "median_m", "factor", "repaired_m")


def price_index_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly price level of cars of the same make, model and age; 100 in the earliest month."""
    rows = repaired_listings(spark, base_dir).where("repaired_m is not null and year is not null")
    age = (F.year("scraped_at") - F.col("year").cast("bigint")).alias("age")
    month = F.trunc("scraped_at", "month").alias("month")
    return prices.price_index(rows.select("brand", "model", age, month, F.col("repaired_m").alias("price")), ["brand", "model", "age"])
