"""Jobs that set the model's prices against the current ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.text import clean_text
from tabreg.operators import drift, nearest, profile, requests, scoring
from tabreg.operators.evaluate import ALL
from tabreg.plans.feeds import current_listings
from tabreg.plans.listings import prepare_training_listings
from tabreg.plans.models import SERVED_BUNDLE, checked_ensemble, listing_residuals
from tabreg.plans.requests import CURRENT_YEAR, bundle_feature_types, distinct_requests
from tabreg.session import scratch_path, stored
from tabreg.sources.bundles import bundle_tables, load_ensemble
from tabreg.sources.versions import replace_rows

#: Half width of the suggested price range, as a share of the prediction.
BAND = 0.10
#: Fewest past errors from which a make gets a range of its own.
LEAST_ERRORS = 20


def rate_current_listings(spark: SparkSession, base_dir: str, ratings_path: str | None = None) -> DataFrame:
    """Every current ad with a price, rated 'below', 'within' or 'above' the suggested range.

    Ratings are written to the stored table at ``ratings_path``, a new one in
    the checkpoint folder if none is named, and replace earlier ones of the
    same ads.  The whole table is returned.
    """
    ens = load_ensemble(bundle_tables(spark, base_dir), SERVED_BUNDLE)
    ads = current_listings(spark, base_dir).where("price_m is not null")
    rated = ads.select("listing_id", "source", "price_m", scoring.prediction(ens, ads).alias("predicted_m"))
    rated = rated.withColumns({"low_m": (1 - BAND) * F.col("predicted_m"), "high_m": (1 + BAND) * F.col("predicted_m")})
    rating = F.when(F.col("price_m") < F.col("low_m"), "below").when(F.col("price_m") > F.col("high_m"), "above").otherwise("within")
    return replace_rows(rated.withColumn("rating", rating), ratings_path or scratch_path(spark, "ratings"), ["listing_id"])


def valid_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests that keep all hard limits."""
    return requests.validate_requests(distinct_requests(spark, base_dir), CURRENT_YEAR).where("is_valid")


def comparable_listings(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For every valid request the ``k`` current ads of the same make, model and year with the nearest mileage."""
    ads = stored(current_listings(spark, base_dir).where("price_m is not null and abs(price_m) < double('infinity')"), "current-ads")
    wanted = valid_requests(spark, base_dir).select(
        "request_id", clean_text(F.col("brand"), None).alias("brand"), clean_text(F.col("model"), None).alias("model"), "year", "mileage_km"
    )
    found = nearest.nearest_within(stored(wanted, "wanted"), ads, ["brand", "model", "year"], "mileage_km", "request_id", "listing_id", k)
    return found.join(ads.select("listing_id", "mileage_km", "price_m"), "listing_id").select(
        "request_id", "rank", "listing_id", "mileage_km", "price_m", F.col("gap").alias("mileage_gap")
    )


def request_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and model feature, the distance between requested cars and the training listings."""
    features = bundle_feature_types(spark, base_dir)
    text = [name for name, categorical, _ in features if categorical]
    numbers = [name for name, categorical, _ in features if not categorical]
    month = F.trunc("submitted_at", "month").alias("month")
    asked = requests.align_features(distinct_requests(spark, base_dir), features, ["request_id", "submitted_at"])
    asked = stored(asked.select(month, *text, *numbers), "asked")
    baseline = stored(prepare_training_listings(spark, base_dir).select(*text, *numbers), "baseline")
    parts = []
    if text:
        parts.append(drift.text_distance(baseline, asked, text, "month"))
    if numbers:
        parts.append(drift.number_distance(baseline, asked, numbers, "month"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def error_ranges(residuals: DataFrame, least_errors: int = LEAST_ERRORS) -> DataFrame:
    """``basis``, ``low`` and ``high``: 5% and 95% percentiles of actual over predicted price.

    One row for each brand with at least ``least_errors`` usable rows, and one
    for all rows together.
    """
    ratios = residuals.where("predicted > 0").select("brand", (F.col("actual") / F.col("predicted")).alias("value"))
    enough = ratios.groupBy("brand").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_errors).select("brand")
    own = ratios.join(enough, "brand", "left_semi").select(F.col("brand").alias("column_name"), "value")
    every = ratios.select(F.lit(ALL).alias("column_name"), "value")
    found = profile.exact_percentiles(own.unionByName(every), [0.05, 0.95])
    return found.select(F.col("column_name").alias("basis"), F.col("q0").alias("low"), F.col("q1").alias("high"))


def calibrated_quote_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes of valid requests with ranges that nine in ten past prices of the make kept."""
    ranges = stored(error_ranges(stored(listing_residuals(spark, base_dir).select("brand", "actual", "predicted"), "residuals")), "error-ranges")
    ens = checked_ensemble(spark, base_dir, SERVED_BUNDLE)
    asked = valid_requests(spark, base_dir)
    quoted = asked.select("request_id", clean_text(F.col("brand")).alias("brand"), scoring.prediction(ens, asked).alias("predicted_m"))
    return with_ranges(quoted, ranges)


def quote_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, mean, spread and range of each day's quotes, per clean brand and for all brands together."""
    ens = checked_ensemble(spark, base_dir, SERVED_BUNDLE)
    asked = valid_requests(spark, base_dir)
    quoted = asked.select(
        F.to_date("submitted_at").alias("day"), clean_text(F.col("brand")).alias("brand"), scoring.prediction(ens, asked).alias("predicted_m")
    )
    return daily_quotes(quoted)


def daily_quotes(quoted: DataFrame) -> DataFrame:
    """Statistics of ``predicted_m`` per ``day`` and ``brand``, and per day under ``*ALL*``."""
    value = F.col("predicted_m")
    found = quoted.rollup("day", "brand").agg(
        F.grouping("day").alias("__every_day"),
        F.grouping("brand").alias("__every_brand"),
        F.count(F.lit(1)).alias("quotes"),
        F.avg(value).alias("mean_m"),
        F.stddev_samp(value).alias("std_m"),
        F.min(value).alias("min_m"),
        F.max(value).alias("max_m"),
    )
    brand = F.when(F.col("__every_brand") == 1, F.lit(ALL)).otherwise(F.col("brand"))
    return found.where("__every_day = 0").withColumn("brand", brand).drop("__every_day", "__every_brand")


def with_ranges(quoted: DataFrame, ranges: DataFrame) -> DataFrame:
    """Quotes with the range of their brand, or of all rows where the brand has none."""
    every = ranges.where(F.col("basis") == ALL).agg(F.max("low").alias("all_low"), F.max("high").alias("all_high"))
    own = ranges.where(F.col("basis") != ALL).withColumnRenamed("basis", "brand").withColumn("own", F.lit(True))
    joined = quoted.join(own, "brand", "left").crossJoin(F.broadcast(every))

    def limit(name: str):
        ratio = F.when(F.col("own"), F.col(name)).otherwise(F.col(f"all_{name}"))
        return F.when(F.col("predicted_m") > 0, F.col("predicted_m") * ratio).alias(f"{name}_m")

    basis = F.when(F.col("own"), F.col("brand")).otherwise(F.lit(ALL)).alias("basis")
    return joined.select("request_id", "brand", basis, "predicted_m", limit("low"), limit("high"))
