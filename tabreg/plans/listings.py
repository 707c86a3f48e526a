"""Jobs over the scraped listings: cleaning, profiling, rare pairs, splits.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame; nothing is computed until the caller acts on it (a few jobs
need one small action, such as a count, to size their output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.text import clean_columns
from tabreg.operators import clean, encode, groups, profile, snapshot, split
from tabreg.session import stored
from tabreg.sources.tables import LISTING_COLUMNS, NUMERIC_FEATURES, TEXT_FEATURES, read_table

LABEL = "price_m"
ID_COLUMNS = ["listing_id", "scraped_at", "posted_at"]
LISTING_KEY = ["listing_id", "scraped_at"]
BOUNDED_COLUMNS = ["year", "mileage_km", "engine_cc", "price_m"]
CLIPPED_COLUMNS = ["price_m", "mileage_km", "engine_cc"]
# Dropdown values the app falls back to when the listings give none.
VOCABULARY_FALLBACKS = {
    "brand": ["Toyota"],
    "fuel_type": ["Petrol", "Diesel", "Hybrid", "Electric"],
    "transmission": ["Automatic", "Manual", "Tiptronic"],
}


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "car_listings")


def normalize_listing_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing row with brand, model, fuel and transmission in clean form."""
    return clean_columns(listings(spark, base_dir), TEXT_FEATURES)


def brand_model_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per clean (brand, model) pair."""
    return groups.brand_model_counts(listings(spark, base_dir))


def rare_brand_models(spark: SparkSession, base_dir: str, below: int = 10) -> DataFrame:
    """Pairs seen fewer than ``below`` times, smallest first."""
    return groups.rare_groups(brand_model_counts(spark, base_dir), below)


def rare_count_distribution(spark: SparkSession, base_dir: str, below: int = 10) -> DataFrame:
    """Number of rare pairs with each row count."""
    rare = brand_model_counts(spark, base_dir).where(F.col("n_rows") < below)
    return groups.count_distribution(rare).select(
        F.col("n_rows").cast("bigint"), F.col("pairs").cast("bigint"), F.col("rows").cast("bigint")
    )


def mark_rare_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row tagged by whether its pair is removed before training."""
    return groups.mark_rare_pairs(listings(spark, base_dir))


def prepare_training_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean text, then drop every row of a pair with three rows or fewer."""
    return groups.prepare_training_listings(listings(spark, base_dir)).select(*LISTING_COLUMNS)


def write_training_listings(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the training table and return row counts before and after the filter."""
    raw = listings(spark, base_dir)
    prepared = groups.prepare_training_listings(raw).select(*LISTING_COLUMNS)
    prepared.write.parquet(out_path)
    written = spark.read.parquet(out_path)
    return profile.table_shape(raw, "raw").unionByName(profile.table_shape(written, "filtered"))


def listing_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts before and after the rare-pair filter."""
    raw = listings(spark, base_dir)
    filtered = prepare_training_listings(spark, base_dir)
    return profile.table_shape(raw, "raw").unionByName(profile.table_shape(filtered, "filtered"))


def listing_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` listing rows by (scraped_at, listing_id)."""
    return profile.preview(listings(spark, base_dir), ["scraped_at", "listing_id"], n)


def missing_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per listing column."""
    return profile.missing_counts(listings(spark, base_dir))


def distinct_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct clean values per text column."""
    return profile.distinct_counts(listings(spark, base_dir), TEXT_FEATURES)


def approx_distinct_value_counts(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listing ids and clean text values."""
    return profile.approx_distinct_counts(listings(spark, base_dir), TEXT_FEATURES, ["listing_id"], rsd)


def category_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean text values in order of first appearance."""
    return profile.first_seen(listings(spark, base_dir), TEXT_FEATURES)


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, percentiles and max of price, mileage and engine size."""
    return profile.describe(listings(spark, base_dir), ["price_m", "mileage_km", "engine_cc"])


def quantile_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 1% and 99% bounds of year, mileage, engine size and price."""
    return profile.quantile_bounds(listings(spark, base_dir), BOUNDED_COLUMNS)


def approx_quantile_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1% and 99% bounds for very large tables."""
    return profile.approx_quantile_bounds(listings(spark, base_dir), BOUNDED_COLUMNS)


def winsorize_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price, mileage and engine size clipped to their own 1%-99% bounds."""
    return clean.winsorize(listings(spark, base_dir), CLIPPED_COLUMNS)


def price_outlier_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listing versions with a value outside its column's 1%-99% range."""
    raw = listings(spark, base_dir)
    bounds = profile.quantile_bounds(raw, BOUNDED_COLUMNS)
    versions = raw.select(*LISTING_KEY, *BOUNDED_COLUMNS).distinct()
    names = {"year": "year_out", "mileage_km": "mileage_out", "engine_cc": "engine_out", "price_m": "price_out"}
    flagged = clean.flag_outliers(versions, BOUNDED_COLUMNS, bounds, names)
    return flagged.where(F.col("n_out") > 0).select(*LISTING_KEY, *BOUNDED_COLUMNS, *names.values(), "n_out")


def text_variant_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw spellings behind each clean text value."""
    return profile.variant_report(listings(spark, base_dir), TEXT_FEATURES)


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted dropdown values of brand, fuel type and transmission."""
    return profile.vocabulary(listings(spark, base_dir), ["brand", "fuel_type", "transmission"], VOCABULARY_FALLBACKS)


def models_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted models of every brand."""
    return profile.dependent_vocabulary(listings(spark, base_dir), "brand", "model")


def latest_listing_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest version of every listing with how often it was seen."""
    return snapshot.latest_versions(listings(spark, base_dir))


def feature_spec(spark: SparkSession, base_dir: str, label: str = LABEL) -> DataFrame:
    """Ordered model features of the listing schema with categorical flags and types."""
    schema = listings(spark, base_dir).schema
    rows = []
    for f in schema.fields:
        if f.name in ID_COLUMNS or f.name == label:
            continue
        rows.append((f.name, len(rows), f.dataType.simpleString() == "string", f.dataType.simpleString().upper()))
    return spark.createDataFrame(rows, "feature string, position int, is_categorical boolean, data_type string")


def labelled_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training listings with a usable label (not NULL, not NaN)."""
    prepared = prepare_training_listings(spark, base_dir)
    return prepared.where(F.col(LABEL).isNotNull() & ~F.isnan(LABEL))


def split_rows(spark: SparkSession, base_dir: str, keep_rank: bool = False) -> DataFrame:
    """Labelled training rows with their seeded 70/15/15 split."""
    return split.assign_splits(labelled_training_rows(spark, base_dir), LISTING_KEY, seed=42, keep_rank=keep_rank)


def split_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled training row's split."""
    return split_rows(spark, base_dir).select(*LISTING_KEY, "split")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and percentage per split."""
    counts = split.split_summary(split_rows(spark, base_dir))
    names = spark.createDataFrame([("train",), ("validation",), ("test",)], "split string")
    return names.join(counts, "split", "left").select(
        "split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), F.coalesce("pct", F.lit(0.0)).alias("pct")
    )


def assign_cv_folds(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Training-split rows divided into ``k`` near-equal folds."""
    train = split_rows(spark, base_dir, keep_rank=True).where(F.col("split") == "train")
    return split.assign_folds(train, k).select(*LISTING_KEY, "fold")


def encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category dictionaries of the text features on the training split, plus an unseen slot."""
    train = split_rows(spark, base_dir).where(F.col("split") == "train")
    long = profile.text_long(train, TEXT_FEATURES, clean=False)
    levels = long.groupBy(F.col("column_name").alias("feature"), F.col("value").alias("level")).agg(
        F.count(F.lit(1)).cast("bigint").alias("train_rows")
    )
    indexed = profile.positions_within(levels, "feature", [F.col("train_rows").desc(), F.col("level").asc()], "index")
    unseen = levels.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("index")).select(
        "feature", F.lit(None).cast("string").alias("level"), "index", F.lit(0).cast("bigint").alias("train_rows")
    )
    return indexed.select("feature", "level", "index", "train_rows").unionByName(unseen)


def target_encode_categories(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Mean-price encodings of the text features for each held-out fold of the training split, and for none (-1)."""
    train = split_rows(spark, base_dir, keep_rank=True).where(F.col("split") == "train")
    return encode.mean_encodings(stored(split.assign_folds(train, k).select("fold", LABEL, *TEXT_FEATURES), "folds"), TEXT_FEATURES, LABEL, k)
