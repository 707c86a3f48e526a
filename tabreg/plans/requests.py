"""Jobs over price requests: validation, warnings, quotes and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.text import clean_text
from tabreg.operators import groups, profile, requests, scoring
from tabreg.plans.listings import listings
from tabreg.plans.models import SERVED_BUNDLE, checked_ensemble
from tabreg.sources.bundles import bundle_tables, load_ensemble
from tabreg.sources.tables import append_new, read_table

CURRENT_YEAR = 2026
OLD_BUNDLE = 4
NEW_BUNDLE = 1
REQUEST_FEATURES = [
    ("brand", True, "string"),
    ("model", True, "string"),
    ("year", False, "int"),
    ("mileage_km", False, "double"),
    ("fuel_type", True, "string"),
    ("engine_cc", False, "double"),
    ("transmission", True, "string"),
]


def distinct_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per request_id.

    Redeliveries are identical copies, so a hash ``distinct`` over the whole
    row (folded map-side) gives one row per request id.
    """
    return read_table(spark, base_dir, "price_requests").distinct()


def listing_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """1%-99% bounds of year, mileage and engine size over every listing row."""
    return profile.quantile_bounds(listings(spark, base_dir), requests.RANGE_COLUMNS)


def bundle_feature_types(spark: SparkSession, base_dir: str, bundle_id: int = SERVED_BUNDLE) -> list[tuple[str, bool, str]]:
    """Feature order of a bundle with the request column types."""
    meta = bundle_tables(spark, base_dir).bundles.where(F.col("bundle_id") == bundle_id).select("features").first()
    types = {name: t for name, _, t in REQUEST_FEATURES}
    feats = sorted(meta["features"], key=lambda f: f["position"])
    return [(f["name"], bool(f["is_categorical"]), "string" if f["is_categorical"] else types.get(f["name"], "double")) for f in feats]


def prepare_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """request_id followed by bundle 1's features: clean text, typed numbers."""
    feats = bundle_feature_types(spark, base_dir)
    return requests.align_features(distinct_requests(spark, base_dir), feats, ["request_id"])


def validate_requests(spark: SparkSession, base_dir: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Each request's broken hard limits."""
    return requests.validate_requests(distinct_requests(spark, base_dir), current_year).select(
        "request_id", "is_valid", "violations"
    )


def flag_request_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advisory flags for values outside the listings' 1%-99% ranges."""
    flagged = requests.flag_ranges(distinct_requests(spark, base_dir), listing_bounds(spark, base_dir))
    return flagged.select("request_id", "year_unusual", "mileage_unusual", "engine_unusual", "n_flags")


def training_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct clean (brand, model) pairs of the training table."""
    return groups.training_pairs(listings(spark, base_dir))


def unseen_request_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested clean pairs absent from the training table."""
    req = distinct_requests(spark, base_dir).select(
        "request_id", "submitted_at", clean_text(F.col("brand")).alias("brand"), clean_text(F.col("model")).alias("model")
    )
    pairs = training_pairs(spark, base_dir)
    unseen = req.join(pairs, ["brand", "model"], "left_anti")
    agg = unseen.groupBy("brand", "model").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
    )
    brands = pairs.select("brand").distinct().withColumn("brand_known", F.lit(True))
    return agg.join(brands, "brand", "left").select(
        "brand",
        "model",
        F.coalesce("brand_known", F.lit(False)).alias("brand_known"),
        "requests",
        "first_submitted_at",
        "last_submitted_at",
    )


def request_checks(spark: SparkSession, base_dir: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Distinct requests with validity, range flags and the unseen-pair mark."""
    req = requests.validate_requests(distinct_requests(spark, base_dir), current_year)
    req = requests.flag_ranges(req, listing_bounds(spark, base_dir))
    req = req.withColumns({"clean_brand": clean_text(F.col("brand")), "clean_model": clean_text(F.col("model"))})
    pairs = training_pairs(spark, base_dir).select(
        F.col("brand").alias("clean_brand"), F.col("model").alias("clean_model"), F.lit(True).alias("__seen")
    )
    req = req.join(pairs, ["clean_brand", "clean_model"], "left")
    return req.withColumn("unseen_pair", F.col("__seen").isNull()).drop("__seen")


def daily_request_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: requests, invalid, unusual, unseen-pair and late ones."""
    req = request_checks(spark, base_dir)
    late = F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 1 HOUR")
    return req.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(~F.col("is_valid")).cast("bigint").alias("invalid"),
        F.count_if(F.col("n_flags") > 0).cast("bigint").alias("unusual"),
        F.count_if(F.col("unseen_pair")).cast("bigint").alias("unseen_pair"),
        F.count_if(late).cast("bigint").alias("late"),
    )


QUOTE_COLUMNS = [
    "request_id",
    "is_valid",
    "violations",
    "year_unusual",
    "mileage_unusual",
    "engine_unusual",
    "predicted_m",
    "low_m",
    "high_m",
    "price_text",
    "lkr_text",
]


def quote_requests(req: DataFrame, bounds: DataFrame, ens, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Validate, flag, clean and score a frame of raw requests."""
    checked = requests.validate_requests(req, current_year)
    checked = requests.flag_ranges(checked, bounds)
    predicted = F.when(F.col("is_valid"), scoring.prediction(ens, checked))
    return checked.select("*", *requests.quote_columns(predicted, F.col("is_valid")))


def quote_price_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request validated, flagged and, when valid, quoted with bundle 1."""
    ens = checked_ensemble(spark, base_dir, SERVED_BUNDLE)
    quoted = quote_requests(distinct_requests(spark, base_dir), listing_bounds(spark, base_dir), ens)
    return quoted.select(*QUOTE_COLUMNS)


def write_quotes(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Add quotes of new requests to the table at ``out_path``, and return it; requests quoted there stay as they are."""
    return append_new(quote_price_requests(spark, base_dir), out_path, ["request_id"])


def quote_summary_by_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand and quotes per requested clean (brand, model) pair."""
    ens = checked_ensemble(spark, base_dir, SERVED_BUNDLE)
    req = distinct_requests(spark, base_dir)
    quoted = quote_requests(req, listing_bounds(spark, base_dir), ens).select(
        clean_text(F.col("brand")).alias("brand"),
        clean_text(F.col("model")).alias("model"),
        "is_valid",
        (F.col("year_unusual") | F.col("mileage_unusual") | F.col("engine_unusual")).alias("__unusual"),
        "predicted_m",
    )
    agg = quoted.groupBy("brand", "model").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("is_valid")).cast("bigint").alias("valid"),
        F.count_if(F.col("is_valid") & F.col("__unusual")).cast("bigint").alias("unusual"),
        F.avg("predicted_m").alias("mean_quote_m"),
        F.min("predicted_m").alias("min_quote_m"),
        F.max("predicted_m").alias("max_quote_m"),
    )
    pairs = training_pairs(spark, base_dir).withColumn("in_training", F.lit(True))
    return agg.join(pairs, ["brand", "model"], "left").withColumn(
        "in_training", F.coalesce("in_training", F.lit(False))
    )


def valid_prepared_requests(spark: SparkSession, base_dir: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Model-ready rows of requests that pass the hard limits."""
    feats = bundle_feature_types(spark, base_dir)
    req = requests.validate_requests(distinct_requests(spark, base_dir), current_year).where(F.col("is_valid"))
    return requests.align_features(req, feats, ["request_id"])


def bundle_upgrade_impact(
    spark: SparkSession, base_dir: str, old_bundle: int = OLD_BUNDLE, new_bundle: int = NEW_BUNDLE
) -> DataFrame:
    """Quote movement per valid request when the served bundle is replaced."""
    tables = bundle_tables(spark, base_dir)
    old, new = load_ensemble(tables, old_bundle), load_ensemble(tables, new_bundle)
    rows = valid_prepared_requests(spark, base_dir)
    scored = rows.select(
        "request_id",
        scoring.prediction(old, rows, clean=False).alias("old_m"),
        scoring.prediction(new, rows, clean=False).alias("new_m"),
    )
    change = F.col("new_m") - F.col("old_m")
    pct = F.when(F.col("old_m") != 0, F.lit(100.0) * F.col("change_m") / F.abs(F.col("old_m")))
    return (
        scored.withColumn("change_m", change)
        .withColumn("change_pct", pct)
        .withColumn("moved_10", F.coalesce(F.abs(F.col("change_pct")) > 10, F.lit(False)))
    )


def shap_contributions(spark: SparkSession, base_dir: str, bundle_id: int = SERVED_BUNDLE) -> DataFrame:
    """Per-feature contributions of a bundle to each valid request's quote."""
    ens = load_ensemble(bundle_tables(spark, base_dir), bundle_id)
    rows = valid_prepared_requests(spark, base_dir)
    return scoring.contributions_long(ens, rows, ["request_id"], clean=False)


def explained_predictions(spark: SparkSession, base_dir: str, bundle_id: int = SERVED_BUNDLE) -> DataFrame:
    """Per valid request: contributions array, base value and direct prediction."""
    ens = load_ensemble(bundle_tables(spark, base_dir), bundle_id)
    rows = scoring.spread(valid_prepared_requests(spark, base_dir), ["request_id"])
    return rows.select(
        "request_id",
        scoring.contributions(ens, rows, clean=False).alias("contributions"),
        F.lit(scoring.base_value(ens)).alias("base_value_m"),
        scoring.prediction(ens, rows, clean=False).alias("predicted_m"),
    ), ens


def explained_prediction_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base value plus contributions against the direct prediction, per request."""
    wide, _ = explained_predictions(spark, base_dir)
    total = F.aggregate("contributions", F.lit(0.0), lambda acc, x: acc + x)
    return wide.select(
        "request_id",
        "base_value_m",
        total.alias("contribution_sum"),
        (F.col("base_value_m") + total).alias("explained_m"),
        "predicted_m",
    ).withColumn("abs_diff", F.abs(F.col("explained_m") - F.col("predicted_m")))


def explain_price_requests(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` and bottom ``k`` feature contributions per valid request.

    Each row also carries the request's base value and explained prediction.
    Ranking is an array sort inside each row, so no shuffle is needed.
    """
    wide, ens = explained_predictions(spark, base_dir)
    names = F.array(*[F.lit(f) for f in ens.features])
    items = F.transform(
        F.arrays_zip(F.col("contributions").alias("c"), F.sequence(F.lit(0), F.lit(ens.n_features - 1)).alias("p")),
        lambda z: F.struct(z["c"].alias("c"), z["p"].alias("p")),
    )
    total = F.aggregate("contributions", F.lit(0.0), lambda acc, x: acc + x)
    pos = F.array_sort(items, lambda a, b: F.when(a["c"] > b["c"], -1).when(a["c"] < b["c"], 1).otherwise(a["p"] - b["p"]))
    neg = F.array_sort(items, lambda a, b: F.when(a["c"] < b["c"], -1).when(a["c"] > b["c"], 1).otherwise(a["p"] - b["p"]))
    sides = wide.select(
        "request_id",
        "base_value_m",
        (F.col("base_value_m") + total).alias("explained_m"),
        F.array(
            F.struct(F.lit("positive").alias("side"), F.slice(pos, 1, k).alias("top")),
            F.struct(F.lit("negative").alias("side"), F.slice(neg, 1, k).alias("top")),
        ).alias("__sides"),
    )
    one = sides.select("request_id", "base_value_m", "explained_m", F.explode_outer("__sides").alias("s"))
    ranked = one.select(
        "request_id",
        "base_value_m",
        "explained_m",
        F.col("s.side").alias("side"),
        F.posexplode_outer("s.top").alias("i", "item"),
    )
    return ranked.select(
        "request_id",
        "side",
        (F.col("i") + 1).cast("int").alias("rank"),
        F.element_at(names, F.col("item.p") + 1).alias("feature"),
        F.col("item.c").alias("contribution"),
        "base_value_m",
        "explained_m",
    )

