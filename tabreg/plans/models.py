"""Jobs that score listings with exported bundles and analyse the errors.

Evaluation rows are the distinct listing versions with a usable asking
price; the prediction is bundle 1's unless a job says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.text import clean_columns, clean_text_in_batches
from tabreg.operators import evaluate, model_audit, profile, scoring
from tabreg.plans.listings import LISTING_KEY, labelled_training_rows, listings
from tabreg.session import stored
from tabreg.sources.bundles import BundleError, bundle_tables, load_ensemble
from tabreg.sources.tables import TEXT_FEATURES

SERVED_BUNDLE = 1


def listing_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (listing_id, scraped_at); equal keys are identical copies, so ``distinct`` suffices."""
    return listings(spark, base_dir).distinct()


def evaluation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listing versions whose asking price is present and not NaN."""
    v = listing_versions(spark, base_dir)
    return v.where(F.col("price_m").isNotNull() & ~F.isnan("price_m"))


def clean_evaluation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation rows with clean text, for jobs that score them with several bundles."""
    return clean_columns(evaluation_rows(spark, base_dir), TEXT_FEATURES)


def checked_ensemble(spark: SparkSession, base_dir: str, bundle_id: int):
    """Compile a bundle after its structural check; stop if it is missing or invalid."""
    tables = bundle_tables(spark, base_dir)
    check = model_audit.validate_bundles(
        tables.bundles.where(F.col("bundle_id") == bundle_id), tables.nodes.where(F.col("bundle_id") == bundle_id)
    ).collect()
    if not check:
        raise BundleError(f"bundle {bundle_id} is missing")
    if not check[0]["is_valid"]:
        raise BundleError(f"bundle {bundle_id} is invalid: {check[0]['problems']}")
    return load_ensemble(tables, bundle_id)


def predict_listing_prices(spark: SparkSession, base_dir: str, bundle_id: int = SERVED_BUNDLE) -> DataFrame:
    """Every listing version scored with a bundle, in millions of rupees."""
    ens = load_ensemble(bundle_tables(spark, base_dir), bundle_id)
    v = listing_versions(spark, base_dir)
    return v.select(*LISTING_KEY, F.lit(bundle_id).cast("bigint").alias("bundle_id"), scoring.prediction(ens, v).alias("predicted_m"))


def listing_residuals(spark: SparkSession, base_dir: str, bundle_id: int = SERVED_BUNDLE) -> DataFrame:
    """Evaluation rows with actual, predicted, absolute and relative error."""
    ens = load_ensemble(bundle_tables(spark, base_dir), bundle_id)
    rows = evaluation_rows(spark, base_dir)
    scored = rows.select(
        *LISTING_KEY,
        clean_text_in_batches(F.col("brand")).alias("brand"),
        clean_text_in_batches(F.col("model")).alias("model"),
        F.col("price_m").alias("actual"),
        scoring.prediction(ens, rows).alias("predicted"),
    )
    return evaluate.with_residuals(scored)


def regression_report_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of bundle 1 per clean brand and overall."""
    return evaluate.regression_report(listing_residuals(spark, base_dir), "brand").select(
        "brand", "n_rows", "r2", "mse", "rmse", "mae", "nmse", "nmae"
    )


def extreme_error_listings(spark: SparkSession, base_dir: str, threshold: float = 20.0) -> DataFrame:
    """Evaluated listings with relative error above ``threshold`` percent."""
    return evaluate.extreme_errors(listing_residuals(spark, base_dir), threshold)


def extreme_error_rate(spark: SparkSession, base_dir: str, threshold: float = 20.0) -> DataFrame:
    """Share of extreme errors per clean brand and overall."""
    return evaluate.extreme_error_rate(listing_residuals(spark, base_dir), "brand", threshold)


def worst_predictions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest relative errors per brand among extreme rows."""
    extreme = extreme_error_listings(spark, base_dir)
    order = [F.col("rel_error_pct").desc(), F.col("listing_id").asc(), F.col("scraped_at").asc()]
    top = evaluate.worst_predictions(extreme, "brand", order, k)
    return top.select("brand", "rank", "listing_id", "scraped_at", "model", "actual", "predicted", "abs_error", "rel_error_pct")


def error_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions within +-10%, +-20% and outside, per brand and overall."""
    return evaluate.error_band_counts(listing_residuals(spark, base_dir), "brand").select(
        "brand", "n_10", "n_20", "n_outside"
    )


def parity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data behind the predicted-versus-actual chart, per brand and overall."""
    return evaluate.parity_summary(listing_residuals(spark, base_dir), "brand").select(
        "brand", "min_actual", "max_actual", "min_predicted", "max_predicted", "axis_max", "r2"
    )


def bundle_comparison_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All bundles evaluated on the same listings, ranked by rmse.

    Every bundle scores the evaluation rows in the same pass (one scan, one
    de-duplication); the predictions are unpivoted and reported per bundle.
    """
    tables = bundle_tables(spark, base_dir)
    ids = [r["bundle_id"] for r in tables.bundles.select("bundle_id").orderBy("bundle_id").collect()]
    rows = clean_evaluation_rows(spark, base_dir)
    preds = [F.struct(F.lit(b).cast("bigint").alias("bundle_id"), scoring.prediction(load_ensemble(tables, b), rows, clean=False).alias("p")) for b in ids]
    scored = rows.select(F.col("price_m").alias("actual"), F.array(*preds).alias("__p"))
    long = scored.select("actual", F.explode_outer("__p").alias("__b")).select(
        "actual", F.col("__b.bundle_id").cast("string").alias("bundle_id"), F.col("__b.p").alias("predicted")
    )
    rep = evaluate.regression_report(long, "bundle_id").where(F.col("bundle_id") != evaluate.ALL)
    rep = rep.select(F.col("bundle_id").cast("bigint").alias("bundle_id"), "n_rows", "r2", "rmse", "mae")
    meta = tables.bundles.select("bundle_id", "family", "n_trees")
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("bundle_id").asc())
    return (
        rep.join(meta, "bundle_id")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("bundle_id", "family", "n_trees", "n_rows", "r2", "rmse", "mae", "rank")
    )


def bundle_group_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of every exported bundle per clean brand and overall, in millions, ranked by mean absolute error.

    All bundles score a listing in one pass; one price typed in rupees would
    decide a ranking by squared error.
    """
    tables = bundle_tables(spark, base_dir)
    ids = [row["bundle_id"] for row in tables.bundles.select("bundle_id").orderBy("bundle_id").collect()]
    rows = clean_evaluation_rows(spark, base_dir)
    predictions = [scoring.prediction(load_ensemble(tables, i), rows, clean=False).alias(f"predicted_{i}") for i in ids]
    scored = stored(rows.select("brand", F.col("price_m").alias("actual"), *predictions), "scored-by-all")
    reports = [
        evaluate.regression_report(scored, "brand", predicted=f"predicted_{i}").withColumn("bundle_id", F.lit(i).cast("bigint")) for i in ids
    ]
    best = Window.partitionBy("brand").orderBy(F.col("mae").asc_nulls_last(), "bundle_id")
    return (
        reduce(DataFrame.unionByName, reports)
        .withColumn("rank", F.row_number().over(best))
        .select("brand", "bundle_id", "n_rows", "r2", "mse", "rmse", "mae", "nmse", "nmae", "rank")
    )


def bundle_learning_curve(spark: SparkSession, base_dir: str, bundle_id: int = SERVED_BUNDLE) -> DataFrame:
    """RMSE on the evaluation rows after each number of trees of a bundle."""
    ens = load_ensemble(bundle_tables(spark, base_dir), bundle_id)
    sums = scoring.staged_squared_errors(ens, evaluation_rows(spark, base_dir), "price_m")
    return sums.select(F.col("trees").cast("int"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global importances of every bundle's features, ranked."""
    tables = bundle_tables(spark, base_dir)
    return model_audit.feature_importance(tables.bundles, tables.nodes)


def validate_model_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structural check of every exported bundle."""
    tables = bundle_tables(spark, base_dir)
    return model_audit.validate_bundles(tables.bundles, tables.nodes)


def shap_summary(spark: SparkSession, base_dir: str, bundle_id: int = SERVED_BUNDLE) -> DataFrame:
    """Bundle features ranked by mean absolute contribution over the training listings."""
    ens = load_ensemble(bundle_tables(spark, base_dir), bundle_id)
    rows = labelled_training_rows(spark, base_dir).dropDuplicates(LISTING_KEY)
    contrib = scoring.contributions_long(ens, rows, LISTING_KEY, clean=False).select("feature", "position", "contribution")
    contrib = contrib.checkpoint()
    agg = contrib.groupBy("feature", "position").agg(
        F.avg(F.abs("contribution")).alias("mean_abs"),
        F.avg("contribution").alias("mean"),
        F.min("contribution").alias("min"),
        F.max("contribution").alias("max"),
    )
    median = profile.ranked_percentiles(contrib, "feature", "contribution", [0.5]).select(
        "feature", F.col("q0").alias("p50")
    )
    agg = agg.join(median, "feature").select("feature", "position", "mean_abs", "mean", "min", "p50", "max")
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("position").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def shap_summary_by_brand(spark: SparkSession, base_dir: str, bundle_id: int = SERVED_BUNDLE) -> DataFrame:
    """Bundle features ranked within each clean brand by mean absolute contribution over its training listings."""
    ens = load_ensemble(bundle_tables(spark, base_dir), bundle_id)
    rows = labelled_training_rows(spark, base_dir).dropDuplicates(LISTING_KEY).withColumn("listed_brand", F.col("brand"))
    means = (
        scoring.contributions_long(ens, rows, [*LISTING_KEY, "listed_brand"], clean=False)
        .groupBy(F.col("listed_brand").alias("brand"), "feature", "position")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs("contribution")).alias("mean_abs"))
    )
    order = Window.partitionBy("brand").orderBy(F.col("mean_abs").desc(), "position")
    return means.withColumn("rank", F.row_number().over(order)).select("brand", "feature", "position", "n_rows", "mean_abs", "rank")


def bundle_split_report(spark: SparkSession, base_dir: str, bundle_id: int = SERVED_BUNDLE) -> DataFrame:
    """Metrics of an exported bundle on the train, validation and test splits.

    Training reports a model on all three splits; this scores an exported
    bundle on the same seeded split of the current listings, so a drop on
    held-out rows shows up next to the training fit.
    """
    from tabreg.plans.listings import split_rows

    ens = load_ensemble(bundle_tables(spark, base_dir), bundle_id)
    rows = split_rows(spark, base_dir)
    scored = rows.select("split", F.col("price_m").alias("actual"), scoring.prediction(ens, rows).alias("predicted"))
    rep = evaluate.regression_report(scored, "split")
    names = spark.createDataFrame([("train",), ("validation",), ("test",)], "split string")
    return names.join(rep.where(F.col("split") != evaluate.ALL), "split", "left").select(
        "split", "n_rows", "r2", "mse", "rmse", "mae", "nmse", "nmae"
    )
