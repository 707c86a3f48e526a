"""Brand-model group counts and the rare-pair filter.

Pairs seen only a handful of times cannot be learned; the training table
drops every row of a pair with three rows or fewer, and a report lists pairs
with fewer than ten.  Counting is a partial (map-side) aggregate, so a hot
pair holding a large share of rows costs no more than any other.  The
removal set is joined back with ``left_anti``; adaptive execution turns the
join into a broadcast when the set is small and splits skewed partitions
when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.text import clean_columns
from tabreg.operators.ranking import global_rank
from tabreg.sources.tables import TEXT_FEATURES

PAIR = ["brand", "model"]


def normalize_listing_text(listings: DataFrame, cols=TEXT_FEATURES, null_as: str | None = "Nan") -> DataFrame:
    """Replace the text columns by their clean form; every row is kept."""
    return clean_columns(listings, cols, null_as)


def group_counts(df: DataFrame, keys=PAIR, name: str = "n_rows") -> DataFrame:
    """Rows per key combination; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def brand_model_counts(listings: DataFrame) -> DataFrame:
    """Rows per clean (brand, model) pair, duplicates counted."""
    clean = normalize_listing_text(listings.select(*PAIR), PAIR)
    return group_counts(clean, PAIR)


def rare_groups(counts: DataFrame, below: int = 10, keys=PAIR) -> DataFrame:
    """Pairs with fewer than ``below`` rows, ranked smallest first, then by keys."""
    rare = counts.where(F.col("n_rows") < below)
    ranked = global_rank(rare, [F.col("n_rows").asc()] + [F.col(k).asc() for k in keys])
    return ranked.select("rank", *keys, "n_rows")


def count_distribution(rare: DataFrame) -> DataFrame:
    """How many rare pairs have each row count; absent counts get no row."""
    return (
        rare.groupBy("n_rows")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .withColumn("rows", F.col("pairs") * F.col("n_rows"))
        .orderBy("n_rows")
    )


def removal_set(counts: DataFrame, max_count: int = 3, keys=PAIR) -> DataFrame:
    """Pairs with at most ``max_count`` rows: the ones dropped before training."""
    return counts.where(F.col("n_rows") <= max_count).select(*keys)


def training_pairs(listings: DataFrame, max_count: int = 3) -> DataFrame:
    """Clean (brand, model) pairs with more than ``max_count`` rows: those of the training table."""
    return brand_model_counts(listings).where(F.col("n_rows") > max_count).select(*PAIR)


def mark_matches(df: DataFrame, other: DataFrame, keys=PAIR) -> DataFrame:
    """Left join tagging each row ``both`` when its keys occur in ``other``."""
    marker = other.select(*[F.col(k).alias(f"__m_{k}") for k in keys]).distinct().withColumn("__hit", F.lit(True))
    cond = [F.col(k).eqNullSafe(F.col(f"__m_{k}")) for k in keys]
    joined = df.join(marker, cond, "left").drop(*[f"__m_{k}" for k in keys])
    return joined.withColumn("match", F.when(F.col("__hit"), "both").otherwise("left_only")).drop("__hit")


def drop_rare_groups(df: DataFrame, keys=PAIR, max_count: int = 3) -> DataFrame:
    """Remove every row of a key combination occurring ``max_count`` times or fewer."""
    rare = removal_set(group_counts(df.select(*keys), keys), max_count, keys)
    rare = rare.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return df.join(rare, cond, "left_anti")


def prepare_training_listings(listings: DataFrame, max_count: int = 3) -> DataFrame:
    """Clean text (NULL as 'Nan') and drop rows of pairs with at most ``max_count`` rows."""
    clean = normalize_listing_text(listings)
    return drop_rare_groups(clean, PAIR, max_count)


def mark_rare_pairs(listings: DataFrame, max_count: int = 3) -> DataFrame:
    """Every row with its clean pair tagged ``both`` (in the removal set) or ``left_only``."""
    clean = normalize_listing_text(listings.select("listing_id", "scraped_at", *PAIR), PAIR)
    rare = removal_set(group_counts(clean.select(*PAIR), PAIR), max_count)
    return mark_matches(clean, rare, PAIR).select("listing_id", "scraped_at", "brand", "model", "match")
