"""Current-listing snapshots: newest version per listing id.

The merge rule is a maximum (greatest scraped_at; a feed line beats a scraped
row at the same instant; among feed lines the greatest file name, then line
number) plus a set union of seen (listing_id, scraped_at) versions.  Both are
commutative and idempotent, so the result does not depend on batch order,
and replaying a batch after a restart changes nothing.  Winners are chosen
with ``max_by``, a partial aggregate, so a listing re-scraped very often is
folded map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.numbers import nan_to_null
from tabreg.functions.text import clean_text
from tabreg.sources.tables import LISTING_COLUMNS, TEXT_FEATURES

SNAPSHOT_VALUES = ["brand", "model", "year", "mileage_km", "fuel_type", "engine_cc", "transmission", "price_m"]
SNAPSHOT_COLUMNS = ["listing_id", "scraped_at", "source", *SNAPSHOT_VALUES, "versions"]


def latest_versions(listings: DataFrame) -> DataFrame:
    """Newest row per listing_id, raw values unchanged, with seen_rows, versions, first_scraped_at."""
    others = [c for c in LISTING_COLUMNS if c != "listing_id"]
    agg = listings.groupBy("listing_id").agg(
        F.max_by(F.struct(*others), F.col("scraped_at")).alias("__w"),
        F.count(F.lit(1)).cast("bigint").alias("seen_rows"),
        F.count_distinct("scraped_at").cast("bigint").alias("versions"),
        F.min("scraped_at").alias("first_scraped_at"),
    )
    return agg.select(
        "listing_id", *[F.col(f"__w.{c}").alias(c) for c in others], "seen_rows", "versions", "first_scraped_at"
    )


def listing_updates(listings: DataFrame) -> DataFrame:
    """Scraped listings as snapshot candidates: text cleaned (NULL kept), NaN as NULL."""
    return listings.select(
        "listing_id",
        "scraped_at",
        F.lit("listings").alias("source"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        *[
            (clean_text(F.col(c), None) if c in TEXT_FEATURES else nan_to_null(F.col(c)) if c != "year" else F.col(c)).alias(c)
            for c in SNAPSHOT_VALUES
        ],
    )


def feed_updates(accepted_lines: DataFrame) -> DataFrame:
    """Accepted upload lines as snapshot candidates."""
    return accepted_lines.select(
        "listing_id",
        "scraped_at",
        F.lit("feed").alias("source"),
        "file_name",
        "line_no",
        *SNAPSHOT_VALUES,
    )


def _priority():
    return F.struct(
        F.col("scraped_at"),
        F.when(F.col("source") == "feed", 1).otherwise(0),
        F.col("file_name"),
        F.col("line_no"),
    )


def _winner():
    return F.max_by(F.struct("scraped_at", "source", "file_name", "line_no", *SNAPSHOT_VALUES), _priority()).alias("__w")


def merge_versions(candidates: DataFrame) -> DataFrame:
    """Winning candidate per (listing_id, scraped_at); merging merged rows again changes nothing."""
    return candidates.groupBy("listing_id", "scraped_at").agg(_winner()).select("listing_id", "__w.*")


def upsert_snapshot(candidates: DataFrame) -> DataFrame:
    """Snapshot of all candidates in one pass over them."""
    merged = candidates.groupBy("listing_id").agg(_winner(), F.count_distinct("scraped_at").alias("versions"))
    return merged.select("listing_id", "__w.*", "versions").select(*SNAPSHOT_COLUMNS)
