"""Stored tables that grow run by run and are merged when read.

Each run writes its new rows to a folder of its own; one published line names
the folders that count.  Folders are joined into one as soon as the newer ones
together hold half as many rows as the one before them, so a small run
rewrites little and a table of n rows has about log n folders.  A run that stops
midway changes nothing, and folders that no longer count stay for later clean-up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.session import stored
from tabreg.sources import versions


def _folders(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Current folders, oldest first, with their numbers of rows."""
    parts = (versions.current(spark, path) or "").split()
    return [(name, int(rows)) for name, rows in (part.split(":") for part in parts)]


def read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of all runs, not yet merged; None before the first run."""
    folders = _folders(spark, path)
    return spark.read.parquet(*[f"{path}/{name}" for name, _ in folders]) if folders else None


def _missing_from(held: DataFrame, rows: DataFrame, identity: list[str]) -> DataFrame:
    """``rows`` whose ``identity`` is not in ``held``, which is only scanned if ``rows`` are few."""

    def equal(prefix: str):
        return [F.col(c).eqNullSafe(F.col(prefix + c)) for c in identity]

    asked = rows.select([F.col(c).alias(f"__asked_{c}") for c in identity])
    known = held.select(*identity).join(asked, equal("__asked_"), "left_semi")
    return rows.join(known.select([F.col(c).alias(f"__held_{c}") for c in identity]), equal("__held_"), "left_anti")


def add_run(rows: DataFrame, path: str, identity: list[str], merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``rows`` to the table at ``path``.

    Rows with equal ``identity`` are copies and are stored once.  ``merge``
    keeps what readers need of any set of rows; neither the order nor the
    number of its calls may matter.  Of two runs at once, the later one ends
    with an error and can be repeated.
    """
    spark = rows.sparkSession
    number = versions.last_number(spark, path)
    folders = _folders(spark, path)
    fresh = merge(rows)
    if folders:
        fresh = _missing_from(read_runs(spark, path), stored(fresh, "incoming"), identity)

    def write(df: DataFrame) -> tuple[str, int]:
        name = f"run-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{path}/{name}")
        return name, spark.read.schema(df.schema).parquet(f"{path}/{name}").count()

    newest = [write(fresh)]
    if folders and newest[0][1] == 0:
        return
    while folders and folders[-1][1] <= 2 * sum(n for _, n in newest):
        newest.insert(0, folders.pop())
    if len(newest) > 1:
        newest = [write(merge(spark.read.parquet(*[f"{path}/{name}" for name, _ in newest])))]
    versions.publish(spark, path, " ".join(f"{name}:{n}" for name, n in folders + newest), after=number)
