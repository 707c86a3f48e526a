"""Display formatting and rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_millions(col: Column) -> Column:
    """``1234.5`` -> ``'1,234.50 M'``: comma thousands, two decimals.

    ``format_number`` rounds the exact binary value half to even, so
    ``0.125`` gives ``0.12 M`` and ``2.675`` (stored just below) ``2.67 M``.
    """
    return F.concat(F.format_number(col, 2), F.lit(" M"))


def format_currency(col: Column, code: str = "LKR", scale: float = 1e6) -> Column:
    """``12.5`` -> ``'LKR 12,500,000'``: amount in millions times ``scale``."""
    return F.concat(F.lit(code + " "), F.format_number(col * F.lit(scale), 0))


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL for a zero whole."""
    return F.round(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), digits)
