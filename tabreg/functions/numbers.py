"""Parsing typed-in numbers and missing-value tokens.

Dealer uploads carry every field as text.  A field equal to one of the
missing-value tokens is missing.  A present number parses when, after
stripping outer whitespace, it is a plain decimal or exponent literal with
an optional sign, or ``inf`` / ``infinity`` in any case.  Thousands
separators, units, currency and suffixes make it unparseable.  All of this
is a regular-expression guard in front of ``try_cast``, so it runs as
generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabreg.functions.text import strip_text

# Text values read as missing, compared exactly and unstripped: the empty
# string and the default NA tokens of common CSV readers.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same for text without outer whitespace, which is nearly all there is.
PLAIN_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFINITY_PATTERN = r"^(?i)([+-]?)(inf|infinity)$"
DIGITS_PATTERN = r"^[0-9]+\z"


def is_missing_token(col: Column) -> Column:
    """True when the text is NULL or exactly one of the missing-value tokens."""
    return col.isNull() | col.isin(MISSING_TOKENS)


def parse_number(col: Column) -> Column:
    """Double value of a present, well-formed number; NULL otherwise.

    Missing tokens and unparseable text both give NULL; use
    ``number_is_bad`` to tell them apart.
    """
    s = strip_text(col)
    return (
        F.when(col.rlike(PLAIN_DECIMAL_PATTERN), col.try_cast("double"))
        .when(is_missing_token(col), F.lit(None).cast("double"))
        .when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
        .when(
            s.rlike(INFINITY_PATTERN),
            F.when(F.regexp_extract(s, INFINITY_PATTERN, 1) == "-", F.lit(float("-inf"))).otherwise(
                F.lit(float("inf"))
            ),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def number_is_bad(col: Column) -> Column:
    """True when the field is present but does not parse as a number."""
    s = strip_text(col)
    return ~is_missing_token(col) & ~s.rlike(DECIMAL_PATTERN) & ~s.rlike(INFINITY_PATTERN)


def whole_number(value: Column) -> Column:
    """INT of a finite double with no fractional part within INT range; else NULL."""
    ok = (
        value.isNotNull()
        & ~F.isnan(value)
        & (value == F.floor(value))
        & (value >= F.lit(-2147483648.0))
        & (value <= F.lit(2147483647.0))
    )
    return F.when(ok, value.cast("int"))


def nan_to_null(col: Column) -> Column:
    """Turn a floating NaN into NULL; other values pass through."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def parse_positive_id(col: Column) -> Column:
    """BIGINT of a digits-only id above zero; NULL for anything else."""
    return F.when(
        ~is_missing_token(col) & col.rlike(DIGITS_PATTERN),
        F.when(col.try_cast("bigint") > 0, col.try_cast("bigint")),
    )
