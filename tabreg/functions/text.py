"""Text cleaning as Spark column expressions.

Listing text arrives as typed by people: mixed case, outer spaces, tabs,
no-break and ideographic spaces.  ``clean_text`` gives the canonical form
used as a category everywhere: outer Unicode whitespace removed, then each
run of letters capitalised on its first letter and lower-cased after it,
which is how Python's ``str.strip().title()`` treats cased scripts
(``mercedes-benz`` -> ``Mercedes-Benz``, ``rk 2wd`` -> ``Rk 2Wd``).

Spark's ``trim`` only removes ASCII spaces and ``initcap`` only capitalises
after a space, so both are built from regular expressions and higher-order
array functions instead.  These take long for each text.  Where rows go through
an Arrow function anyway, as when they are scored, ASCII texts are cleaned there
by Arrow's own functions, with the same result (``clean_text_in_batches``).
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Outer whitespace: Unicode White_Space (via (?U)\s) plus the ASCII file,
# group, record and unit separators U+001C..U+001F, which Python also strips.
OUTER_SPACE_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# The ASCII characters among them.
ASCII_SPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"

# Runs of characters that have a case, and runs of all others; the first kind is title-cased.
CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
LETTER_RUN_PATTERN = rf"([{CASED}]+|[^{CASED}]+)"

# Characters whose title case is not their upper case, such as sharp s ("Ss", not "SS"), ligatures and digraphs.
OWN_TITLES = {c: c.title() for c in map(chr, range(0x10000)) if c.title() != c.upper()}

# The category that missing text becomes before grouping or training.
MISSING_CATEGORY = "Nan"


def strip_text(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.regexp_replace(col.cast("string"), OUTER_SPACE_PATTERN, "")


def _title_runs(col: Column) -> Column:
    runs = F.regexp_extract_all(col, F.lit(LETTER_RUN_PATTERN), 1)
    titles = F.create_map(*[F.lit(text) for pair in OWN_TITLES.items() for text in pair])
    titled = F.transform(
        runs,
        lambda r: F.concat(
            F.when(F.substring(r, 1, 1).isin(list(OWN_TITLES)), F.element_at(titles, F.substring(r, 1, 1))).otherwise(
                F.upper(F.substring(r, 1, 1))
            ),
            F.lower(F.substring(r, 2, 1 << 30)),
        ),
    )
    return F.array_join(titled, "")


def title_case(col: Column) -> Column:
    """Title-case each run of characters that have a case; other characters are kept as they are."""
    return _title_runs(col)


def clean_text(col: Column, null_as: str | None = MISSING_CATEGORY) -> Column:
    """Strip outer whitespace and title-case; NULL becomes ``null_as``.

    With ``null_as=None`` a NULL input stays NULL.
    """
    cleaned = _title_runs(strip_text(col))
    if null_as is None:
        return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(cleaned)
    return F.coalesce(cleaned, F.lit(null_as))


def clean_unless_ascii(col: Column) -> Column:
    """``clean_text`` of all texts but those in ASCII, which stay as they are for ``clean_ascii``."""
    text = col.cast("string")
    return F.when(F.octet_length(text) == F.char_length(text), text).otherwise(clean_text(text))


def clean_ascii(texts: pa.Array) -> pa.Array:
    """What ``clean_text`` makes of the ASCII texts of a batch; all others stay as they are."""
    return pc.if_else(pc.string_is_ascii(texts), pc.ascii_title(pc.ascii_trim(texts, ASCII_SPACE)), texts)


def clean_text_in_batches(col: Column) -> Column:
    """The same values as ``clean_text``, for columns next to other Arrow functions."""

    @F.arrow_udf(T.StringType())
    def _clean(texts: pa.Array) -> pa.Array:
        return clean_ascii(texts)

    return _clean(clean_unless_ascii(col))


def clean_columns(df, cols, null_as: str | None = MISSING_CATEGORY):
    """Replace each named text column by its clean form, keeping column order."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: clean_text(F.col(c), null_as) for c in present})
