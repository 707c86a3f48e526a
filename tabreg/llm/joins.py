"""Joining a large table with a side whose size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest table that is sent whole to every executor.
SENT_BYTES = 64 << 20


def sent_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """``table``, marked to be sent whole if its counted rows of ``row_bytes`` fit ``SENT_BYTES``.

    The other side of the join then stays where it is; a larger table is
    joined by key.  ``table`` is read twice and best stored before.
    """
    return F.broadcast(table) if table.count() * row_bytes <= SENT_BYTES else table
