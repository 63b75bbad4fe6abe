"""Broadcast only what has been measured.

Concept sets, sample masks and similar dimension tables are usually tiny, but
their size depends on the vocabulary and the cohort.  ``broadcast_if_small``
counts the rows first and leaves the join to Spark above the limit, so a
surprisingly large side never ends up copied to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MAX_BROADCAST_BYTES = 256 << 20  # what a dimension side may take and still be broadcast


def row_bytes(df: DataFrame) -> int:
    """Rough size of a row of numbers and short texts in a broadcast table."""
    return 8 + sum(40 if isinstance(f.dataType, StringType) else 8 for f in df.schema)


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows take at most ``max_bytes``, else ``df`` unchanged."""
    return F.broadcast(df) if df.count() * row_bytes(df) <= max_bytes else df
