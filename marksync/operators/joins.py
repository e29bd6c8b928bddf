"""Join helpers: broadcast only sides whose size was checked.

A lookup side is broadcast when it has at most ``max_rows`` rows and about
``max_bytes`` of data, both measured by one plain aggregate, which sends one row
per task.  Measure stored tables, not joins or aggregates: the measurement
computes its input once more.  Larger sides fall back to a shuffle join, where
adaptive execution still turns them into broadcasts when their measured size is
small and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOOKUP_MAX_ROWS = 2_000_000
LOOKUP_MAX_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Approximate bytes of a row: text by its UTF-8 length, other values as 8 or 16."""
    parts = []
    for field in df.schema.fields:
        kind = field.dataType
        if isinstance(kind, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        elif isinstance(kind, (T.DecimalType, T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.lit(16))
        else:
            parts.append(F.lit(8))
    total = F.lit(0)
    for part in parts:
        total = total + part
    return total


def fits(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS, max_bytes: int = LOOKUP_MAX_BYTES) -> bool:
    rows, size = df.agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def sized_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS,
                    max_bytes: int = LOOKUP_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` holds at most ``max_rows`` rows and ``max_bytes``, else ``df``."""
    return F.broadcast(df) if fits(df, max_rows, max_bytes) else df


def lookup(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
           max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to a lookup table, broadcasting it when it is small enough."""
    return fact.join(sized_broadcast(dim, max_rows), on=on, how=how)
