"""High-water marks: the newest id or day already present on one side.

Marks are one-row aggregates and the only values the feeds bring to the
driver.  They become literals in the extract, so the range filters are folded
and pushed into the source scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_id_mark(target: DataFrame, id_col: str) -> int:
    """Highest loaded id; 0 when the target is empty (ids of 0 or less never load)."""
    value = target.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def max_day_mark(target: DataFrame, day_col: str) -> dt.date | None:
    """Last loaded day; None when the target is empty."""
    return target.agg(F.max(day_col)).first()[0]


def latest_id(source: DataFrame, id_col: str, where: Column | None = None) -> int | None:
    """Newest id of a source, optionally among rows matching ``where``; None if none."""
    if where is not None:
        source = source.where(where)
    return source.agg(F.max(id_col)).first()[0]


def window_id_bounds(source: DataFrame, id_col: str, day_col: str,
                     start: dt.date, end: dt.date) -> tuple[int | None, int | None]:
    """Lowest and highest id dated ``start`` through ``end``; (None, None) when empty."""
    row = (source.where(F.col(day_col).between(F.lit(start), F.lit(end)))
           .agg(F.min(id_col), F.max(id_col)).first())
    return row[0], row[1]
