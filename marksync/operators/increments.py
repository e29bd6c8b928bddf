"""Increment rules: which source rows a target is missing.

Each rule takes marks that were already read and returns a lazily defined
batch whose bounds are literals, so Catalyst pushes them into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksync.functions.dates import in_half_open


def id_range(id_col: str, mark: int, hi: int | None) -> Column:
    """``mark < id <= hi``; an inverted or missing upper bound gives nothing."""
    if hi is None:
        return F.lit(False)
    return (F.col(id_col) > F.lit(mark)) & (F.col(id_col) <= F.lit(hi))


def id_increment(source: DataFrame, id_col: str, mark: int, hi: int | None) -> DataFrame:
    """Rows with ids above the target's mark and up to the source's probed mark."""
    return source.where(id_range(id_col, mark, hi))


def date_range(day_col: str, start: dt.date, end: dt.date) -> Column:
    return F.col(day_col).between(F.lit(start), F.lit(end))


def lookback_increment(source: DataFrame, id_col: str, day_col: str, start: dt.date, end: dt.date,
                       mark: int, hi: int | None, lo: int | None = None,
                       skip_window_min: bool = False) -> DataFrame:
    """New ids inside a date window.

    Rows dated outside the window are never returned, even with a new id.  With
    ``skip_window_min`` the lower bound is raised to the window's lowest id when
    that id is above the mark and that id itself is left out (the legacy rule).
    """
    lower = mark
    if skip_window_min and lo is not None and lo > mark:
        lower = lo
    return source.where(date_range(day_col, start, end) & id_range(id_col, lower, hi))


def backfill_window(source: DataFrame, target: DataFrame, id_col: str, day_col: str,
                    start: dt.date, end: dt.date) -> DataFrame:
    """Rows dated in the window whose id the target lacks anywhere, older gaps included."""
    batch = source.where(date_range(day_col, start, end))
    return batch.join(target.select(id_col), on=id_col, how="left_anti").select(source.columns)


def closed_day_increment(source: DataFrame, ts_col: str, last_day: dt.date | None,
                         as_of: dt.date) -> DataFrame:
    """Rows from the day after ``last_day`` up to, not including, ``as_of`` 00:00."""
    start = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time()) if last_day else None
    end = dt.datetime.combine(as_of, dt.time())
    return source.where(in_half_open(F.col(ts_col), start, end))
