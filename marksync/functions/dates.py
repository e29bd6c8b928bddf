"""Date windows as column expressions.

The run date ``as_of`` is always an explicit parameter; nothing reads the wall
clock.  Windows are inclusive on dates and half-open on timestamps, so a day's
last fraction of a second is never lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK_DAYS = 5  # the receipt window is as_of minus five days through as_of
DOTTED_FORMAT = "yyyy.MM.dd"  # how run dates are written, e.g. 2024.01.05
DOTTED_PARSE = "yyyy.M.d"  # accepts both padded and unpadded months and days
DOTTED_SHAPE = r"\A[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}\z"


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(value)


def lookback_window(as_of: dt.date, days: int = LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """``as_of - days`` through ``as_of`` inclusive: ``days + 1`` calendar days."""
    return as_of - dt.timedelta(days=days), as_of


def run_window_columns(runs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The windows of each run of the daily job, as columns beside its date ``as_of``.

    receipts_start and receipts_end: the lookback window.  rollup_start and rollup_end: the closed
    days since the previous run; the first run has no start.  gap_start and gap_end: the days
    between two lookback windows that neither covers, NULL if there are none.  Repeated dates
    count once, NULLs are ignored.
    """
    dates = runs.select("as_of").where("as_of IS NOT NULL").distinct()
    # One row for each day at most, so a single window is no bottleneck.
    before = F.lag("as_of").over(Window.orderBy("as_of"))
    start = F.date_sub("as_of", days)
    has_gap = F.date_add("before", 1) < start
    return dates.select("as_of", before.alias("before")).select(
        "as_of", start.alias("receipts_start"), F.col("as_of").alias("receipts_end"),
        F.col("before").alias("rollup_start"), F.date_sub("as_of", 1).alias("rollup_end"),
        F.when(has_gap, F.date_add("before", 1)).alias("gap_start"), F.when(has_gap, F.date_sub("as_of", days + 1)).alias("gap_end"))


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def closed_days_range(last_day: dt.date | None, as_of: dt.date) -> tuple[dt.datetime | None, dt.datetime]:
    """Half-open timestamp range of the days after ``last_day`` and before ``as_of``."""
    start = day_start(last_day + dt.timedelta(days=1)) if last_day else None
    return start, day_start(as_of)


def in_half_open(ts: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start))
    if end is not None:
        cond = cond & (ts < F.lit(end))
    return cond


def format_dotted(day: Column) -> Column:
    return F.date_format(day, DOTTED_FORMAT)


def parse_dotted(text: Column) -> Column:
    """Dotted date text to DATE; NULL when the text is not a real date."""
    return F.when(text.rlike(DOTTED_SHAPE), F.try_to_date(text, DOTTED_PARSE))


def validate_windows(requests: DataFrame, start_col: str = "start_text", end_col: str = "end_text") -> DataFrame:
    """Parse a table of backfill requests and give each a rejection reason.

    Adds ``start``, ``end`` (dates) and ``problem`` (NULL when the window is
    valid).  Dates are compared as dates, not as text.
    """
    start, end = parse_dotted(F.col(start_col)), parse_dotted(F.col(end_col))
    problem = (F.when(F.col(start_col).isNull() | F.col(end_col).isNull(), F.lit("half_window"))
               .when(start.isNull(), F.lit("bad_start"))
               .when(end.isNull(), F.lit("bad_end"))
               .when(start > end, F.lit("start_after_end")))
    return requests.select("*", start.alias("start"), end.alias("end"), problem.alias("problem"))


def parse_window(start_text: str | None, end_text: str | None) -> tuple[dt.date, dt.date]:
    """Validate one backfill window given as dotted texts; raise when it is bad.

    Parsing follows the same rule as ``parse_dotted``: year.month.day with
    optional zero padding and a real calendar date.
    """
    if start_text is None or end_text is None:
        raise ValueError("a backfill needs both a start and an end date")

    def parse(text: str) -> dt.date:
        parts = text.split(".")
        if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[0]) != 4:
            raise ValueError(f"not a date in year.month.day form: {text!r}")
        if not (1 <= len(parts[1]) <= 2 and 1 <= len(parts[2]) <= 2):
            raise ValueError(f"not a date in year.month.day form: {text!r}")
        return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))

    start, end = parse(start_text), parse(end_text)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    return start, end
