"""Catch-up runs: what a period of daily runs leaves behind, in one distributed pass.

Running a feed once per day over a long period costs one round of marks,
stages and appends per day.  These functions compute the same final target in
one job, and ``plans.sync.run_daily`` remains the literal day-by-day loop they
are tested against.

Receipts.  Run ``r`` (as of day ``d_r``) returns the lines dated ``d_r - 5``
through ``d_r`` whose trx_id is above its mark ``m_r``; the mark then becomes
``max(m_r, M_r)`` where ``M_r`` is the highest trx_id dated in that window.  So
``m_r`` is a running maximum of the windows' highest ids, and because marks
never decrease a line is loaded exactly when its trx_id is above the mark of
the first run whose window covers its date.  The per-day maxima, the marks and
the per-date thresholds are all small calendar tables; the lines are scanned
once and filtered against a broadcast threshold per date.

Daily rollups.  Each run loads the closed days after the target's last day, so
a period of runs equals one run at the period's last ``as_of``, with ids
numbered by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marksync.functions.dates import LOOKBACK_DAYS
from marksync.operators.joins import sized_broadcast
from marksync.plans import feeds
from marksync.schemas import RECEIPT_COLUMNS
from marksync.sources.tables import SITES, Tables


def _lines_with_run_marks(t: Tables, site: str, first: dt.date, last: dt.date, start_mark: int,
                          days: int) -> DataFrame:
    """Lines dated in the period's windows, each with the mark of the first run that covers its date."""
    spark = t.spark
    lines = t.site(site).where(F.col("sale_date").between(F.lit(first - dt.timedelta(days=days)), F.lit(last)))
    runs = (last - first).days + 1
    run_of = F.datediff(F.col("sale_date"), F.lit(first))  # 0-based run whose as_of is that date
    per_day = lines.groupBy("sale_date").agg(F.max("trx_id").alias("day_max"))
    # Every run whose window covers the date: run indexes date-first .. date-first+days.
    covering = per_day.select(
        "day_max", F.explode(F.sequence(F.greatest(run_of, F.lit(0)),
                                        F.least(run_of + F.lit(days), F.lit(runs - 1)))).alias("run"))
    window_max = covering.groupBy("run").agg(F.max("day_max").alias("window_max"))
    all_runs = spark.range(runs).select(F.col("id").cast("int").alias("run"))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    marks = (all_runs.join(window_max, "run", "left")
             .select("run", F.greatest(F.lit(start_mark), F.coalesce(F.max("window_max").over(before),
                                                                    F.lit(start_mark))).alias("mark")))
    thresholds = (per_day.select("sale_date", F.greatest(run_of, F.lit(0)).alias("run"))
                  .join(marks, "run").select("sale_date", "mark"))
    return lines.join(sized_broadcast(thresholds), "sale_date")


def receipts_after_daily_runs(t: Tables, site: str, first: dt.date, last: dt.date,
                              start_mark: int = 0, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Lines that daily lookback runs with ``as_of`` from ``first`` to ``last`` append."""
    marked = _lines_with_run_marks(t, site, first, last, start_mark, days)
    return marked.where(F.col("trx_id") > F.col("mark")).select(*RECEIPT_COLUMNS)


def receipts_missed_by_daily_runs(t: Tables, first: dt.date, last: dt.date, start_mark: int = 0,
                                  days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per site and day: lines that daily lookback runs over the period load, and lines they miss.

    A line is missed when it was uploaded too late for every window that covered
    its date; those are the dates a dated backfill has to fill.
    """
    parts = []
    for site in SITES:
        marked = _lines_with_run_marks(t, site, first, last, start_mark, days)
        missed = F.col("trx_id") <= F.col("mark")
        parts.append(marked.groupBy(F.lit(site).alias("site"), "sale_date").agg(
            F.count(F.when(~missed, F.lit(1))).alias("lines_loaded"),
            F.count(F.when(missed, F.lit(1))).alias("lines_missed"),
            F.sum(F.when(missed, F.col("gross_actual_value"))).cast("decimal(28,2)").alias("gross_missed")))
    return parts[0].unionByName(parts[1])


def production_after_daily_runs(t: Tables, last: dt.date, last_day: dt.date | None = None,
                                id_mark: int = 0) -> DataFrame:
    """The production target rows that daily runs through ``as_of = last`` append."""
    return feeds.production_daily(t, last, last_day, id_mark)
