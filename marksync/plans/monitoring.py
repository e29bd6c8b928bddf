"""Reports to watch the daily loads: unusual store days, run windows, and sales with subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.functions.dates import run_window_columns
from marksync.functions.text import normalise_card
from marksync.plans.receipts import distinct_lines
from marksync.sources.tables import Tables

SUM2 = T.DecimalType(28, 2)
HISTORY_WEEKS, LEAST_HISTORY = 8, 4


def median(values: Column) -> Column:
    """The median of a short array; of an even number of values, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = lambda i: F.get(ordered, i.cast("int"))
    return (middle(F.floor((n - 1) / 2)) + middle(F.floor(n / 2))) / F.lit(2.0)


def unusual_store_days(t: Tables) -> DataFrame:
    """Store days whose distinct lines are far from what that weekday brought in the 8 weeks before.

    ``usual`` is the median of at least 4 earlier days and ``spread`` the median of their distances
    to it; a day is returned if it differs by more than 5 times the spread and a quarter of usual.
    Every day adds its count to the 8 days it is history for, so no join is needed.
    """
    store_day = ["site", "store_code", "sale_date"]
    counts = (distinct_lines(t.receipt_line, t.receipts_distinct).where("sale_date IS NOT NULL")
              .groupBy(*store_day).agg(F.count(F.lit(1)).alias("lines")))
    weeks = F.explode(F.sequence(F.lit(0), F.lit(HISTORY_WEEKS))).alias("weeks")
    seen = counts.select(*store_day, "lines", weeks).select(
        "site", "store_code", F.date_add("sale_date", F.col("weeks") * 7).alias("sale_date"),
        F.when(F.col("weeks") == 0, F.col("lines")).alias("own"), F.when(F.col("weeks") > 0, F.col("lines")).alias("earlier"))
    usual = median(F.col("history"))
    distances = F.transform("history", lambda n: F.abs(n - F.col("usual")))
    distance = F.abs(F.col("lines") - F.col("usual"))
    return (seen.groupBy(*store_day).agg(F.max("own").alias("lines"), F.collect_list("earlier").alias("history"))
            .where(F.col("lines").isNotNull() & (F.size("history") >= LEAST_HISTORY))
            .withColumn("usual", usual).withColumn("spread", median(distances))
            .where((distance > 5 * F.col("spread")) & (distance > F.col("usual") / 4))
            .select(*store_day, "lines", "usual", "spread"))


UNUSUAL_STORE_DAYS_SQL = """
WITH c AS (SELECT site, store_code, sale_date, count(*) AS lines FROM (SELECT DISTINCT * FROM receipt_line)
           WHERE sale_date IS NOT NULL GROUP BY ALL),
h AS (SELECT a.site, a.store_code, a.sale_date, a.lines, b.lines AS earlier FROM c a JOIN c b
      ON a.site IS NOT DISTINCT FROM b.site AND a.store_code IS NOT DISTINCT FROM b.store_code
      AND b.sale_date BETWEEN a.sale_date - 56 AND a.sale_date - 1 AND dayofweek(a.sale_date) = dayofweek(b.sale_date)),
u AS (SELECT *, median(earlier) OVER (PARTITION BY site, store_code, sale_date) AS usual FROM h)
SELECT site, store_code, sale_date, any_value(lines) AS lines, any_value(usual) AS usual, median(abs(earlier - usual)) AS spread
FROM u GROUP BY site, store_code, sale_date
HAVING count(*) >= 4 AND abs(any_value(lines) - any_value(usual)) > 5 * median(abs(earlier - usual))
   AND abs(any_value(lines) - any_value(usual)) > any_value(usual) / 4
"""


def sales_with_subtotals(t: Tables) -> DataFrame:
    """Monthly sales per site and store, with totals per store, per site and of everything.

    A receipt belongs to one month of one store, so receipts add up; cards don't, and each level
    counts them anew from the distinct cards of every month.  ``level`` tells totals from NULL keys.
    """
    lines = distinct_lines(t.receipt_line, t.receipts_distinct).withColumn("month", F.trunc("sale_date", "month"))
    keys = ["site", "store_code", "month"]
    receipts = lines.groupBy(*keys, "till", "sale_date", "seq_no").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gross_actual_value").alias("gross"), F.sum("net_actual_value").alias("net"))
    months = receipts.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("receipts"),
                                         F.sum("gross").alias("gross"), F.sum("net").alias("net"))
    cards = lines.select(*keys, normalise_card(F.col("loyalty_id")).alias("card")).where("card IS NOT NULL").distinct()
    sums = months.rollup(*keys).agg(
        F.grouping_id().alias("above"), F.sum("lines").alias("lines"), F.sum("receipts").alias("receipts"),
        F.sum("gross").cast(SUM2).alias("gross_value"), F.sum("net").cast(SUM2).alias("net_value"))
    distinct = cards.rollup(*keys).agg(F.grouping_id().alias("above"), F.count_distinct("card").alias("cards"))
    same = [sums[c].eqNullSafe(distinct[c]) for c in [*keys, "above"]]
    level = F.element_at(F.create_map(*(F.lit(x) for pair in ((0, "month"), (1, "store"), (3, "site"), (7, "all")) for x in pair)),
                         sums["above"].cast("int"))
    return sums.join(distinct, same, "left").select(
        level.alias("level"), *(sums[c] for c in keys), "lines", "receipts",
        F.coalesce("cards", F.lit(0)).alias("cards"), "gross_value", "net_value")


SALES_WITH_SUBTOTALS_SQL = """
WITH l AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month,
                  nullif(upper(trim(loyalty_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS card
           FROM (SELECT DISTINCT * FROM receipt_line))
SELECT CASE grouping(site, store_code, month) WHEN 0 THEN 'month' WHEN 1 THEN 'store' WHEN 3 THEN 'site' ELSE 'all' END AS level,
       site, store_code, month, count(*) AS lines,
       count(DISTINCT struct_pack(a := site, b := store_code, c := till, d := sale_date, e := seq_no)) AS receipts,
       count(DISTINCT card) AS cards, sum(gross_actual_value) AS gross_value, sum(net_actual_value) AS net_value
FROM l GROUP BY ROLLUP (site, store_code, month)
"""


def run_windows(t: Tables, runs: DataFrame) -> DataFrame:
    """The date windows of each run of the daily job (``runs``: as_of), and what an outage left between them.

    Adds the receipt lines dated in each run's window and in the gap before it.  Lines are counted
    by day first; windows then look up days, not lines.
    """
    windows = run_window_columns(runs)
    daily = t.receipt_line.groupBy(F.col("sale_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = lambda start, end, name: F.transform(
        F.when(F.col(start).isNotNull(), F.sequence(start, end)), lambda d: F.struct(d.alias("day"), F.lit(name).alias("part")))
    each = F.concat(days("receipts_start", "receipts_end", "window"), F.coalesce(days("gap_start", "gap_end", "gap"), F.array()))
    counts = (windows.select("as_of", F.inline(each)).join(daily, "day").groupBy(F.col("as_of").alias("run"))
              .agg(F.sum(F.when(F.col("part") == "window", F.col("n"))).alias("in_window"),
                   F.sum(F.when(F.col("part") == "gap", F.col("n"))).alias("in_gap")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return windows.join(counts, F.col("as_of") == F.col("run"), "left").select(
        "as_of", "receipts_start", "receipts_end", "rollup_start", "rollup_end", count("in_window").alias("lines"),
        "gap_start", "gap_end", count("in_gap").alias("gap_lines"))
