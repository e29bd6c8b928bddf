"""Jobs that bring targets back in line: requested backfills, gaps, stale master data and late documents.

The daily feeds only ever add rows above their marks.  These jobs load what the
feeds missed and correct what changed since.  Each leaves a target on which a second
run finds nothing to do.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.functions.dates import format_dotted, validate_windows
from marksync.operators.joins import sized_broadcast
from marksync.operators.keys import consecutive_ids
from marksync.plans import feeds
from marksync.plans.sync import MARK_COLUMN, SITE_OF
from marksync.schemas import RECEIPT_COLUMNS
from marksync.session import shared_root
from marksync.sources.stage import finish_stage, replay_leftovers, write_stage
from marksync.sources.tables import SITES, Tables
from marksync.sources.targets import Target

TARGET_OF = {site: name for name, site in SITE_OF.items()}
#: Status of a backfill request for each problem that its dates can have.
DATE_PROBLEMS = {"half_window": "missing_date", "bad_start": "bad_date", "bad_end": "bad_date",
                 "start_after_end": "inverted"}


def _publish_by_day(batch: DataFrame, target: Target) -> DataFrame:
    """Stage, append and clear ``batch``; return its lines and gross value per sale date."""
    spark = target.spark
    shared_root(spark)
    stage = write_stage(batch, target)
    staged = stage.read(spark, target.schema)
    per_day = staged.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gross_actual_value").alias("gross_value")).checkpoint()
    if not per_day.isEmpty():
        target.append(staged)
    finish_stage(spark, stage)
    return per_day


# -- backfill requests -----------------------------------------------------------

def checked_requests(requests: DataFrame) -> DataFrame:
    """Each request with its status and its dates: id, site, status, start_day, end_day."""
    status = F.when(F.col("site").isNull() | ~F.col("site").isin(*SITES), "bad_site")
    for problem, name in DATE_PROBLEMS.items():
        status = status.when(F.col("problem") == problem, name)
    return validate_windows(requests).select("id", "site", status.otherwise("ok").alias("status"),
                                             F.col("start").alias("start_day"), F.col("end").alias("end_day"))


def run_backfill_requests(t: Tables, targets: Mapping[str, Target]) -> DataFrame:
    """Load the receipt lines that valid requests ask for; return status and rows per request.

    A day that several requests cover belongs to the one with the lowest id, so a line is
    loaded once.  Requests with a problem load nothing and stop no other.
    """
    shared_root(t.spark)
    requests = checked_requests(t.backfill_request).checkpoint()
    loaded = []
    for site in SITES:
        target = targets[TARGET_OF[site]]
        replay_leftovers(target, "trx_id")
        lines = t.site(site)
        first, last = lines.agg(F.min("sale_date"), F.max("sale_date")).first()
        # Only days on which the site sold something, however long the period asked for.
        days = (requests.where((F.col("status") == "ok") & (F.col("site") == site)
                               & (F.col("start_day") <= F.lit(last)) & (F.col("end_day") >= F.lit(first)))
                .select("id", F.explode(F.sequence(F.greatest("start_day", F.lit(first)),
                                                   F.least("end_day", F.lit(last)))).alias("sale_date"))
                .groupBy("sale_date").agg(F.min("id").alias("id"))).checkpoint()
        start, end = days.agg(F.min("sale_date"), F.max("sale_date")).first()
        if start is None:
            continue
        bounds = feeds.receipt_window_bounds(t, site, start, end)
        batch = feeds.backfill_receipts(t, site, start, end, target.read(), bounds)
        batch = batch.join(sized_broadcast(days.select("sale_date")), "sale_date", "left_semi").select(*RECEIPT_COLUMNS)
        loaded.append(_publish_by_day(batch, target).join(days, "sale_date").select("id", "lines"))
    result = requests.withColumn("lines", F.lit(0).cast("long"))
    for part in loaded:
        result = result.unionByName(part, allowMissingColumns=True)
    return (result.groupBy("id").agg(F.max("status").alias("status"), F.max("start_day").alias("start_day"),
                                     F.max("end_day").alias("end_day"), F.sum("lines").alias("rows_loaded")))


BACKFILL_REQUESTS_SQL = r"""
WITH parsed AS (
  SELECT id, site, start_text, end_text,
    CASE WHEN regexp_full_match(start_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}')
         THEN CAST(try_strptime(start_text, '%Y.%m.%d') AS DATE) END AS start_day,
    CASE WHEN regexp_full_match(end_text, '[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}')
         THEN CAST(try_strptime(end_text, '%Y.%m.%d') AS DATE) END AS end_day
  FROM backfill_request),
checked AS (
  SELECT *, CASE WHEN site IS NULL OR site NOT IN ('main', 'tobacco') THEN 'bad_site'
                 WHEN start_text IS NULL OR end_text IS NULL THEN 'missing_date'
                 WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_date'
                 WHEN start_day > end_day THEN 'inverted' ELSE 'ok' END AS status
  FROM parsed),
day_owner AS (
  SELECT r.site, r.sale_date, min(c.id) AS id
  FROM (SELECT DISTINCT site, sale_date FROM receipt_line) r
  JOIN checked c ON c.status = 'ok' AND c.site = r.site AND r.sale_date BETWEEN c.start_day AND c.end_day
  GROUP BY 1, 2),
loaded AS (
  SELECT o.id, count(*) AS n FROM receipt_line r
  JOIN day_owner o ON o.site = r.site AND o.sale_date = r.sale_date GROUP BY 1)
SELECT c.id, c.status, c.start_day, c.end_day, coalesce(l.n, 0) AS rows_loaded
FROM checked c LEFT JOIN loaded l ON l.id = c.id
"""


# -- gaps ------------------------------------------------------------------------

def repair_receipt_gaps(t: Tables, targets: Mapping[str, Target]) -> DataFrame:
    """Load every dated receipt line whose trx_id its site's target lacks; return the repaired windows.

    A window is a run of consecutive days with missing lines, with its first and last day
    as dotted text, the form in which backfills are requested.
    """
    found = []
    for site in SITES:
        target = targets[TARGET_OF[site]]
        replay_leftovers(target, "trx_id")
        missing = (t.site(site).where("sale_date IS NOT NULL").select(*RECEIPT_COLUMNS)
                   .join(target.read().select("trx_id"), "trx_id", "left_anti").select(*RECEIPT_COLUMNS))
        found.append(_publish_by_day(missing, target).select(F.lit(site).alias("site"), "*"))
    per_day = found[0]
    for part in found[1:]:
        per_day = per_day.unionByName(part)
    # Days less their place in order are equal within a run.  One row a day, so a site is a small group.
    place = F.row_number().over(Window.partitionBy("site").orderBy("sale_date"))
    return (per_day.withColumn("run", F.date_sub("sale_date", place)).groupBy("site", "run")
            .agg(format_dotted(F.min("sale_date")).alias("start_text"),
                 format_dotted(F.max("sale_date")).alias("end_text"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.sum("lines").alias("lines"),
                 F.sum("gross_value").cast("decimal(28,2)").alias("gross_value")).drop("run"))


# -- master data -----------------------------------------------------------------

#: What each master-data target holds when it is loaded from nothing.
FULL_CONTENT: dict[str, Callable[[Tables], DataFrame]] = {
    "products": feeds.products,
    "barcodes": feeds.barcodes,
    "alt_codes": feeds.alt_codes,
    "product_bans": feeds.product_bans,
    "categories": feeds.categories,
    "category_products": feeds.category_products,
}
REFRESH_SCHEMA = T.StructType([T.StructField("target", T.StringType()), T.StructField("kept", T.LongType()),
                               T.StructField("removed", T.LongType()), T.StructField("added", T.LongType())])


def compare_rows(old: DataFrame, new: DataFrame) -> tuple[int, int, int]:
    """Rows in both, only in ``old`` and only in ``new``; repeated rows are matched one to one."""
    sides = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    counts = sides.groupBy(*old.columns).agg(F.sum("_old").alias("o"), F.sum("_new").alias("n"))
    both, o, n = counts.agg(F.sum(F.least("o", "n")), F.sum("o"), F.sum("n")).first()
    both = both or 0
    return both, (o or 0) - both, (n or 0) - both


def refresh_master_targets(t: Tables, targets: Mapping[str, Target]) -> DataFrame:
    """Replace the content of each master-data target that differs from the source.

    This carries over the updates and deletes that the feeds never see.  A target is
    replaced at once, and one without differences isn't touched.  Returns rows kept,
    removed and added for each target; a changed row is one removed and one added.
    """
    shared_root(t.spark)
    done = []
    for name, content in FULL_CONTENT.items():
        target = targets[name]
        replay_leftovers(target, MARK_COLUMN.get(name))
        full = target.conform(content(t)).checkpoint()  # compared and written as of one moment
        kept, removed, added = compare_rows(target.read(), full)
        if removed or added:
            target.replace(full)
        done.append((name, kept, removed, added))
    return t.spark.createDataFrame(done, REFRESH_SCHEMA)


# -- daily rollups ---------------------------------------------------------------

ROLLUP_KEYS = {"movement_daily": ["day", "store_code", "movement_code"], "production_daily": ["day"]}
RESTATED = {"movement_daily": feeds.movement_daily, "production_daily": feeds.production_daily}


def restate_rollup(name: str, t: Tables, target: Target, as_of: dt.date) -> DataFrame:
    """Correct one rollup target from all documents before ``as_of``; return every corrected value.

    Rows that stay keep their id and new rows get ids above the highest.  The target is
    replaced at once, and only if it differs.
    """
    shared_root(t.spark)
    replay_leftovers(target, MARK_COLUMN[name])
    keys = ROLLUP_KEYS[name]
    measures = [c for c in target.schema.fieldNames() if c not in ("id", *keys)]
    old = target.read().select(F.struct("*").alias("old"))
    new = target.conform(RESTATED[name](t, as_of, None)).select(F.struct("*").alias("new"))
    same = functools.reduce(operator.and_, (F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys))
    both = old.join(new, same, "full").checkpoint()  # one row for each row of the rollup
    differs = functools.reduce(operator.or_, (~F.col(f"old.{m}").eqNullSafe(F.col(f"new.{m}")) for m in measures))
    changed = both.where(F.col("old").isNull() | F.col("new").isNull() | differs)
    if not changed.isEmpty():
        kept = both.where("old IS NOT NULL AND new IS NOT NULL").select(F.col("old.id").alias("id"), "new")
        added = consecutive_ids(both.where("old IS NULL").select("new.*").drop("id"), "id", "day", keys[1:],
                                target.max_of("id") or 0)
        target.replace(kept.select("id", *[F.col(f"new.{c}") for c in [*keys, *measures]]).unionByName(added))
    value = T.DecimalType(28, 3)
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").cast(value).alias("old_value"),
                               F.col(f"new.{m}").cast(value).alias("new_value")) for m in measures])

    def key(column: str) -> Column:
        if column not in keys:
            return F.lit(None).cast("string").alias(column)
        return F.coalesce(F.col(f"new.{column}"), F.col(f"old.{column}")).alias(column)

    return (changed.select(F.lit(name).alias("rollup"), *[key(c) for c in ROLLUP_KEYS["movement_daily"]], F.inline(pairs))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def restate_late_days(t: Tables, targets: Mapping[str, Target], as_of: dt.date) -> DataFrame:
    """Correct both rollup targets for documents that arrived after their day was loaded."""
    first, second = (restate_rollup(name, t, targets[name], as_of) for name in ROLLUP_KEYS)
    return first.unionByName(second)
