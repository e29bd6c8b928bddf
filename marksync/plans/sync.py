"""The daily sync: read every mark, then run the ten feeds against their targets.

Order of a run:

1. replay complete leftover stages of an earlier, interrupted run;
2. read every source and target mark (one-row aggregates);
3. for each feed in order, build its batch from the marks, stage it, append
   it and clear the stage; an empty batch writes nothing.

Alternate codes are published before barcodes because the barcode target holds
the mark both feeds share; publishing them first means a stop between the two
loads loses nothing (the alternate-code feed skips rows it already holds).  A
failing feed raises and leaves the feeds already appended in place; the next
run resumes from the targets' marks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.functions.dates import lookback_window, parse_window
from marksync.plans import feeds
from marksync.schemas import RECEIPT_COLUMNS, TARGET_SCHEMAS
from marksync.session import shared_root
from marksync.sources.stage import publish, publish_kept, replay_leftovers
from marksync.sources.tables import Tables
from marksync.sources.targets import Target, targets_under

# Feeds in the order a run publishes them.
RUN_ORDER = ("products", "alt_codes", "barcodes", "product_bans", "categories", "category_products",
             "receipts", "tobacco_receipts", "movement_daily", "production_daily")
# Feeds in the order status is reported.
STATUS_ORDER = ("products", "barcodes", "alt_codes", "product_bans", "categories", "category_products",
                "receipts", "tobacco_receipts", "movement_daily", "production_daily")

# Column of each target that holds its mark, and the column a replay cuts by.
MARK_COLUMN = {
    "products": "product_id",
    "barcodes": "product_unit_id",
    "product_bans": "ban_id",
    "categories": "id",
    "category_products": "id",
    "receipts": "trx_id",
    "tobacco_receipts": "trx_id",
    "movement_daily": "day",
    "production_daily": "day",
}
SITE_OF = {"receipts": "main", "tobacco_receipts": "tobacco"}
ROLLUPS = ("movement_daily", "production_daily")


@dataclass
class Marks:
    """Every value a run fixes before its first load."""

    as_of: dt.date
    target: dict[str, int] = field(default_factory=dict)
    source: dict[str, int | None] = field(default_factory=dict)
    last_day: dict[str, dt.date | None] = field(default_factory=dict)
    window: dict[str, tuple[int | None, int | None]] = field(default_factory=dict)
    backfill: tuple[dt.date, dt.date] | None = None
    shared_codes: DataFrame | None = None


def _floor(mark) -> int:
    """An empty target has mark 0."""
    return int(mark) if mark is not None else 0


# Receipt targets are the large ones; laying them out by sale date lets date-bounded
# reads (reports, reconciliations of a period) skip whole folders.
TARGET_LAYOUTS = {"receipts": ("sale_date",), "tobacco_receipts": ("sale_date",)}


def default_targets(spark: SparkSession, root: str) -> dict[str, Target]:
    return targets_under(spark, root, TARGET_SCHEMAS, TARGET_LAYOUTS)


def read_marks(t: Tables, targets: Mapping[str, Target], as_of: dt.date,
               backfill: tuple[dt.date, dt.date] | None = None,
               names: tuple[str, ...] = RUN_ORDER) -> Marks:
    """Read the marks the named feeds need (all ten by default)."""
    m = Marks(as_of=as_of, backfill=backfill)
    wanted = set(names)
    if "alt_codes" in wanted:
        wanted.add("barcodes")
    for name in ("products", "barcodes", "product_bans", "categories", "category_products",
                 "receipts", "tobacco_receipts"):
        if name in wanted:
            m.target[name] = _floor(targets[name].max_of(MARK_COLUMN[name]))
    if "barcodes" in m.target:
        m.target["alt_codes"] = m.target["barcodes"]
    for name in ROLLUPS:
        if name in wanted:
            m.last_day[name] = targets[name].max_of("day")
            m.target[name] = _floor(targets[name].max_of("id"))
    probes = {
        "products": feeds.products_source_mark,
        "barcodes": feeds.units_source_mark,
        "product_bans": feeds.bans_source_mark,
        "categories": feeds.categories_source_mark,
        "category_products": feeds.category_links_source_mark,
    }
    for name, probe in probes.items():
        if name in wanted:
            m.source[name] = probe(t)
    if "barcodes" in m.source:
        m.source["alt_codes"] = m.source["barcodes"]
    start, end = backfill if backfill else lookback_window(as_of)
    for name, site in SITE_OF.items():
        if name in wanted:
            m.window[name] = feeds.receipt_window_bounds(t, site, start, end)
            m.source[name] = m.window[name][1]
    return m


def build_batch(name: str, t: Tables, targets: Mapping[str, Target], m: Marks) -> DataFrame:
    """The batch of one feed for the marks of this run."""
    mark, hi = m.target[name], m.source.get(name)
    if name == "products":
        return feeds.products(t, mark, hi)
    if name == "barcodes":
        return feeds.barcodes(t, mark, hi, targets["barcodes"].read(), m.shared_codes)
    if name == "alt_codes":
        return feeds.alt_codes(t, mark, hi, targets["alt_codes"].read(), m.shared_codes)
    if name == "product_bans":
        return feeds.product_bans(t, mark, hi)
    if name == "categories":
        return feeds.categories(t, mark, hi)
    if name == "category_products":
        return feeds.category_products(t, mark, hi)
    if name in SITE_OF:
        if m.backfill:
            start, end = m.backfill
            return feeds.backfill_receipts(t, SITE_OF[name], start, end, targets[name].read(), m.window[name])
        return feeds.receipts(t, SITE_OF[name], m.as_of, mark, m.window[name])
    if name == "movement_daily":
        return feeds.movement_daily(t, m.as_of, m.last_day[name], mark)
    if name == "production_daily":
        return feeds.production_daily(t, m.as_of, m.last_day[name], mark)
    raise KeyError(name)


def status_frame(spark: SparkSession, t: Tables, targets: Mapping[str, Target], as_of: dt.date) -> DataFrame:
    """Per feed: source and target marks and whether the feed has work."""
    m = read_marks(t, targets, as_of)
    m.source["barcodes"] = m.source["alt_codes"] = t.max_of("product_unit", "id")
    rows = []
    for name in STATUS_ORDER:
        if name in ROLLUPS:
            source_day = as_of - dt.timedelta(days=1)
            target_day = m.last_day[name]
            state = "run" if target_day is None or target_day < source_day else "up_to_date"
            rows.append((name, None, None, source_day, target_day, state))
            continue
        source, target = m.source[name], m.target[name]
        if source is None:
            state = "no_source"
        elif source > target:
            state = "run"
        elif source == target:
            state = "up_to_date"
        else:
            state = "target_ahead"
        rows.append((name, source, target, None, None, state))
    schema = T.StructType([
        T.StructField("feed", T.StringType()), T.StructField("source_mark", T.LongType()),
        T.StructField("target_mark", T.LongType()), T.StructField("source_day", T.DateType()),
        T.StructField("target_day", T.DateType()), T.StructField("status", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


RESULT_SCHEMA = T.StructType([T.StructField("feed", T.StringType()), T.StructField("rows_appended", T.LongType())])


def run_all(spark: SparkSession, t: Tables, targets: Mapping[str, Target], as_of: dt.date,
            backfill_texts: tuple[str, str] | None = None,
            on_feed: Callable[[str, int], None] | None = None) -> DataFrame:
    """Run the ten feeds once; return rows appended per feed."""
    backfill = parse_window(*backfill_texts) if backfill_texts else None
    for name in RUN_ORDER:
        replay_leftovers(targets[name], MARK_COLUMN.get(name))
    m = read_marks(t, targets, as_of, backfill)
    # Both code feeds read the same unit range: join it once and fix it.
    shared_root(spark)
    m.shared_codes = feeds.unit_codes(t, m.target["barcodes"], m.source["barcodes"]).checkpoint(eager=True)
    done = []
    for name in RUN_ORDER:
        rows = publish(build_batch(name, t, targets, m), targets[name])
        done.append((name, rows))
        if on_feed:
            on_feed(name, rows)
    return spark.createDataFrame(done, RESULT_SCHEMA)


def run_feed(name: str, t: Tables, targets: Mapping[str, Target], as_of: dt.date,
             backfill_texts: tuple[str, str] | None = None, first_day: dt.date | None = None) -> int:
    """Run one feed on its own: replay leftovers, read its marks, publish its batch.

    ``first_day`` is where a rollup starts if its target is empty, instead of the oldest
    document; ``backfill_texts`` turns a receipt feed into a dated backfill, validated before
    anything is read.
    """
    backfill = parse_window(*backfill_texts) if backfill_texts else None
    replay_leftovers(targets[name], MARK_COLUMN.get(name))
    marks = read_marks(t, targets, as_of, backfill, names=(name,))
    if first_day and marks.last_day.get(name, first_day) is None:
        marks.last_day[name] = first_day - dt.timedelta(days=1)
    if name == "barcodes":
        # Loading barcodes raises the mark that alternate codes share, so those go first.
        replay_leftovers(targets["alt_codes"])
        codes = read_marks(t, targets, as_of, names=("alt_codes",))
        publish(build_batch("alt_codes", t, targets, codes), targets["alt_codes"])
    return publish(build_batch(name, t, targets, marks), targets[name])


def run_daily(name: str, t: Tables, targets: Mapping[str, Target], first: dt.date, last: dt.date) -> list[int]:
    """Run one feed once per ``as_of`` from ``first`` through ``last``, in order."""
    counts = []
    day = first
    while day <= last:
        counts.append(run_feed(name, t, targets, day))
        day += dt.timedelta(days=1)
    return counts


def backfill_in_chunks(t: Tables, site: str, start: dt.date, end: dt.date, days: int,
                       target: Target) -> DataFrame:
    """Backfill ``start``..``end`` as consecutive chunks of ``days`` days; return all rows appended.

    Every chunk skips the trx_ids the target held when the backfill began, so the
    chunks together append exactly what one backfill of the whole range would,
    even when one trx_id has versions dated in different chunks.  Those ids are
    fixed once with a reliable checkpoint, cut to the trx_id range of the lines
    dated in the range.  The staged batches are kept (marked as loaded), so the
    rows appended are read back from them.
    """
    if days < 1:
        raise ValueError("a chunk must hold at least one day")
    lo_id, hi_id = feeds.receipt_window_bounds(t, site, start, end)
    if lo_id is None:
        return t.site(site).select(*RECEIPT_COLUMNS).limit(0)
    loaded_before = (target.read().select("trx_id").where(F.col("trx_id").between(lo_id, hi_id))
                     .distinct().checkpoint())
    stages = []
    lo = start
    while lo <= end:
        hi = min(lo + dt.timedelta(days=days - 1), end)
        bounds = feeds.receipt_window_bounds(t, site, lo, hi)
        _, stage = publish_kept(feeds.backfill_receipts(t, site, lo, hi, loaded_before, bounds), target)
        stages.append(stage)
        lo = hi + dt.timedelta(days=1)
    spark = t.spark
    parts = [stage.read(spark, target.schema) for stage in stages]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
