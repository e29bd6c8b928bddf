"""Every query of the package as a function of ``(spark, folder)``.

``folder`` holds one parquet file per source table (``product.parquet``,
``receipt_line.parquet``, ...).  Each job reads what it needs with the declared
schemas and returns a DataFrame.  Jobs that write (stages, targets,
checkpoints) do so in a fresh folder under the session's shared work folder
and return what they left behind, read back.  Parameters take their documented
defaults; call the functions in ``plans`` and ``streaming`` to choose others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marksync.functions.dates import parse_window
from marksync.plans import (catchup, checked_loads, customers, feeds, master, monitoring, planning, receipts, repairs, staging, stock,
                            sync, valuation)
from marksync.schemas import MOVEMENT_DAILY, PRODUCTION_DAILY, STORE_SALES_DAILY
from marksync.session import run_folder
from marksync.sources.tables import Tables
from marksync.sources.targets import Target
from marksync.streaming import rollups, uploads

AS_OF = feeds.DEFAULT_AS_OF
#: The first day of a rollup whose target is still empty.
ROLLUP_START = feeds.DEFAULT_LAST_DAY + dt.timedelta(days=1)
BACKFILL_TEXTS = ("2026.10.1", "2026.10.31")


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# -- feeds, default run: each publishes into a fresh, empty target ---------------

def _published(spark: SparkSession, folder: str, name: str, backfill_texts=None) -> DataFrame:
    """Run one feed through the real publish path and return what its target holds."""
    targets = sync.default_targets(spark, run_folder(spark, f"feed-{name}"))
    sync.run_feed(name, _tables(spark, folder), targets, AS_OF, backfill_texts, ROLLUP_START)
    return targets[name].read()


def feed_products(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "products")


def feed_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "barcodes")


def feed_alt_codes(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "alt_codes")


def feed_alt_codes_compat(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.alt_codes_compat(_tables(spark, folder), mark=0)


def feed_product_bans(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "product_bans")


def feed_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "categories")


def feed_category_products(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "category_products")


def feed_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "receipts")


def feed_tobacco_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "tobacco_receipts")


def feed_receipts_compat(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.receipts(_tables(spark, folder), "main", AS_OF, mark=0, compat=True)


def feed_movement_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "movement_daily")


def feed_movement_daily_compat(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.movement_daily(_tables(spark, folder), AS_OF, feeds.DEFAULT_LAST_DAY, 0, compat=True)


def feed_production_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, folder, "production_daily")


def feed_production_daily_compat(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.production_daily(_tables(spark, folder), AS_OF, feeds.DEFAULT_LAST_DAY, 0, compat=True)


def backfill_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """A dated backfill of the main site for October 2026 into an empty target."""
    return _published(spark, folder, "receipts", backfill_texts=BACKFILL_TEXTS)


def backfill_receipts_compat(spark: SparkSession, folder: str) -> DataFrame:
    start, end = parse_window(*BACKFILL_TEXTS)
    return feeds.backfill_receipts_compat(_tables(spark, folder), "main", start, end, mark=0)


# -- the sync runner ------------------------------------------------------------

def sync_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every feed against empty targets."""
    targets = sync.default_targets(spark, run_folder(spark, "status"))
    return sync.status_frame(spark, _tables(spark, folder), targets, AS_OF)


def sync_all(spark: SparkSession, folder: str) -> DataFrame:
    """One full run of the ten feeds into fresh, empty targets."""
    targets = sync.default_targets(spark, run_folder(spark, "sync"))
    return sync.run_all(spark, _tables(spark, folder), targets, AS_OF)


def catch_up_production_daily(spark: SparkSession, folder: str) -> DataFrame:
    """What daily production runs with as_of 2026-10-02 .. 2027-01-01 leave in an empty target.

    Computed as the single catch-up run they equal; ``plans.sync.run_daily`` is
    the day-by-day loop, and the tests check that both leave the same target.
    """
    return catchup.production_after_daily_runs(_tables(spark, folder), dt.date(2027, 1, 1))


def catch_up_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """What daily main-site receipt runs with as_of 2026-10-01 .. 2027-01-01 leave in an empty target."""
    return catchup.receipts_after_daily_runs(_tables(spark, folder), "main", dt.date(2026, 10, 1),
                                             dt.date(2027, 1, 1))


def receipts_missed_by_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and day, lines daily receipt runs from 2026-10-01 to 2027-01-01 load and miss."""
    return catchup.receipts_missed_by_daily_runs(_tables(spark, folder), dt.date(2026, 10, 1),
                                                 dt.date(2027, 1, 1))


def run_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load what the table of backfill requests asks for into empty targets."""
    targets = sync.default_targets(spark, run_folder(spark, "backfill-requests"))
    return repairs.run_backfill_requests(_tables(spark, folder), targets)


def load_checked_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Load checked receipt lines into empty targets; return those kept in quarantine."""
    root = run_folder(spark, "checked")
    quarantine = Target(spark, f"{root}/quarantine", checked_loads.QUARANTINE)
    return checked_loads.load_checked_receipts(_tables(spark, folder), sync.default_targets(spark, root), quarantine)


# -- receipt reports --------------------------------------------------------------

def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.daily_store_sales(_tables(spark, folder))


def daily_vat_summary(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.daily_vat_summary(_tables(spark, folder))


def item_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.item_sales_daily(_tables(spark, folder))


def top_items_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.top_items_per_store(_tables(spark, folder))


def category_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.category_sales_daily(_tables(spark, folder))


def banned_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.banned_item_sales(_tables(spark, folder))


def enrich_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.enrich_receipt_lines(_tables(spark, folder))


def vat_mismatch_check(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.vat_mismatch_check(_tables(spark, folder))


def receipt_arithmetic_check(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.receipt_arithmetic_check(_tables(spark, folder))


def loyalty_card_daily(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.loyalty_card_daily(_tables(spark, folder))


def basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.basket_summary(_tables(spark, folder))


def item_price_periods(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.item_price_periods(_tables(spark, folder))


def receipt_id_ranges_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.receipt_id_ranges_by_day(_tables(spark, folder))


def duplicate_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.duplicate_receipt_lines(_tables(spark, folder))


def missing_store_days(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.missing_store_days(_tables(spark, folder))


def late_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.late_receipt_lines(_tables(spark, folder))


def approx_distinct_cards_daily(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.approx_distinct_cards_daily(_tables(spark, folder))


def approx_basket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.approx_basket_value_quantiles(_tables(spark, folder))


def approx_top_items(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.approx_top_items(_tables(spark, folder))


def sample_receipts_for_audit(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.sample_receipts_for_audit(_tables(spark, folder))


# -- monthly and planning reports --------------------------------------------------

def category_tree_sales(spark: SparkSession, folder: str) -> DataFrame:
    return planning.category_tree_sales(_tables(spark, folder))


def product_flow_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return planning.product_flow_monthly(_tables(spark, folder))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return planning.items_bought_together(_tables(spark, folder))


def forecast_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return planning.forecast_store_sales(_tables(spark, folder))


def upload_delay_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return planning.upload_delay_by_store(_tables(spark, folder))


# -- stock and master-data reports ------------------------------------------------

def movement_daily_all_codes(spark: SparkSession, folder: str) -> DataFrame:
    return stock.movement_daily_all_codes(_tables(spark, folder))


def stock_value_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stock_value_by_store_month(_tables(spark, folder))


def late_stock_documents(spark: SparkSession, folder: str) -> DataFrame:
    return stock.late_stock_documents(_tables(spark, folder))


def categories_waiting(spark: SparkSession, folder: str) -> DataFrame:
    return master.categories_waiting(_tables(spark, folder))


def barcode_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return master.barcode_conflicts(_tables(spark, folder))


def product_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return master.product_feed_coverage(_tables(spark, folder))


def product_master_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return master.product_master_snapshot(_tables(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return master.orphan_references(_tables(spark, folder))


# -- stages and streams -------------------------------------------------------------

def stage_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_roundtrip(spark, _tables(spark, folder))


def stage_header_flag(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_header_flag(spark, _tables(spark, folder))


def _stream_place(spark: SparkSession, purpose: str, name: str, schema) -> tuple[Target, str]:
    root = run_folder(spark, purpose)
    return Target(spark, f"{root}/{name}", schema, name), f"{root}/_checkpoint"


def stream_production_daily(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _stream_place(spark, "stream-production", "production_daily", PRODUCTION_DAILY)
    return rollups.stream_production_daily(spark, folder, target, checkpoint)


def stream_movement_daily(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _stream_place(spark, "stream-movement", "movement_daily", MOVEMENT_DAILY)
    return rollups.stream_movement_daily(spark, folder, target, checkpoint)


def stream_store_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _stream_place(spark, "stream-store-sales", "store_sales_daily", STORE_SALES_DAILY)
    return rollups.stream_store_sales_daily(spark, folder, target, checkpoint)


def stream_unlogged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lines that the upload log lacks, as known when both tables have been read."""
    root = run_folder(spark, "stream-unlogged")
    target = Target(spark, f"{root}/unlogged_lines", uploads.UNLOGGED_LINES)
    return uploads.stream_unlogged_lines(spark, folder, target, f"{root}/checkpoint")


# -- customers, prices and monitoring ---------------------------------------------

def stock_value_at_last_price(spark: SparkSession, folder: str) -> DataFrame:
    return valuation.stock_value_at_last_price(_tables(spark, folder))


def distinct_cards_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cards per week and month, from daily summaries in a fresh target."""
    target = Target(spark, f"{run_folder(spark, 'cards')}/daily_cards", customers.CARD_SKETCHES)
    return customers.distinct_cards_by_period(_tables(spark, folder), target)


def unusual_store_days(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.unusual_store_days(_tables(spark, folder))


def sales_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.sales_with_subtotals(_tables(spark, folder))
