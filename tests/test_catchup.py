"""Catch-up runs equal the day-by-day loop of the real feed runner."""

import datetime as dt

from marksync.plans import catchup, sync
from marksync.session import run_folder
from marksync.sources.tables import Tables
from tests.conftest import rows_of_spark


def _targets(spark, purpose):
    return sync.default_targets(spark, run_folder(spark, purpose))


def test_receipt_catch_up_equals_daily_runs(spark, odd):
    t = Tables(spark, odd)
    first, last = dt.date(2026, 12, 10), dt.date(2026, 12, 24)
    targets = _targets(spark, "test-catch-up-receipts")
    sync.run_daily("receipts", t, targets, first, last)
    looped = rows_of_spark(targets["receipts"].read())
    assert looped
    assert rows_of_spark(catchup.receipts_after_daily_runs(t, "main", first, last)) == looped


def test_production_catch_up_equals_daily_runs(spark, odd):
    t = Tables(spark, odd)
    first, last = dt.date(2026, 12, 20), dt.date(2027, 1, 1)
    targets = _targets(spark, "test-catch-up-production")
    sync.run_daily("production_daily", t, targets, first, last)
    looped = rows_of_spark(targets["production_daily"].read())
    assert len(looped) > 80
    ids = sorted(row[0] for row in looped)
    assert ids == list(range(1, len(ids) + 1))
    assert rows_of_spark(catchup.production_after_daily_runs(t, last)) == looped


def test_missed_lines_are_the_source_minus_what_daily_runs_load(spark, odd):
    t = Tables(spark, odd)
    first, last = dt.date(2026, 12, 10), dt.date(2026, 12, 24)
    targets = _targets(spark, "test-missed")
    sync.run_daily("receipts", t, targets, first, last)
    sync.run_daily("tobacco_receipts", t, targets, first, last)
    report = {(r.site, r.sale_date): (r.lines_loaded, r.lines_missed)
              for r in catchup.receipts_missed_by_daily_runs(t, first, last).collect()}
    for site, name in (("main", "receipts"), ("tobacco", "tobacco_receipts")):
        source = t.site(site).where(f"sale_date between date'{first - dt.timedelta(days=5)}' and date'{last}'")
        loaded = {r.sale_date: r[1] for r in targets[name].read().groupBy("sale_date").count().collect()}
        for r in source.groupBy("sale_date").count().collect():
            got = report[(site, r.sale_date)]
            assert got[0] == loaded.get(r.sale_date, 0)
            assert got[0] + got[1] == r[1]
