"""Checked loads, expired cards and sales forecasts: reference SQL, hand-worked rows and held-out sales."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marksync import jobs
from marksync.plans import checked_loads, customers, planning, sync
from marksync.schemas import PRODUCT, RECEIPT_LINE, RECEIPT_TARGET
from marksync.session import run_folder
from marksync.sources.tables import Tables
from marksync.sources.targets import Target

from .conftest import assert_same_rows
from .test_repairs import _line

DAY = dt.date(2026, 10, 5)


def _changed(line, **values):
    return tuple(values.get(name, value) for name, value in zip(RECEIPT_LINE.fieldNames(), line, strict=True))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_quarantine_matches_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(jobs.load_checked_receipts(spark, folder), folder, checked_loads.QUARANTINED_RECEIPTS_SQL)


def test_lines_leave_the_quarantine_once_they_pass(spark):
    good = _line(1, DAY, item="000100000 ")
    lines = [good, good, _changed(_line(2, DAY), site="Main"), _changed(_line(3, DAY), store_code="  "), _line(4, None),
             _line(5, DAY), _line(5, DAY, receipt=77), _line(6, DAY, item="000200000"), _line(7, DAY, gross="10.02"),
             _line(8, DAY, gross="10.01"), _changed(_line(9, DAY), gross_actual_value=None), _line(1, DAY, "tobacco")]

    def tables(lines, codes):
        products = [(i, code, None, None) for i, code in enumerate(codes)]
        return Tables(spark, frames={"receipt_line": spark.createDataFrame(lines, RECEIPT_LINE),
                                     "product": spark.createDataFrame(products, PRODUCT)})

    root = run_folder(spark, "test-checked")
    targets, quarantine = sync.default_targets(spark, root), Target(spark, f"{root}/quarantine", checked_loads.QUARANTINE)
    run = lambda *args: sorted((r.trx_id, r.reason) for r in checked_loads.load_checked_receipts(
        tables(*args), targets, quarantine).collect())
    loaded = lambda name: sorted(r.trx_id for r in targets[name].read().collect())
    bad = [(2, "unknown_site"), (3, "missing"), (4, "missing"), (5, "conflict"), (5, "conflict"), (6, "unknown_item"),
           (7, "wrong_value")]
    assert run(lines, ["000100000", None]) == bad
    assert (loaded("receipts"), loaded("tobacco_receipts")) == ([1, 8, 9], [1])
    version = quarantine.live_version()
    assert run(lines, ["000100000", None]) == bad and quarantine.live_version() == version
    assert loaded("receipts") == [1, 8, 9]
    # The product arrives, the source no longer has the old lines, and a loaded line comes in another version.
    later = [_line(8, DAY, receipt=99)]
    assert run(later, ["000100000", "000200000  "]) == sorted([b for b in bad if b[0] != 6] + [(8, "conflict")])
    assert loaded("receipts") == [1, 6, 8, 9]


def test_expired_cards_are_erased_at_both_sites(spark):
    # Card numbers made up for this test.
    def used(trx, card, days_ago, site="main"):
        day = None if days_ago is None else DAY - dt.timedelta(days=days_ago)
        return _changed(_line(trx, day, site), loyalty_id=card)

    lines = [used(1, "a1", 61), used(1, "a1", 61), used(2, " A1\t", 90, "tobacco"), used(3, "b2", 61),
             used(4, "B2 ", 60, "tobacco"), used(5, "c3", None), used(6, None, 99), used(7, " ", 99), used(8, "d4", 70),
             used(9, "d4", None)]
    targets = sync.default_targets(spark, run_folder(spark, "test-cards"))
    rows = spark.createDataFrame(lines, RECEIPT_LINE)
    for site, name in (("main", "receipts"), ("tobacco", "tobacco_receipts")):
        targets[name].append(rows.where(F.col("site") == site).select(*RECEIPT_TARGET.fieldNames()))
    after = customers.expire_loyalty_cards(targets, DAY)
    erased = [_changed(line, loyalty_id=None) if line[0] in (1, 2, 8, 9) else line for line in lines]
    assert sorted(map(str, after.collect())) == sorted(map(str, spark.createDataFrame(erased, RECEIPT_LINE).collect()))
    versions = [target.live_version() for target in targets.values()]
    customers.expire_loyalty_cards(targets, DAY)
    assert versions == [target.live_version() for target in targets.values()]


def test_forecast_follows_the_weekday(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(40)]
    lines = [_line(i, day, gross="100.00" if day.weekday() == 5 else "10.00") for i, day in enumerate(days)]
    lines += [_changed(_line(100, days[27]), store_code="E02", gross_actual_value=None),
              _changed(_line(101, days[27]), store_code="E03", gross_actual_value=D("-5.00")),
              _changed(_line(102, days[30]), store_code="E04"), _changed(_line(103, days[5]), store_code=None)]
    tables = Tables(spark, frames={"receipt_line": spark.createDataFrame(lines, RECEIPT_LINE)})
    found = {(r.store_code, r.day): r.forecast for r in planning.forecast_store_sales(tables, days[27]).collect()}
    assert found.keys() == {(store, days[27] + dt.timedelta(days=i)) for store in ("E01", "E02", "E03") for i in range(1, 15)}
    # Four whole weeks: every weekday has the same weight, and the usual day is 160 / 7.
    weight = sum(0.8**k for k in range(4))
    for (store, day), forecast in found.items():
        own = 100 if day.weekday() == 5 else 10
        assert forecast == pytest.approx((weight * own + 3 * 160 / 7) / (weight + 3) if store == "E01" else 0)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_forecast_beats_the_week_before(spark, request, data):
    tables = Tables(spark, request.getfixturevalue(data))
    last_day = dt.date(2026, 12, 17)
    sold = {(r.site, r.store_code, r.sale_date): float(r.sales or 0) for r in tables.receipt_line.distinct().groupBy(
        "site", "store_code", "sale_date").agg(F.sum("gross_actual_value").alias("sales")).collect()}
    error = plain = 0
    for r in planning.forecast_store_sales(tables, last_day).collect():
        actual = sold.get((r.site, r.store_code, r.day), 0)
        ago = 7 * -(-(r.day - last_day).days // 7)
        error += (r.forecast - actual) ** 2
        plain += (sold.get((r.site, r.store_code, r.day - dt.timedelta(days=ago)), 0) - actual) ** 2
    assert 0 < error <= 0.8 * plain
