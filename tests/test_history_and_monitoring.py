"""Product history, prices, similar names, cards and monitoring: reference SQL and hand-worked rows."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marksync import jobs
from marksync.functions.dates import run_window_columns
from marksync.plans import customers, history, monitoring, similar_names, sync, valuation
from marksync.schemas import PRODUCT, RECEIPT_LINE, STOCK_DOC, STOCK_LINE
from marksync.session import run_folder
from marksync.sources.stage import read_csv_stage, write_csv_stage
from marksync.sources.tables import Tables
from marksync.sources.targets import Target
from marksync.streaming import rollups

from .conftest import rows_of_duckdb
from .test_repairs import _line

DAY = dt.date(2026, 10, 5)


def _after(n):
    return DAY + dt.timedelta(days=n)


def test_history_keeps_every_version(spark):
    target = Target(spark, run_folder(spark, "test-history"), history.PRODUCT_HISTORY)
    load = lambda *rows: spark.createDataFrame([(*r, "DB", 1) for r in rows], sync.TARGET_SCHEMAS["products"])
    tea, new_tea, salt = (1, "000000001", "Tea"), (1, "000000001", "Tea "), (2, "000000002", None)
    loads = [load(tea, salt, salt), load(new_tea, salt), load(tea), load(tea)]
    versions = []
    for i, rows in enumerate(loads):
        history.add_load(target, rows, _after(i))
        versions.append(target.live_version())
        assert history.add_load(target, rows, _after(i)) == 0 and target.live_version() == versions[-1]
    assert versions[2] == versions[3]  # the last load changed nothing
    held = {(r.name, r.valid_from, r.valid_to) for r in target.read().collect()}
    assert held == {("Tea", DAY, _after(1)), ("Tea ", _after(1), _after(2)), ("Tea", _after(2), None), (None, DAY, _after(2))}
    for i, rows in enumerate(loads):
        assert sorted(map(str, history.products_on(target, _after(i)).collect())) == sorted(map(str, rows.distinct().collect()))
    # Another load of the same day replaces the earlier one; an older day is refused.
    history.add_load(target, load(new_tea), _after(5))
    assert history.add_load(target, load(tea, salt), _after(5)) == 3
    assert {(r.name, r.valid_from) for r in target.read().where("valid_to IS NULL").collect()} == {("Tea", _after(2)), (None, _after(5))}
    with pytest.raises(ValueError):
        history.add_load(target, load(tea), _after(1))


def test_last_price_is_of_an_earlier_day(spark):
    sold = [_line(1, DAY, gross="1.00"), _line(9, _after(1), gross="3.00"), _line(8, _after(1), "tobacco", gross="5.00"),
            _line(10, _after(2), gross="7.00")]
    price = RECEIPT_LINE.fieldNames().index("gross_actual_price")
    lines = [(*r[:price], r[price + 1], *r[price + 1:]) for r in sold]
    docs = [(i, dt.datetime.combine(_after(i), dt.time(12)) if i < 4 else None, "E01", None, None, None) for i in range(5)]
    tables = Tables(spark, frames={
        "receipt_line": spark.createDataFrame(lines, RECEIPT_LINE), "stock_doc": spark.createDataFrame(docs, STOCK_DOC),
        "product": spark.createDataFrame([(1, "000100000 ", "Bag", None)], PRODUCT),
        "stock_line": spark.createDataFrame([(i, i, 1, "101", D("2.000") if i != 2 else None) for i in range(5)], STOCK_LINE)})
    got = {r.line_id: (r.price_day, r.price, r.retail_value) for r in valuation.stock_value_at_last_price(tables).collect()}
    assert got == {0: (None, None, None), 1: (DAY, D("1.00"), D("2.00000")), 2: (_after(1), D("3.00"), None),
                   3: (_after(2), D("7.00"), D("14.00000")), 4: (None, None, None)}


def test_few_pairs_of_names_are_compared_in_full(spark):
    draw = random.Random(3)
    # Names made up for the test from few syllables, so that nearly all have groups in common.
    syllables = ["ka", "ta", "ven", "gu", "szi", "mo", "pa", "cse", "ri", "lor"]
    names = sorted({" ".join("".join(draw.choices(syllables, k=4)) for _ in range(2)) for _ in range(1500)})
    groups = [{name[i : i + 3] for i in range(len(name) - 2)} for name in names]
    similar = {(a, b) for b in range(len(names)) for a in range(b)
               if len(groups[a] & groups[b]) >= 0.6 * len(groups[a] | groups[b])}
    rows = spark.createDataFrame([(i, name, "") for i, name in enumerate(names)], "no long, name string, digits string")
    close = {tuple(row) for row in similar_names.close_names(rows, 0.6).collect()}
    assert similar and similar <= close
    assert len(close) < len(names) ** 2 / 50


def test_similar_names_keep_pack_sizes_apart(spark):
    names = ["Green  tea 100 g", "green teas 100 g", "Green tea 200 g", "Ab", " aB\t", None, " ", "Café bar", "CAFÉ BAR"]
    product = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    got = {(r.id_a, r.id_b): round(r.similarity, 3) for r in similar_names.products_entered_twice(product).collect()}
    assert got == {(0, 1): round(11 / 16, 3), (3, 4): 1.0, (7, 8): 1.0}


def test_cards_of_longer_periods_come_from_daily_summaries(spark, sf001):
    tables = Tables(spark, sf001)
    target = Target(spark, run_folder(spark, "test-cards"), customers.CARD_SKETCHES)
    got = {tuple(r)[:3]: r.cards for r in customers.distinct_cards_by_period(tables, target).collect()}
    want = {r[:3]: float(r[3]) for r in rows_of_duckdb(sf001, customers.DISTINCT_CARDS_BY_PERIOD_SQL)}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)
    # Another period needs no receipt lines; the exact count is of all cards of a site.
    year = {r.site: r.cards for r in customers.cards_by_period(target.read(), ("year",)).collect() if r.first_day.year == 2026}
    exact = tables.receipt_line.groupBy("site").agg(F.count_distinct(customers.normalise_card(F.col("loyalty_id")))).collect()
    assert all(abs(year[site] - n) <= 0.05 * n for site, n in exact)


def test_half_a_day_is_unusual(spark):
    lines = [_line(1000 * week + i, _after(7 * week)) for week in range(7) for i in range(10 if week == 6 else 20 + week % 2)]
    tables = Tables(spark, frames={"receipt_line": spark.createDataFrame(lines + lines[:5], RECEIPT_LINE)})
    assert [tuple(r)[2:] for r in monitoring.unusual_store_days(tables).collect()] == [(_after(42), 10, 20.5, 0.5)]


def test_windows_of_runs_with_an_outage(spark):
    runs = spark.createDataFrame([(DAY,), (DAY,), (None,), (_after(1),), (_after(7),), (_after(15),)], "as_of date")
    got = [tuple(r)[1:] for r in run_window_columns(runs).orderBy("as_of").collect()]
    assert got == [(_after(-5), DAY, None, _after(-1), None, None), (_after(-4), _after(1), DAY, DAY, None, None),
                   (_after(2), _after(7), _after(1), _after(6), None, None),
                   (_after(10), _after(15), _after(7), _after(14), _after(8), _after(9))]
    lines = spark.createDataFrame([_line(i, _after(i)) for i in range(12)], RECEIPT_LINE)
    counted = monitoring.run_windows(Tables(spark, frames={"receipt_line": lines}), runs)
    assert [(r.lines, r.gap_lines) for r in counted.orderBy("as_of").collect()] == [(1, 0), (2, 0), (6, 0), (2, 2)]


def test_backlog_is_read_in_steps(spark, tmp_path):
    for i in range(3):
        spark.createDataFrame([_line(i, _after(10 * i))], RECEIPT_LINE).write.mode("append").parquet(f"{tmp_path}/receipt_line.parquet")
    target = Target(spark, f"{tmp_path}/out", jobs.STORE_SALES_DAILY)
    rows = rollups.stream_store_sales_daily(spark, str(tmp_path), target, f"{tmp_path}/checkpoint", max_files=1)
    assert {r.sale_date for r in rows.collect()} == {DAY, _after(10)}
    assert len(list((tmp_path / "out" / "_batches").glob("store-sales-*"))) >= 3


def test_rollups_start_after_their_targets_last_day(spark, sf001):
    tables, targets = Tables(spark, sf001), sync.default_targets(spark, run_folder(spark, "test-marks"))
    for name in sync.ROLLUPS:
        assert sync.run_feed(name, tables, targets, _after(10), first_day=DAY) > 0
        assert sync.run_feed(name, tables, targets, _after(10), first_day=DAY) == 0
        assert sync.run_feed(name, tables, targets, _after(20), first_day=DAY) > 0
        rows = targets[name].read()
        assert rows.agg(F.min("day"), F.count("id") - F.count_distinct("id")).first() == (DAY, 0)


def test_csv_stage_keeps_a_lone_nul_character(spark, tmp_path):
    rows = spark.createDataFrame([(1, "\u0000"), (2, ""), (3, None), (4, " ")], "id int, text string")
    write_csv_stage(rows, f"{tmp_path}/stage")
    assert sorted(read_csv_stage(spark, f"{tmp_path}/stage", rows.schema, False).collect()) == sorted(rows.collect())
