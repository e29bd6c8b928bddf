"""Requested backfills, gap repair and master refresh: hand-worked rows, and second runs that find nothing."""

import datetime as dt
from decimal import Decimal as D

from marksync import jobs
from marksync.plans import planning, repairs, sync
from marksync.schemas import BACKFILL_REQUEST, RECEIPT_LINE
from marksync.session import run_folder
from marksync.sources.tables import Tables

from .conftest import assert_same_rows


def _line(trx, day, site="main", gross="10.00", item="000100000", receipt=None):
    return (trx, "E01", 1, day, receipt or trx, item, D("1.000"), "DB", "A", 5, D("6.00"), D("6.00"), D("10.00"),
            D("10.00"), D("9.52"), D("10.00"), D(gross), D("9.52"), D("0.00"), D("0.00"), None, site)


def _tables(spark, lines, requests=()):
    return Tables(spark, frames={"receipt_line": spark.createDataFrame(lines, RECEIPT_LINE),
                                 "backfill_request": spark.createDataFrame(list(requests), BACKFILL_REQUEST)})


def test_requests_load_each_line_once(spark):
    day = dt.date(2026, 10, 1)
    lines = [_line(1, day), _line(1, day), _line(2, day + dt.timedelta(1)), _line(3, day, "tobacco"), _line(4, None)]
    # Requests as staff might type them, made up for this test.
    requests = [(1, "main", "2026.10.2", "2026.10.02", None), (2, "main", "2026.10.01", "9999.12.31", None),
                (3, "main", "2026.10.01 ", "2026.10.02", None), (4, "Main", "2026.10.01", None, None),
                (5, "tobacco", None, "2026.10.02", None), (6, "tobacco", "2026.10.10", "2026.10.9", None),
                (7, "tobacco", "2026.02.30", "2026.10.09", None)]
    tables = _tables(spark, lines, requests)
    targets = sync.default_targets(spark, run_folder(spark, "test-requests"))
    first = {r.id: (r.status, r.rows_loaded) for r in repairs.run_backfill_requests(tables, targets).collect()}
    assert first == {1: ("ok", 1), 2: ("ok", 2), 3: ("bad_date", 0), 4: ("bad_site", 0), 5: ("missing_date", 0),
                     6: ("inverted", 0), 7: ("bad_date", 0)}
    assert sorted(r.trx_id for r in targets["receipts"].read().collect()) == [1, 1, 2]
    assert {r.rows_loaded for r in repairs.run_backfill_requests(tables, targets).collect()} == {0}


def test_gaps_are_windows_of_consecutive_days(spark):
    lines = [_line(n, dt.date(2026, 10, d)) for n, d in ((1, 1), (2, 2), (3, 3), (3, 3), (4, 5))] + [_line(9, None)]
    tables = _tables(spark, lines)
    targets = sync.default_targets(spark, run_folder(spark, "test-gaps"))
    targets["receipts"].append(tables.site("main").where("trx_id = 1"))
    found = repairs.repair_receipt_gaps(tables, targets).orderBy("start_text").collect()
    assert [tuple(r) for r in found] == [("main", "2026.10.02", "2026.10.03", 2, 3, D("30.00")),
                                         ("main", "2026.10.05", "2026.10.05", 1, 1, D("10.00"))]
    assert repairs.repair_receipt_gaps(tables, targets).count() == 0


def test_refresh_replaces_only_what_differs(spark, odd):
    tables = Tables(spark, odd)
    targets = sync.default_targets(spark, run_folder(spark, "test-refresh"))
    targets["categories"].append(repairs.FULL_CONTENT["categories"](tables))
    first = {r.target: r for r in repairs.refresh_master_targets(tables, targets).collect()}
    assert first["categories"].removed == first["categories"].added == 0 < first["categories"].kept
    assert first["products"].kept == 0 < first["products"].added
    versions = {name: targets[name].live_version() for name in first}
    again = repairs.refresh_master_targets(tables, targets).collect()
    assert all(r.removed == r.added == 0 and r.kept == first[r.target].kept + first[r.target].added for r in again)
    assert versions == {name: targets[name].live_version() for name in first}


def test_requests_and_pairs_match_sql(spark, odd):
    assert_same_rows(jobs.run_backfill_requests(spark, odd), odd, repairs.BACKFILL_REQUESTS_SQL)
    assert_same_rows(jobs.items_bought_together(spark, odd), odd, planning.ITEMS_BOUGHT_TOGETHER_SQL)


def test_pairs_by_hand(spark):
    day = dt.date(2026, 10, 1)
    baskets = {1: ("a", "b", "b "), 2: ("a", "b"), 3: ("c",), 4: ("a", "c")}
    lines = [_line(10 * n + k, day, item=item, receipt=n) for n, items in baskets.items() for k, item in enumerate(items)]
    found = planning.items_bought_together(_tables(spark, lines)).collect()
    assert [(r.item_a, r.item_b, r.baskets, round(r.share_a, 3), r.share_b, round(r.lift, 3)) for r in found] == [
        ("a", "b", 2, 0.667, 1.0, 1.333)]


def test_restating_corrects_late_days_once(spark, odd):
    tables, as_of = Tables(spark, odd), dt.date(2027, 1, 1)
    # As if every fifth document had arrived after its day was loaded.
    early = tables.replace(stock_doc=tables.stock_doc.where("id div 100 % 5 <> 0"))
    targets = sync.default_targets(spark, run_folder(spark, "test-restate"))
    for name, rollup in repairs.RESTATED.items():
        targets[name].append(rollup(early, as_of, None))
    for name, keys in repairs.ROLLUP_KEYS.items():
        def by_key(df):
            return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}

        old, right = by_key(targets[name].read()), by_key(repairs.RESTATED[name](tables, as_of, None))
        found = repairs.restate_rollup(name, tables, targets[name], as_of).collect()
        measures = [c for c in targets[name].schema.fieldNames() if c not in ("id", *keys)]
        expected = {(*k, m): (old.get(k, {}).get(m), right.get(k, {}).get(m)) for k in old | right for m in measures}
        assert {(*(r[k] for k in keys), r.measure): (r.old_value, r.new_value) for r in found} == {
            k: v for k, v in expected.items() if v[0] != v[1]} != {}
        new = by_key(targets[name].read())
        assert {k: [r[m] for m in measures] for k, r in new.items()} == {k: [r[m] for m in measures]
                                                                         for k, r in right.items()}
        assert all(new[k]["id"] == r["id"] for k, r in old.items() if k in new)
        assert len({r["id"] for r in new.values()}) == len(new)
        assert repairs.restate_rollup(name, tables, targets[name], as_of).count() == 0
