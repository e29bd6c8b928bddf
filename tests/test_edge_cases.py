"""Small hand-built cases for the rules the feeds keep and the defects they correct."""

import datetime as dt
from decimal import Decimal

import pytest

from marksync.functions.dates import parse_window
from marksync.plans import feeds, sync
from marksync.schemas import SOURCE_SCHEMAS
from marksync.session import run_folder
from marksync.sources.tables import Tables

D = Decimal


def tables(spark, **rows):
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    return Tables(spark, frames=frames)


CODES = [
    ("unit", 1, "DB", "darab", None), ("tax_class", 1, "BS01", "class 1", 1), ("vat", 1, "A", "5", None),
    ("ban_rule", 1, "KOR18", "age limit", None), ("doc_type", 1, "BEVGYAR", "production receipt", None),
    ("doc_type", 2, "KIADGYAR", "production issue", None), ("doc_type", 3, "OTHER", "other", None),
    ("value_type", 17, "V17", "net book", None), ("value_type", 18, "V18", "net", None),
    ("value_type", 19, "V19", "gross", None),
]


def receipt(trx, day, site="main", qty="1.000", gross="10.00"):
    return (trx, "E01", 1, day, trx, "000100000", D(qty), "DB", "A", 5, D("6.00"), D("6.00"), D(gross), D(gross),
            D("9.52"), D(gross), D(gross), D("9.52"), D("0.00"), D("0.00"), None, site)


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_ids_of_zero_or_less_never_load(spark):
    t = tables(spark, code_list=CODES, category_product=[(0, 1, 1), (1, 1, 1), (2, 1, 1)])
    assert ids(feeds.category_products(t, mark=0), "id") == [1, 2]


def test_categories_wait_for_a_newer_leaf(spark):
    t = tables(spark, category=[(1, "01", "a", 4), (2, "01.01", "b", 5), (3, "02", "c", 4)])
    assert ids(feeds.categories(t, mark=0), "id") == [1, 2]


def test_products_are_dropped_or_multiplied_by_their_joins(spark):
    t = tables(spark, code_list=CODES,
               product=[(1, "001", "one", None), (2, "002", "two", None)],
               product_attr=[(2, 1), (2, 1)],
               product_unit=[(10, 1, 1, 1, D("1.000")), (20, 2, 1, 1, D("1.000"))])
    assert ids(feeds.products(t, mark=0), "product_id") == [2, 2]


def test_a_day_without_matching_types_still_gives_a_row(spark):
    t = tables(spark, code_list=CODES,
               stock_doc=[(1, dt.datetime(2026, 12, 30, 10), "E01", 3, "D1", None)],
               stock_line=[(5, 1, 1, "101", D("2.000"))],
               line_value=[(5, 18, D("4.00"))])
    rows = feeds.production_daily(t, dt.date(2027, 1, 1), None, 0).collect()
    assert [(r.day, r.gross_value, r.net_value, r.net_book_value, r.quantity) for r in rows] == [
        (dt.date(2026, 12, 30), None, None, None, None)]


def test_receipts_outside_the_window_never_load(spark):
    t = tables(spark, receipt_line=[receipt(10, dt.date(2026, 12, 28)), receipt(11, dt.date(2026, 12, 1)),
                                    receipt(12, dt.date(2026, 12, 28))])
    assert ids(feeds.receipts(t, "main", dt.date(2027, 1, 1), mark=10), "trx_id") == [12]


def test_loaded_days_are_not_revisited(spark):
    t = tables(spark, code_list=CODES,
               stock_doc=[(1, dt.datetime(2026, 12, 20, 10), "E01", 1, "D1", None)],
               stock_line=[(5, 1, 1, "101", D("2.000"))], line_value=[(5, 19, D("4.00"))])
    assert feeds.production_daily(t, dt.date(2027, 1, 1), dt.date(2026, 12, 25), 7).count() == 0


def test_window_minimum_is_kept_and_skipped_only_in_compat_mode(spark):
    lines = [receipt(i, dt.date(2026, 12, 30)) for i in (11, 12, 13)]
    t = tables(spark, receipt_line=lines)
    assert ids(feeds.receipts(t, "main", dt.date(2027, 1, 1), mark=10), "trx_id") == [11, 12, 13]
    assert ids(feeds.receipts(t, "main", dt.date(2027, 1, 1), mark=10, compat=True), "trx_id") == [12, 13]
    assert ids(feeds.receipts(t, "main", dt.date(2027, 1, 1), mark=0, compat=True), "trx_id") == [12, 13]


def test_backfill_fills_older_gaps(spark):
    day = dt.date(2026, 10, 5)
    t = tables(spark, receipt_line=[receipt(i, day) for i in (2, 3, 4)])
    loaded = spark.createDataFrame([(1,), (2,), (9,)], "trx_id long")
    assert ids(feeds.backfill_receipts(t, "main", day, day, loaded), "trx_id") == [3, 4]
    assert feeds.backfill_receipts_compat(t, "main", day, day, mark=9).count() == 0


def test_midnight_end_and_raw_timestamps_only_in_compat_mode(spark):
    docs = [(1, dt.datetime(2026, 12, 31, 0, 0), "E01", 1, "D1", None),
            (2, dt.datetime(2026, 12, 31, 9, 0), "E01", 1, "D2", None)]
    t = tables(spark, code_list=CODES, stock_doc=docs,
               stock_line=[(5, 1, 1, "103", D("1.000")), (6, 2, 1, "103", D("1.000"))],
               line_value=[(5, 17, D("10.00")), (6, 17, D("20.00"))])
    fixed = feeds.movement_daily(t, dt.date(2027, 1, 1), dt.date(2026, 12, 30), 0).collect()
    assert [(r.id, r.day, r.book_value) for r in fixed] == [(1, dt.date(2026, 12, 31), D("30.00"))]
    compat = feeds.movement_daily(t, dt.date(2027, 1, 1), dt.date(2026, 12, 30), 0, compat=True).collect()
    assert [(r.id, r.book_value) for r in compat] == [(1, D("10.00"))]


def test_last_fraction_of_a_second_is_kept(spark):
    docs = [(1, dt.datetime(2026, 12, 31, 23, 59, 59, 500000), "E01", 1, "D1", None),
            (2, dt.datetime(2026, 12, 31, 12, 0), "E01", 1, "D2", None)]
    t = tables(spark, code_list=CODES, stock_doc=docs,
               stock_line=[(5, 1, 1, "101", D("1.000")), (6, 2, 1, "101", D("1.000"))],
               line_value=[(5, 19, D("1.00")), (6, 19, D("2.00"))])
    assert feeds.production_daily(t, dt.date(2027, 1, 1), None, 0).first().gross_value == D("3.00")
    assert feeds.production_daily(t, dt.date(2027, 1, 1), None, 0, compat=True).first().gross_value == D("2.00")


def test_empty_window_gives_an_empty_batch(spark):
    t = tables(spark, receipt_line=[receipt(5, dt.date(2026, 10, 1))])
    assert feeds.receipts(t, "main", dt.date(2027, 1, 1), mark=0).count() == 0


def test_empty_rollup_target_loads_every_closed_day(spark):
    docs = [(i, dt.datetime(2026, 12, d, 8), "E01", 1, f"D{i}", None) for i, d in ((1, 1), (2, 15), (3, 31))]
    lines = [(10 + i, i, 1, "101", D("1.000")) for i in (1, 2, 3)]
    values = [(10 + i, 19, D("1.00")) for i in (1, 2, 3)]
    t = tables(spark, code_list=CODES, stock_doc=docs, stock_line=lines, line_value=values)
    rows = feeds.production_daily(t, dt.date(2026, 12, 31), None, 0).collect()
    assert [(r.id, r.day) for r in rows] == [(1, dt.date(2026, 12, 1)), (2, dt.date(2026, 12, 15))]


def test_dotted_dates_compare_as_dates():
    assert parse_window("2024.9.1", "2024.10.1") == (dt.date(2024, 9, 1), dt.date(2024, 10, 1))
    assert parse_window("2024.09.01", "2024.9.1") == (dt.date(2024, 9, 1), dt.date(2024, 9, 1))
    for bad in [("2024.10.1", "2024.9.1"), ("2024.2.30", "2024.3.1"), ("2024-01-01", "2024.1.2"),
                (None, "2024.1.1"), ("2024.1.1", None)]:
        with pytest.raises(ValueError):
            parse_window(*bad)


def _status(spark, t, targets):
    return {r.feed: r.status for r in sync.status_frame(spark, t, targets, dt.date(2027, 1, 1)).collect()}


def test_a_target_ahead_of_its_source_is_reported(spark):
    t = tables(spark, code_list=CODES, category_product=[(5, 1, 1)])
    targets = sync.default_targets(spark, run_folder(spark, "test-ahead"))
    targets["category_products"].append(spark.createDataFrame([(9, 1, 1)], "id long, category_id long, "
                                                                          "product_id long"))
    states = _status(spark, t, targets)
    assert states["category_products"] == "target_ahead"
    assert states["receipts"] == "no_source"
    assert states["production_daily"] == "run"


def _small_source(spark):
    return tables(
        spark, code_list=CODES,
        product=[(1, "001", "one", None), (2, "002", "two", None)],
        product_attr=[(1, 1), (2, 1)],
        product_unit=[(5, 1, 1, 1, D("1.000")), (6, 2, 1, 1, D("1.000"))],
        product_code=[(5, 3, "5990000000001"), (6, 10, "T0000006")],
        product_ban=[(1, 1, 1, None)],
        category=[(1, "01", "a", 5)], category_product=[(1, 1, 1)],
        receipt_line=[receipt(100, dt.date(2026, 12, 30)), receipt(100, dt.date(2026, 12, 30)),
                      receipt(50, dt.date(2026, 12, 31), site="tobacco")],
        stock_doc=[(1, dt.datetime(2026, 12, 30, 8), "E01", 1, "D1", None)],
        stock_line=[(7, 1, 1, "103", D("1.000"))],
        line_value=[(7, 17, D("3.00")), (7, 19, D("4.00"))])


def test_second_run_appends_nothing_and_alternate_codes_load_once(spark):
    t = _small_source(spark)
    targets = sync.default_targets(spark, run_folder(spark, "test-rerun"))
    first = dict(sync.run_all(spark, t, targets, dt.date(2027, 1, 1)).collect())
    assert first == {"products": 2, "alt_codes": 1, "barcodes": 1, "product_bans": 1, "categories": 1,
                     "category_products": 1, "receipts": 2, "tobacco_receipts": 1, "movement_daily": 1,
                     "production_daily": 1}
    # Unit 6 has only an alternate code, so the barcode mark stays at 5 and the
    # next run sees unit 6 again; its code is already loaded and is skipped.
    second = dict(sync.run_all(spark, t, targets, dt.date(2027, 1, 1)).collect())
    assert set(second.values()) == {0}
    assert targets["alt_codes"].read().count() == 1
    assert _status(spark, t, targets)["products"] == "up_to_date"


def test_a_stop_after_staging_is_recovered_without_duplicates(spark):
    from marksync.sources.stage import write_stage

    t = _small_source(spark)
    targets = sync.default_targets(spark, run_folder(spark, "test-crash"))
    receipts_target = targets["receipts"]
    batch = feeds.receipts(t, "main", dt.date(2027, 1, 1), mark=0)
    stage = write_stage(batch, receipts_target)
    receipts_target.append(stage.read(spark, receipts_target.schema).limit(1))
    assert sync.run_feed("receipts", t, targets, dt.date(2027, 1, 1)) == 0
    assert ids(receipts_target.read(), "trx_id") == [100, 100]
    assert sync.run_feed("receipts", t, targets, dt.date(2027, 1, 1)) == 0
    assert receipts_target.read().count() == 2


def test_an_invalid_backfill_fails_before_any_load(spark):
    t = _small_source(spark)
    targets = sync.default_targets(spark, run_folder(spark, "test-bad-backfill"))
    with pytest.raises(ValueError):
        sync.run_all(spark, t, targets, dt.date(2027, 1, 1), backfill_texts=("2026.12.31", "2026.12.1"))
    assert targets["products"].read().count() == 0


def test_backfill_requests_get_a_reason(spark):
    from marksync.functions.dates import validate_windows

    requests = spark.createDataFrame(
        [("2024.9.1", "2024.10.1"), ("2024.10.1", "2024.9.1"), ("2024.2.30", "2024.3.1"),
         ("2024.1.1", "x"), (None, "2024.1.1")], "start_text string, end_text string")
    got = [(r.start, r.end, r.problem) for r in validate_windows(requests).collect()]
    assert got == [(dt.date(2024, 9, 1), dt.date(2024, 10, 1), None),
                   (dt.date(2024, 10, 1), dt.date(2024, 9, 1), "start_after_end"),
                   (None, dt.date(2024, 3, 1), "bad_start"),
                   (dt.date(2024, 1, 1), None, "bad_end"),
                   (None, dt.date(2024, 1, 1), "half_window")]
