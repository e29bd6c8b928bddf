"""The nightly run on real tables: rows appended and marks agree with reference SQL."""

import duckdb

from marksync import jobs
from marksync.plans import feeds
from tests.conftest import TABLES, data_folder

MOVEMENT_SINCE_START_SQL = feeds.MOVEMENT_DAILY_SQL.replace(
    "d.doc_ts >= TIMESTAMP '2026-10-01 00:00:00' AND ", "")


def _con(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _count(con, sql):
    return con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]


def test_sync_all_appends_what_each_feed_selects(spark):
    folder = data_folder("sf0.001")
    con = _con(folder)
    got = dict(jobs.sync_all(spark, folder).collect())
    want = {
        "products": _count(con, feeds.NEW_PRODUCTS_SQL),
        "alt_codes": _count(con, feeds.NEW_ALT_CODES_SQL),
        "barcodes": _count(con, feeds.NEW_BARCODES_SQL),
        "product_bans": _count(con, feeds.NEW_PRODUCT_BANS_SQL),
        "categories": _count(con, feeds.NEW_CATEGORIES_SQL),
        "category_products": _count(con, feeds.NEW_CATEGORY_LINKS_SQL),
        "receipts": _count(con, feeds.NEW_MAIN_RECEIPTS_SQL),
        "tobacco_receipts": _count(con, feeds.NEW_TOBACCO_RECEIPTS_SQL),
        "movement_daily": _count(con, MOVEMENT_SINCE_START_SQL),
        "production_daily": _count(con, feeds.PRODUCTION_SINCE_START_SQL),
    }
    assert got == want
    assert all(n > 0 for n in got.values())


def test_sync_status_marks_match_the_sources(spark):
    folder = data_folder("sf0.001")
    con = _con(folder)
    rows = {r.feed: r for r in jobs.sync_status(spark, folder).collect()}

    def one(sql):
        return con.execute(sql).fetchone()[0]

    window = "sale_date BETWEEN DATE '2026-12-27' AND DATE '2027-01-01'"
    assert rows["products"].source_mark == one("SELECT max(id) FROM product")
    assert rows["barcodes"].source_mark == rows["alt_codes"].source_mark == one("SELECT max(id) FROM product_unit")
    assert rows["categories"].source_mark == one("SELECT max(id) FROM category WHERE level = 5")
    assert rows["receipts"].source_mark == one(f"SELECT max(trx_id) FROM receipt_line WHERE site = 'main' AND {window}")
    assert rows["tobacco_receipts"].source_mark == one(
        f"SELECT max(trx_id) FROM receipt_line WHERE site = 'tobacco' AND {window}")
    assert {r.status for name, r in rows.items()} == {"run"}
    assert all(r.target_mark == 0 for name, r in rows.items() if name not in ("movement_daily", "production_daily"))
