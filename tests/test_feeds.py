"""Feeds from empty targets, compared with the reference SQL on DuckDB."""

import pytest

from marksync import jobs
from marksync.plans import feeds
from tests.conftest import assert_same_rows

CASES = [
    (jobs.feed_products, feeds.NEW_PRODUCTS_SQL),
    (jobs.feed_barcodes, feeds.NEW_BARCODES_SQL),
    (jobs.feed_alt_codes, feeds.NEW_ALT_CODES_SQL),
    (jobs.feed_alt_codes_compat, feeds.ALT_CODE_ROWS_SQL),
    (jobs.feed_product_bans, feeds.NEW_PRODUCT_BANS_SQL),
    (jobs.feed_categories, feeds.NEW_CATEGORIES_SQL),
    (jobs.feed_category_products, feeds.NEW_CATEGORY_LINKS_SQL),
    (jobs.feed_receipts, feeds.NEW_MAIN_RECEIPTS_SQL),
    (jobs.feed_tobacco_receipts, feeds.NEW_TOBACCO_RECEIPTS_SQL),
    (jobs.feed_receipts_compat, feeds.NEW_MAIN_RECEIPTS_SKIPPING_WINDOW_MIN_SQL),
    (jobs.feed_movement_daily, feeds.MOVEMENT_DAILY_SQL),
    (jobs.feed_movement_daily_compat, feeds.MOVEMENT_BY_TIMESTAMP_SQL),
    (jobs.feed_production_daily, feeds.PRODUCTION_DAILY_SQL),
    (jobs.feed_production_daily_compat, feeds.PRODUCTION_DAILY_TO_LAST_SECOND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_feed_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same_rows(job(spark, folder), folder, sql)
