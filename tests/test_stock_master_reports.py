"""Stock and master-data reports compared with reference SQL on DuckDB."""

import pytest

from marksync import jobs
from marksync.plans import master, stock
from tests.conftest import assert_same_rows

CASES = [
    (jobs.movement_daily_all_codes, stock.MOVEMENT_DAILY_ALL_CODES_SQL),
    (jobs.stock_value_by_store_month, stock.STOCK_VALUE_BY_STORE_MONTH_SQL),
    (jobs.late_stock_documents, stock.LATE_STOCK_DOCUMENTS_SQL),
    (jobs.categories_waiting, master.CATEGORIES_WAITING_SQL),
    (jobs.barcode_conflicts, master.BARCODE_CONFLICTS_SQL),
    (jobs.product_feed_coverage, master.PRODUCT_FEED_COVERAGE_SQL),
    (jobs.product_master_snapshot, master.PRODUCT_MASTER_SNAPSHOT_SQL),
    (jobs.orphan_references, master.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_report_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same_rows(job(spark, folder), folder, sql)
