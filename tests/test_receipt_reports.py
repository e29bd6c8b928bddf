"""Receipt reports compared with reference SQL on DuckDB, on clean and odd tables."""

import pytest
from pyspark.sql import functions as F

from marksync import jobs
from marksync.operators import keys
from marksync.plans import planning, receipts, staging
from marksync.schemas import RECEIPT_LINE
from marksync.sources.tables import Tables
from marksync.sources.targets import Target
from tests.conftest import assert_same_rows

CASES = [
    (jobs.daily_store_sales, receipts.DAILY_STORE_SALES_SQL),
    (jobs.daily_vat_summary, receipts.DAILY_VAT_SUMMARY_SQL),
    (jobs.item_sales_daily, receipts.ITEM_SALES_DAILY_SQL),
    (jobs.top_items_per_store, receipts.TOP_ITEMS_PER_STORE_SQL),
    (jobs.category_sales_daily, receipts.CATEGORY_SALES_DAILY_SQL),
    (jobs.banned_item_sales, receipts.BANNED_ITEM_SALES_SQL),
    (jobs.enrich_receipt_lines, receipts.ENRICH_RECEIPT_LINES_SQL),
    (jobs.vat_mismatch_check, receipts.VAT_MISMATCH_CHECK_SQL),
    (jobs.receipt_arithmetic_check, receipts.RECEIPT_ARITHMETIC_CHECK_SQL),
    (jobs.loyalty_card_daily, receipts.LOYALTY_CARD_DAILY_SQL),
    (jobs.basket_summary, receipts.BASKET_SUMMARY_SQL),
    (jobs.item_price_periods, receipts.ITEM_PRICE_PERIODS_SQL),
    (jobs.receipt_id_ranges_by_day, receipts.RECEIPT_ID_RANGES_BY_DAY_SQL),
    (jobs.duplicate_receipt_lines, receipts.DUPLICATE_RECEIPT_LINES_SQL),
    (jobs.missing_store_days, receipts.MISSING_STORE_DAYS_SQL),
    (jobs.late_receipt_lines, receipts.LATE_RECEIPT_LINES_SQL),
    (jobs.category_tree_sales, planning.CATEGORY_TREE_SALES_SQL),
    (jobs.product_flow_monthly, planning.PRODUCT_FLOW_MONTHLY_SQL),
    (jobs.upload_delay_by_store, planning.UPLOAD_DELAY_BY_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_report_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same_rows(job(spark, folder), folder, sql)


def test_reports_over_a_deduplicated_table_skip_the_dedupe(spark, odd):
    from marksync.session import run_folder
    from marksync.sources.tables import Tables
    from tests.conftest import rows_of_spark

    t = Tables(spark, odd)
    path = f"{run_folder(spark, 'test-clean-lines')}/receipt_line"
    t.receipt_line.distinct().write.parquet(path)
    clean = Tables(spark, odd, frames={"receipt_line": spark.read.parquet(path)}, receipts_distinct=True)
    for report in (receipts.daily_store_sales, receipts.basket_summary, receipts.item_sales_daily):
        plan = report(clean)._jdf.queryExecution().executedPlan().toString()
        assert rows_of_spark(report(clean)) == rows_of_spark(report(t))
        assert plan.count("Exchange") < report(t)._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_categories_above_climb_links_that_form_a_loop(spark):
    starts = spark.createDataFrame([(1,), (1,), (5,), (None,)], "category_id long")
    parents = spark.createDataFrame([(1, 2), (2, 3), (3, 2), (5, 9)], "category_id long, parent_id long")
    above = planning.categories_above(starts, parents).collect()
    assert sorted(map(tuple, above)) == [(1, 1), (1, 2), (1, 3), (5, 5), (5, 9)]


def _some_lines(spark) -> Tables:
    own = {"trx_id": F.col("id"), "site": F.lit("main"), "store_code": F.lit("S1"), "sale_date": F.lit("2026-12-10")}
    columns = [own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RECEIPT_LINE]
    return Tables(spark, frames={"receipt_line": spark.range(20).select(*columns)})


def _gathers_before_shuffle(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "HashAggregate" in plan[plan.rindex("Exchange"):]


def test_dedupe_deals_out_rows_before_a_task_gathers_them(spark, tmp_path, monkeypatch):
    rows = spark.range(20).select((F.col("id") % 10).alias("trx_id"), F.lit(None).cast("string").alias("store_code"))
    target = Target(spark, str(tmp_path / "target"), rows.schema)
    target.append(rows)
    replace, written = Target.replace, []
    monkeypatch.setattr(Target, "replace", lambda self, df: (written.append(df), replace(self, df)))
    assert sorted(r.trx_id for r in staging.dedupe_target(target).collect()) == list(range(10))
    assert not _gathers_before_shuffle(written[0])


def test_arithmetic_check_deals_out_lines_before_a_task_gathers_them(spark):
    assert not _gathers_before_shuffle(receipts.receipt_arithmetic_check(_some_lines(spark)))


def test_forecast_deals_out_lines_before_a_task_gathers_them(spark):
    assert not _gathers_before_shuffle(planning.forecast_store_sales(_some_lines(spark)))


def test_more_rows_are_dealt_out_to_more_tasks_when_copies_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_OF_A_TASK", 50)
    rows = spark.range(4_000).select((F.col("id") % 2_000).alias("trx_id"), F.when(F.col("id") % 2 == 0, "S1").alias("store_code"))
    held = keys.distinct_rows(rows).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 2_000
    assert len(held) > 60 and max(r["count"] for r in held) <= 60
