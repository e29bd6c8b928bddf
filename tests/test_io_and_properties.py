"""Stages, targets, samples, approximations and plan shapes."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from marksync import jobs
from marksync.plans import feeds, receipts, staging
from marksync.schemas import RECEIPT_LINE
from marksync.session import run_folder
from marksync.sources.stage import read_csv_stage, write_csv_stage
from marksync.sources.tables import Tables
from marksync.sources.targets import Target
from tests.conftest import rows_of_spark


def test_csv_stage_keeps_every_value(spark, odd):
    # Made-up values for the test: quotes, separators, white space, line breaks, accents.
    awkward = [(1, dt.datetime(2026, 1, 1, 0, 0, 0, 5), None, None, "", 'a"b'),
               (2, None, " x ", 3, "c,d", "back\\slash\\N"),
               (3, None, "\\N", None, "\t", "line\nbreak\r\nz"),
               (4, None, "ő", 4, "  ", "ő" * 5000)]
    docs = spark.read.parquet(f"{odd}/stock_doc.parquet").unionByName(
        spark.createDataFrame(awkward, spark.read.parquet(f"{odd}/stock_doc.parquet").schema))
    path = f"{run_folder(spark, 'test-csv')}/docs.csv"
    write_csv_stage(docs, path)
    back = read_csv_stage(spark, path, docs.schema, header=False)
    assert rows_of_spark(back) == rows_of_spark(docs)


def test_header_flag_keeps_the_first_row(spark):
    rows = spark.createDataFrame([(1, "a", "x", 1), (2, "b", "y", None), (3, "c", "z", 5)],
                                 "id long, code string, name string, level int")
    root = run_folder(spark, "test-header")
    write_csv_stage(rows, f"{root}/plain")
    assert read_csv_stage(spark, f"{root}/plain", rows.schema, header=False).count() == 3
    write_csv_stage(rows, f"{root}/named", header=True)
    assert rows_of_spark(read_csv_stage(spark, f"{root}/named", rows.schema, header=True)) == rows_of_spark(rows)


def test_stage_jobs_round_trip(spark, odd):
    t = Tables(spark, odd)
    assert rows_of_spark(jobs.stage_roundtrip(spark, odd)) == rows_of_spark(t.stock_doc)
    both = jobs.stage_header_flag(spark, odd)
    for copy in ("with_header", "without_header"):
        assert rows_of_spark(both.where(f"copy = '{copy}'").drop("copy")) == rows_of_spark(t.category)


def test_dedupe_rewrites_atomically_and_is_idempotent(spark, odd):
    lines = Tables(spark, odd).receipt_line
    target = Target(spark, f"{run_folder(spark, 'test-dedupe')}/lines", RECEIPT_LINE)
    target.append(lines)
    first = staging.dedupe_target(target)
    assert rows_of_spark(first) == Counter(set(rows_of_spark(lines)))
    version = target.live_version()
    assert rows_of_spark(staging.dedupe_target(target)) == rows_of_spark(first)
    assert target.live_version() > version


def test_sample_is_deterministic_and_sized(spark, odd):
    t = Tables(spark, odd)
    a = receipts.sample_receipts_for_audit(t, k=3, seed=7)
    b = receipts.sample_receipts_for_audit(t, k=3, seed=7)
    assert rows_of_spark(a) == rows_of_spark(b)
    assert sum(rows_of_spark(a).values()) == sum(rows_of_spark(a.distinct()).values())
    groups = receipts.distinct_lines(t.receipt_line).groupBy("site", "store_code", "sale_date").count()
    want = {(r[0], r[1], r[2]): min(3, r[3]) for r in groups.collect()}
    got = Counter((r.site, r.store_code, r.sale_date) for r in a.collect())
    assert dict(got) == want
    assert a.exceptAll(t.receipt_line).count() == 0
    assert rows_of_spark(receipts.sample_receipts_for_audit(t, k=3, seed=8)) != rows_of_spark(a)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_distinct_cards_within_five_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    est = {(r.site, r.sale_date): r.cards for r in jobs.approx_distinct_cards_daily(spark, folder).collect()}
    exact = duckdb.sql(
        f"SELECT site, sale_date, count(DISTINCT NULLIF(upper(trim(loyalty_id, ' ' || chr(9) || chr(10) || "
        f"chr(13) || chr(11) || chr(12))), '')) FROM '{folder}/receipt_line.parquet' GROUP BY 1, 2").fetchall()
    assert len(exact) == len(est)
    for site, day, n in exact:
        assert abs(est[(site, day)] - n) <= 0.05 * n


def test_days_without_cards_count_none(spark):
    lines = spark.createDataFrame([("main", "2026-10-01", None), ("main", "2026-10-01", " ")],
                                  "site string, sale_date string, loyalty_id string")
    found = receipts.approx_distinct_cards_daily(Tables(spark, frames={"receipt_line": lines})).collect()
    assert [r.cards for r in found] == [0.0]


def test_basket_quantiles_rank_within_one_percent(spark, odd):
    t = Tables(spark, odd)
    totals = {}
    for r in receipts.distinct_lines(t.receipt_line).groupBy(*receipts.BASKET).agg(
            {"gross_actual_value": "sum"}).collect():
        totals.setdefault((r.site, r.store_code), []).append(r[5])
    for r in jobs.approx_basket_value_quantiles(spark, odd).collect():
        values = sorted(v for v in totals[(r.site, r.store_code)] if v is not None)
        assert r.baskets == len(totals[(r.site, r.store_code)])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            assert min(abs(rank - q * len(values)) for rank in ranks) <= max(0.01 * r.baskets, 1)


def test_top_items_are_exact_heavy_hitters(spark, odd):
    got = {(r.site, r.item_code): r.est_share for r in jobs.approx_top_items(spark, odd).collect()}
    rows = duckdb.sql(
        f"SELECT site, item_code, count(*) / sum(count(*)) OVER (PARTITION BY site) FROM "
        f"'{odd}/receipt_line.parquet' GROUP BY 1, 2").fetchall()
    for site, item, share in rows:
        if share >= 0.01:
            assert abs(got[(site, item)] - share) <= 0.001
        if share < 0.009:
            assert (site, item) not in got


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_receipt_feed_pushes_its_bounds_into_the_scan(spark, sf001):
    plan = _plan(feeds.receipts(Tables(spark, sf001), "main", dt.date(2027, 1, 1), mark=0))
    assert "EqualTo(site,main)" in plan
    assert "GreaterThanOrEqual(sale_date,2026-12-27)" in plan
    assert "GreaterThan(trx_id,0)" in plan


def test_lookups_are_broadcast_and_no_python_runs(spark, sf001):
    for job in (jobs.feed_alt_codes_compat, jobs.enrich_receipt_lines, jobs.category_sales_daily,
                jobs.vat_mismatch_check, jobs.daily_store_sales, jobs.late_receipt_lines):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in _plan(jobs.enrich_receipt_lines(spark, sf001))


def test_broadcast_only_behind_a_size_check(spark):
    from marksync.operators.joins import fits, sized_broadcast

    small = spark.createDataFrame([(i, "x" * 10) for i in range(50)], "id long, name string")
    assert fits(small, max_rows=50) and not fits(small, max_rows=49)
    assert not fits(small, max_rows=100, max_bytes=50 * 18 - 1) and fits(small, max_rows=100, max_bytes=50 * 18)
    facts = spark.range(1000).withColumnRenamed("id", "id")
    assert "BroadcastHashJoin" in _plan(facts.join(sized_broadcast(small), "id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(facts.join(sized_broadcast(small, max_rows=10), "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_partitioned_target_keeps_rows_marks_and_rewrites(spark, odd):
    from marksync.plans import sync

    lines = Tables(spark, odd).site("main").drop("site")
    target = sync.default_targets(spark, run_folder(spark, "test-partitioned"))["receipts"]
    assert target.partition_by == ("sale_date",)
    target.append(lines)
    assert rows_of_spark(target.read()) == rows_of_spark(lines)
    assert target.read().where("sale_date IS NULL").count() == lines.where("sale_date IS NULL").count() > 0
    assert target.max_of("trx_id") == lines.agg({"trx_id": "max"}).first()[0]
    target.replace(target.read().distinct())
    assert rows_of_spark(target.read()) == Counter(set(rows_of_spark(lines)))
    assert "PartitionFilters: [isnotnull(sale_date" in _plan(target.read().where("sale_date >= date'2026-12-01'"))


def test_compaction_keeps_rows_and_leaves_fewer_files(spark, odd):
    import glob

    from marksync.plans import sync
    from marksync.sources.targets import compact

    lines = Tables(spark, odd).site("main").drop("site")
    target = sync.default_targets(spark, run_folder(spark, "test-compact"))["receipts"]
    for day in ("2026-10-15", "2026-11-15", "2026-12-15"):
        target.append(lines.where(f"sale_date <= date'{day}'").repartition(8))
    before = rows_of_spark(target.read())
    files = len(glob.glob(f"{target.data_path()}/*/*.parquet"))
    compact(target)
    assert rows_of_spark(target.read()) == before
    assert len(glob.glob(f"{target.data_path()}/*/*.parquet")) < files


def test_marks_are_read_from_parquet_footers(spark, sf001):
    from marksync.sources.targets import footer_statistics

    before = spark.conf.get("spark.sql.sources.useV1SourceList", None)
    with footer_statistics(spark):
        mark = spark.read.parquet(f"{sf001}/receipt_line.parquet").agg({"trx_id": "max"})
        assert "PushedAggregation: [MAX(trx_id)]" in _plan(mark)
    assert spark.conf.get("spark.sql.sources.useV1SourceList", None) == before
    t = Tables(spark, sf001)
    assert t.max_of("receipt_line", "trx_id") == t.receipt_line.agg({"trx_id": "max"}).first()[0]
