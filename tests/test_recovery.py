"""Loads that were stopped, and tables of several files."""

import datetime as dt
import glob
from decimal import Decimal

from marksync import jobs
from marksync.plans import sync
from marksync.schemas import RECEIPT_COLUMNS, RECEIPT_LINE
from marksync.session import run_folder
from marksync.sources.stage import write_stage
from marksync.sources.tables import Tables
from marksync.streaming.receipts import stream_receipts

from .conftest import rows_of_spark

D = Decimal


def _line(trx, gross):
    return (trx, "E01", 1, dt.date(2026, 12, 30), trx, "000100000", D("1.000"), "DB", "A", 5, D("6.00"), D("6.00"),
            D("10.00"), D("10.00"), D("9.52"), D("10.00"), gross, D("9.52"), D("0.00"), D("0.00"), None, "main")


def test_streams_read_tables_of_several_files(spark, odd):
    parts = run_folder(spark, "test-parts")
    for table in ("code_list", "stock_doc", "stock_line", "line_value"):
        spark.read.parquet(f"{odd}/{table}.parquet").repartition(3).write.parquet(f"{parts}/{table}.parquet")
    whole = rows_of_spark(jobs.stream_production_daily(spark, odd))
    assert whole and rows_of_spark(jobs.stream_production_daily(spark, parts)) == whole


def test_loading_barcodes_alone_keeps_alternate_codes(spark, odd):
    tables, as_of = Tables(spark, odd), dt.date(2027, 1, 1)
    alone = sync.default_targets(spark, run_folder(spark, "test-alone"))
    sync.run_feed("barcodes", tables, alone, as_of)
    for name in ("alt_codes", "barcodes"):
        expected = sync.default_targets(spark, run_folder(spark, f"test-{name}"))
        sync.run_feed(name, tables, expected, as_of)
        assert rows_of_spark(alone[name].read()) == rows_of_spark(expected[name].read())
    assert alone["alt_codes"].read().count() > 0


def test_stream_stopped_before_its_append_loads_a_line_once(spark):
    root = run_folder(spark, "test-stopped")
    targets = sync.default_targets(spark, f"{root}/targets")
    staged = spark.createDataFrame([_line(7, D("10.00"))], RECEIPT_LINE).select(*RECEIPT_COLUMNS)
    write_stage(staged, targets["receipts"])
    again = spark.createDataFrame([_line(7, D("11.00")), _line(8, D("10.00"))], RECEIPT_LINE)
    again.write.parquet(f"{root}/landing")
    stream_receipts(spark, f"{root}/landing", targets, f"{root}/checkpoint")
    frames = {"receipt_line": again}
    sync.run_feed("receipts", Tables(spark, frames=frames), targets, dt.date(2026, 12, 31))
    assert sorted(r.trx_id for r in targets["receipts"].read().collect()) == [7, 8]


def test_rewrite_succeeds_after_a_stopped_one(spark):
    target = sync.default_targets(spark, run_folder(spark, "test-rewrite"))["receipts"]
    rows = spark.createDataFrame([_line(7, D("10.00")), _line(7, D("10.00"))], RECEIPT_LINE).select(*RECEIPT_COLUMNS)
    target.append(rows)
    rows.write.parquet(f"{target.path}/v00001")
    assert target.read().count() == 2
    target.replace(target.read().distinct())
    assert target.read().count() == 1


def test_large_date_is_written_by_many_tasks(spark):
    target = sync.default_targets(spark, run_folder(spark, "test-large-date"))["receipts"]
    part = spark.createDataFrame([_line(i, D("10.00")) for i in range(4000)], RECEIPT_LINE)
    rows = part.union(part).union(part)  # a split is made of whole outputs of the tasks before it
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        target.append(rows.select(*RECEIPT_COLUMNS))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(glob.glob(f"{target.data_path()}/sale_date=2026-12-30/*.parquet")) > 4
