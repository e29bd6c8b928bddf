"""Streaming rollups drained over whole tables, compared with reference SQL."""

import pytest
from pyspark.sql import functions as F

from marksync import jobs
from marksync.schemas import RECEIPT_LINE, RECEIPT_TARGET
from marksync.sources.targets import Target
from marksync.streaming import receipts, rollups
from tests.conftest import assert_same_rows

CASES = [
    (jobs.stream_production_daily, rollups.STREAM_PRODUCTION_DAILY_SQL),
    (jobs.stream_movement_daily, rollups.STREAM_MOVEMENT_DAILY_SQL),
    (jobs.stream_store_sales_daily, rollups.STREAM_STORE_SALES_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stream_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_same_rows(job(spark, folder), folder, sql)


def test_receipt_stream_holds_no_batch_in_memory(spark, tmp_path, monkeypatch):
    own = {"trx_id": F.col("id") % 30, "site": F.when(F.col("id") % 2 == 0, "main").otherwise("tobacco")}
    lines = spark.range(50).select(*(own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RECEIPT_LINE))
    lines.write.parquet(str(tmp_path / "landing"))
    targets = {name: Target(spark, str(tmp_path / name), RECEIPT_TARGET, name) for name in receipts.SITE_TARGETS.values()}
    held = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    publish, before, during = receipts.publish, held(), []
    monkeypatch.setattr(receipts, "publish", lambda rows, target: (publish(rows, target), during.append(held())))
    loaded = receipts.stream_receipts(spark, str(tmp_path / "landing"), targets, str(tmp_path / "checkpoint"))
    assert sorted((r.site, r.trx_id) for r in loaded.collect()) == [("main", i) for i in range(0, 30, 2)] + [
        ("tobacco", i) for i in range(1, 30, 2)]
    assert during and max(during) <= before
