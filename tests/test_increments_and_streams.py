"""Increments add up to a full load; the receipt stream appends each line once."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marksync.plans import feeds, sync
from marksync.schemas import RECEIPT_LINE, RECEIPT_TARGET, SOURCE_SCHEMAS
from marksync.session import run_folder
from marksync.sources.tables import Tables
from marksync.sources.targets import Target
from marksync.streaming.receipts import SITE_TARGETS, stream_receipts

D = Decimal


def _line(trx, day, site, item="000100000", card=None):
    return (trx, "E01", 1, day, trx // 3, item, D("1.000"), "DB", "A", 5, D("6.00"), D("6.00"), D("10.00"),
            D("10.00"), D("9.52"), D("10.00"), D("10.00"), D("9.52"), D("0.00"), D("0.00"), card, site)


def _tables(spark, lines):
    frames = {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}
    frames["receipt_line"] = spark.createDataFrame(lines, RECEIPT_LINE)
    return Tables(spark, frames=frames)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=25),
       st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=4))
def test_id_increments_add_up_to_one_full_load(spark, ids, cuts):
    frames = {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}
    frames["category_product"] = spark.createDataFrame([(i, i % 3, i % 5) for i in set(ids)],
                                                       SOURCE_SCHEMAS["category_product"])
    t = Tables(spark, frames=frames)
    pieces, mark = [], 0
    for hi in sorted(set(cuts)) + [max(ids)]:
        batch = feeds.category_products(t, mark=mark, hi=hi).collect()
        pieces.extend(batch)
        mark = max([mark] + [r.id for r in batch])
    full = feeds.category_products(t, mark=0).collect()
    assert Counter(pieces) == Counter(full)


def test_daily_receipt_runs_load_each_line_at_most_once(spark):
    days = [dt.date(2026, 12, d) for d in range(1, 21)]
    # Ids rise with upload order; line 55 is a late upload dated far back, 56 an exact copy.
    lines = [_line(10 + i, day, "main") for i, day in enumerate(days)]
    lines += [_line(55, dt.date(2026, 11, 20), "main"), _line(56, days[-1], "main"), _line(56, days[-1], "main")]
    t = _tables(spark, lines)
    targets = sync.default_targets(spark, run_folder(spark, "test-daily-runs"))
    sync.run_daily("receipts", t, targets, days[0], days[-1])
    loaded = Counter(r.trx_id for r in targets["receipts"].read().collect())
    assert loaded == Counter([10 + i for i in range(len(days))] + [56, 56])


def _write_files(spark, root, name, rows):
    spark.createDataFrame(rows, RECEIPT_LINE).coalesce(1).write.parquet(f"{root}/{name}")


def _deliver(spark, root, landing, name, as_name):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    fs = src_dir.getFileSystem(conf)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
    part = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().endswith(".parquet")][0]
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, jvm.org.apache.hadoop.fs.Path(f"{landing}/{as_name}"),
                                           False, conf)


def test_receipt_stream_appends_each_line_once_across_restarts(spark):
    root = run_folder(spark, "test-stream-receipts")
    day = dt.date(2026, 12, 1)
    first = [_line(1, day, "main"), _line(2, day, "main"), _line(2, day, "main"), _line(1, day, "tobacco")]
    second = [_line(3, day, "main", card=" k1 "), _line(2, day, "main", item="000100100"),
              _line(4, None, "tobacco")]
    _write_files(spark, root, "first", first)
    _write_files(spark, root, "second", second)
    landing, checkpoint = f"{root}/landing", f"{root}/_checkpoint"
    targets = {n: Target(spark, f"{root}/{n}", RECEIPT_TARGET, n) for n in SITE_TARGETS.values()}
    _deliver(spark, root, landing, "first", "a.parquet")
    stream_receipts(spark, landing, targets, checkpoint)
    _deliver(spark, root, landing, "second", "b.parquet")
    _deliver(spark, root, landing, "first", "a-again.parquet")
    stream_receipts(spark, landing, targets, checkpoint)
    out = stream_receipts(spark, landing, targets, checkpoint)
    keys = Counter((r.site, r.trx_id) for r in out.collect())
    assert keys == Counter({("main", 1): 1, ("main", 2): 1, ("main", 3): 1, ("tobacco", 1): 1, ("tobacco", 4): 1})
    assert out.where("trx_id = 2").first().item_code == "000100000"


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 300), st.integers(0, 50)),
                min_size=1, max_size=40),
       st.sampled_from([1, 7, 64]))
def test_prior_max_equals_a_brute_force_scan(spark, rows, block):
    from marksync.operators.prefix import prior_max

    df = spark.createDataFrame(rows, "k string, id long, v long")
    got = Counter(tuple(r) for r in prior_max(df, ["k"], "id", "v", "p", block_size=block).collect())
    want = Counter()
    for k, i, v in rows:
        earlier = [w for k2, j, w in rows if k2 == k and j < i]
        want[(k, i, v, max(earlier) if earlier else None)] += 1
    assert got == want
