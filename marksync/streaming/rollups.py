"""Streaming daily rollups: each day is emitted once, when event time closes it.

Line values (or receipt lines) are read as a stream of parquet files and joined
to the static document tables.  Event time is the document timestamp; the
watermark trails the latest event time seen, and a day is emitted in append
mode once the watermark passes its end.  Rows arriving later for an emitted day
are dropped by the watermark, as the batch rollup never revisits a loaded day.
Progress and window state live in the checkpoint folder; emitted rows go to
the target through ``append_batch_once``, numbered from the target's highest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.operators.keys import consecutive_ids
from marksync.plans.feeds import (GRILL_MOVEMENTS, GROSS, NET, NET_BOOK, PRODUCTION_ISSUE,
                                  PRODUCTION_RECEIPT)
from marksync.schemas import ALL_RECEIPT_COLUMNS, LINE_VALUE, RECEIPT_LINE
from marksync.sources import files
from marksync.sources.tables import Tables
from marksync.sources.targets import Target
from marksync.streaming.sinks import append_batch_once, day_instant, wall_clock_instant, window_day

DOC_DELAY = "1 hour"
RECEIPT_DELAY = "2 days"
#: Files that a batch reads at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Settings that keep state in RocksDB, within a fixed part of an executor's memory.
STATE_ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    # Counting rows would look up every key before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """One source table of ``folder`` read as a stream of parquet files.

    A table is a folder of part files or a single file.  Spark streams folders only, so
    a single file is picked by name from the folder it lies in.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    path = f"{folder}/{table}.parquet"
    if files.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _joined_values(t: Tables, values: DataFrame) -> DataFrame:
    lines = t.stock_line.select(F.col("id").alias("line_id"), "doc_id", "movement_code", "quantity")
    docs = t.stock_doc.select(F.col("id").alias("doc_id"), "doc_ts", "store_code", "doc_type_id")
    return (values.join(lines, "line_id").join(docs, "doc_id")
            .withColumn("event_ts", wall_clock_instant(F.col("doc_ts"))))


def production_daily_rows(t: Tables, values: DataFrame, delay: str = DOC_DELAY) -> DataFrame:
    """The streaming production rollup: one row per day once the day is closed."""
    value_types = t.codes("value_type").select(F.col("id").alias("value_type_id"))
    doc_types = t.codes("doc_type").select(
        F.col("id").alias("doc_type_id"), F.col("code").alias("doc_type"))
    typed = _joined_values(t, values).join(value_types, "value_type_id").join(doc_types, "doc_type_id")
    vt, kind = F.col("value_type_id"), F.col("doc_type")

    def measure(value_type: int, doc_type: str, column: str):
        return F.sum(F.when((vt == value_type) & (kind == doc_type), F.col(column)))

    rolled = typed.withWatermark("event_ts", delay).groupBy(F.window("event_ts", "1 day")).agg(
        measure(GROSS, PRODUCTION_RECEIPT, "value").alias("gross_value"),
        measure(NET, PRODUCTION_RECEIPT, "value").alias("net_value"),
        measure(NET_BOOK, PRODUCTION_ISSUE, "value").alias("net_book_value"),
        measure(NET, PRODUCTION_RECEIPT, "quantity").alias("quantity"))
    return rolled.select(window_day(F.col("window.start")).alias("day"),
                         "gross_value", "net_value", "net_book_value", "quantity")


def movement_daily_rows(t: Tables, values: DataFrame, delay: str = DOC_DELAY) -> DataFrame:
    """The streaming movement rollup: one row per day, store and movement once closed."""
    joined = _joined_values(t, values.where(F.col("value_type_id") == NET_BOOK)).where(
        F.col("movement_code").isin(*GRILL_MOVEMENTS))
    rolled = (joined.withWatermark("event_ts", delay)
              .groupBy(F.window("event_ts", "1 day"), "store_code", "movement_code")
              .agg(F.sum("value").alias("book_value")))
    return rolled.select(window_day(F.col("window.start")).alias("day"), "store_code", "movement_code",
                         "book_value")


def store_sales_rows(lines: DataFrame, delay: str = RECEIPT_DELAY) -> DataFrame:
    """Streaming daily sales per site and store over distinct lines."""
    timed = lines.withColumn("event_ts", day_instant(F.col("sale_date"))).withWatermark("event_ts", delay)
    distinct = timed.dropDuplicates([*ALL_RECEIPT_COLUMNS, "event_ts"])
    rolled = (distinct.groupBy(F.window("event_ts", "1 day"), "site", "store_code")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("gross_actual_value").alias("gross_value"),
                   F.sum("net_actual_value").alias("net_value")))
    return rolled.select("site", "store_code", window_day(F.col("window.start")).alias("sale_date"),
                         "lines", "gross_value", "net_value")


def _numbered_sink(target: Target, name: str, order_cols: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        mark = target.max_of("id") or 0
        numbered = consecutive_ids(batch, "id", "day", order_cols, mark)
        append_batch_once(target, numbered, batch_id, name)
    return write


def _plain_sink(target: Target, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch_once(target, batch, batch_id, name)
    return write


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let streams that start here keep their state on disk, unless the session names a store itself.

    By default, Spark holds all state in the executors' memory.
    """
    own = {} if spark.conf.get(STATE_STORE, None) else STATE_ON_DISK
    before = {key: spark.conf.get(key, None) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_until_drained(rows: DataFrame, sink, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    with state_on_disk(rows.sparkSession):
        query = (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                 .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_production_daily(spark: SparkSession, folder: str, target: Target, checkpoint: str,
                            max_files: int = FILES_PER_BATCH) -> DataFrame:
    t = Tables(spark, folder)
    rows = production_daily_rows(t, table_stream(spark, folder, "line_value", LINE_VALUE, max_files))
    run_until_drained(rows, _numbered_sink(target, "production", []), checkpoint)
    return target.read().select("day", "gross_value", "net_value", "net_book_value", "quantity")


def stream_movement_daily(spark: SparkSession, folder: str, target: Target, checkpoint: str,
                          max_files: int = FILES_PER_BATCH) -> DataFrame:
    t = Tables(spark, folder)
    rows = movement_daily_rows(t, table_stream(spark, folder, "line_value", LINE_VALUE, max_files))
    run_until_drained(rows, _numbered_sink(target, "movement", ["store_code", "movement_code"]), checkpoint)
    return target.read().select("day", "store_code", "movement_code", "book_value")


def stream_store_sales_daily(spark: SparkSession, folder: str, target: Target, checkpoint: str,
                             max_files: int = FILES_PER_BATCH) -> DataFrame:
    rows = store_sales_rows(table_stream(spark, folder, "receipt_line", RECEIPT_LINE, max_files))
    run_until_drained(rows, _plain_sink(target, "store-sales"), checkpoint)
    return target.read()


# -- reference SQL of one drained run over the whole table ---------------------------

STREAM_PRODUCTION_DAILY_SQL = """
WITH j AS (
  SELECT d.doc_ts, CAST(d.doc_ts AS DATE) AS day, v.value_type_id AS vt, k.code AS kind, v.value, l.quantity
  FROM line_value v JOIN stock_line l ON l.id = v.line_id JOIN stock_doc d ON d.id = l.doc_id
  JOIN code_list t ON t.list_name = 'value_type' AND t.id = v.value_type_id
  JOIN code_list k ON k.list_name = 'doc_type' AND k.id = d.doc_type_id)
SELECT day,
  SUM(CASE WHEN vt = 19 AND kind = 'BEVGYAR' THEN value END) AS gross_value,
  SUM(CASE WHEN vt = 18 AND kind = 'BEVGYAR' THEN value END) AS net_value,
  SUM(CASE WHEN vt = 17 AND kind = 'KIADGYAR' THEN value END) AS net_book_value,
  SUM(CASE WHEN vt = 18 AND kind = 'BEVGYAR' THEN quantity END) AS quantity
FROM j WHERE day IS NOT NULL GROUP BY day
HAVING CAST(day AS TIMESTAMP) + INTERVAL 1 DAY <= (SELECT max(doc_ts) FROM j) - INTERVAL 1 HOUR
"""

STREAM_MOVEMENT_DAILY_SQL = """
WITH j AS (
  SELECT d.doc_ts, CAST(d.doc_ts AS DATE) AS day, d.store_code, l.movement_code, v.value
  FROM line_value v JOIN stock_line l ON l.id = v.line_id JOIN stock_doc d ON d.id = l.doc_id
  WHERE v.value_type_id = 17 AND l.movement_code IN ('103', '114'))
SELECT day, store_code, movement_code, SUM(value) AS book_value
FROM j WHERE day IS NOT NULL GROUP BY day, store_code, movement_code
HAVING CAST(day AS TIMESTAMP) + INTERVAL 1 DAY <= (SELECT max(doc_ts) FROM j) - INTERVAL 1 HOUR
"""

STREAM_STORE_SALES_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM receipt_line)
SELECT site, store_code, sale_date, count(*) AS lines, sum(gross_actual_value) AS gross_value,
       sum(net_actual_value) AS net_value
FROM d WHERE sale_date IS NOT NULL GROUP BY site, store_code, sale_date
HAVING sale_date + 1 <= (SELECT max(sale_date) FROM receipt_line) - 2
"""
