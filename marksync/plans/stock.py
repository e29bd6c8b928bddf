"""Reports over stock documents, their lines and line values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.operators.prefix import prior_max
from marksync.plans.feeds import NET
from marksync.sources.tables import Tables

SUM2 = T.DecimalType(28, 2)
SUM3 = T.DecimalType(28, 3)


def _joined(t: Tables, docs: DataFrame, values: DataFrame | None = None) -> DataFrame:
    docs = docs.select(F.col("id").alias("doc_id"), "doc_ts", "store_code", "doc_type_id")
    lines = t.stock_line.select(F.col("id").alias("line_id"), "doc_id", "movement_code", "quantity")
    values = t.line_value if values is None else values
    return docs.join(lines, "doc_id").join(values.select("line_id", "value_type_id", "value"), "line_id")


def movement_daily_all_codes(t: Tables, start: dt.date = dt.date(2026, 10, 1),
                             end: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Value sum and joined rows per day, store, movement code and value type."""
    lo, hi = dt.datetime.combine(start, dt.time()), dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    docs = t.stock_doc.where((F.col("doc_ts") >= F.lit(lo)) & (F.col("doc_ts") < F.lit(hi)))
    return (_joined(t, docs)
            .groupBy(F.to_date("doc_ts").alias("day"), "store_code", "movement_code", "value_type_id")
            .agg(F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("lines")))


MOVEMENT_DAILY_ALL_CODES_SQL = """
SELECT CAST(d.doc_ts AS DATE) AS day, d.store_code, l.movement_code, v.value_type_id,
       sum(v.value) AS value_sum, count(*) AS lines
FROM stock_doc d JOIN stock_line l ON l.doc_id = d.id JOIN line_value v ON v.line_id = l.id
WHERE CAST(d.doc_ts AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'
GROUP BY 1, 2, 3, 4
"""


def stock_value_by_store_month(t: Tables) -> DataFrame:
    """Net value, quantity and documents per store, month and document type."""
    doc_types = t.codes("doc_type").select(
        F.col("id").alias("doc_type_id"), F.col("code").alias("doc_type"))
    joined = (_joined(t, t.stock_doc, t.line_value.where(F.col("value_type_id") == NET))
              .join(doc_types, "doc_type_id", "left")
              .withColumn("month", F.trunc(F.to_date("doc_ts"), "month")))
    keys = ["store_code", "month", "doc_type"]
    per_doc = joined.groupBy(*keys, "doc_id").agg(F.sum("value").alias("net_value"),
                                                  F.sum("quantity").alias("quantity"))
    return per_doc.groupBy(*keys).agg(
        F.sum("net_value").cast(SUM2).alias("net_value"), F.sum("quantity").cast(SUM3).alias("quantity"),
        F.count(F.lit(1)).alias("docs"))


STOCK_VALUE_BY_STORE_MONTH_SQL = """
SELECT d.store_code, CAST(date_trunc('month', d.doc_ts) AS DATE) AS month, t.code AS doc_type,
       sum(v.value) AS net_value, sum(l.quantity) AS quantity, count(DISTINCT d.id) AS docs
FROM stock_doc d JOIN stock_line l ON l.doc_id = d.id JOIN line_value v ON v.line_id = l.id
LEFT JOIN code_list t ON t.list_name = 'doc_type' AND t.id = d.doc_type_id
WHERE v.value_type_id = 18
GROUP BY 1, 2, 3
"""


def late_stock_documents(t: Tables) -> DataFrame:
    """Documents entered after later-dated ones, with how many days late."""
    docs = t.stock_doc.select("id", "doc_ts", "store_code")
    entered = prior_max(docs, [], "id", "doc_ts", "_entry_ts")
    entry_day = F.to_date("_entry_ts")
    return (entered.where(entry_day > F.to_date("doc_ts"))
            .select("id", "doc_ts", "store_code", entry_day.alias("entry_day"),
                    F.datediff(entry_day, F.to_date("doc_ts")).cast("int").alias("days_late")))


LATE_STOCK_DOCUMENTS_SQL = """
WITH e AS (SELECT d.id, d.doc_ts, d.store_code,
                  CAST((SELECT max(p.doc_ts) FROM stock_doc p WHERE p.id < d.id) AS DATE) AS entry_day
           FROM stock_doc d)
SELECT id, doc_ts, store_code, entry_day, CAST(entry_day - CAST(doc_ts AS DATE) AS INTEGER) AS days_late
FROM e WHERE entry_day > CAST(doc_ts AS DATE)
"""
