"""Stock document lines at selling prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksync.operators.asof import last_before
from marksync.operators.joins import lookup
from marksync.sources.tables import Tables


def item_prices(t: Tables) -> DataFrame:
    """The price at which each item last sold on each day, in any store of either site: item, day, price."""
    sales = t.receipt_line.where("gross_actual_price IS NOT NULL AND sale_date IS NOT NULL").select(
        F.rtrim("item_code").alias("item"), F.col("sale_date").alias("day"), "trx_id", F.col("gross_actual_price").alias("price"))
    return sales.groupBy("item", "day").agg(F.max(F.struct("trx_id", "price")).alias("last")).select("item", "day", "last.price")


def stock_value_at_last_price(t: Tables) -> DataFrame:
    """Every line of a known document and product, valued at its item's last price before that day.

    Sales of the day itself don't count.  Receipt lines are reduced to one price per item and
    day before anything is joined, so an item on a tenth of all lines costs one row a day.
    """
    docs = t.stock_doc.select(F.col("id").alias("doc_id"), F.to_date("doc_ts").alias("day"), "store_code")
    products = t.product.select(F.col("id").alias("product_id"), F.rtrim("code").alias("item"))
    lines = lookup(t.stock_line.select(F.col("id").alias("line_id"), "doc_id", "product_id", "quantity").join(docs, "doc_id"),
                   products, "product_id")
    prices = last_before(lines, item_prices(t), "item", "day", "price")
    value = (F.col("price") * F.col("quantity")).cast("decimal(38,5)")
    return lines.join(prices, ["item", "day"], "left").select(
        "line_id", "day", "store_code", "item", "quantity", "price_day", "price", value.alias("retail_value"))


STOCK_VALUE_AT_LAST_PRICE_SQL = """
WITH sales AS (
  SELECT rtrim(item_code, ' ') AS item, sale_date, trx_id, gross_actual_price AS price FROM receipt_line
  WHERE gross_actual_price IS NOT NULL AND sale_date IS NOT NULL),
daily AS (SELECT item, sale_date, max(struct_pack(t := trx_id, p := price)).p AS price FROM sales GROUP BY ALL),
lines AS (
  SELECT l.id AS line_id, CAST(d.doc_ts AS DATE) AS day, d.store_code, rtrim(p.code, ' ') AS item, l.quantity
  FROM stock_line l JOIN stock_doc d ON d.id = l.doc_id JOIN product p ON p.id = l.product_id)
SELECT line_id, day, store_code, lines.item, quantity, s.sale_date AS price_day, s.price,
       CAST(s.price * quantity AS DECIMAL(38,5)) AS retail_value
FROM lines ASOF LEFT JOIN daily s ON lines.item = s.item AND lines.day > s.sale_date
"""
