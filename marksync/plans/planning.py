"""Monthly and planning reports: category tree, product flow, upload delays, items bought together, sales forecasts.

Receipt lines are reduced to one row per month and item (or to the few columns a
report needs) before they meet other tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksync.plans.receipts import SUM2, SUM3, distinct_lines
from marksync.sources.tables import Tables

#: Column of the product flow report that each type of stock document adds to.
FLOWS = {"BEVGYAR": "produced", "SZALLITO": "delivered", "SELEJT": "scrapped"}

#: Weeks that a sales forecast looks back, the weight of a week against the next, and that of a store's usual day.
FORECAST_WEEKS, WEEK_WEIGHT, USUAL_DAY_WEIGHT = 11, 0.8, 3.0


def _month(day: Column) -> Column:
    return F.trunc(F.to_date(day), "month")


def categories_above(starts: DataFrame, parents: DataFrame) -> DataFrame:
    """Every category with itself and all categories above it: category_id, above_id.

    ``starts`` has category_id, ``parents`` category_id and parent_id.  Each step climbs
    one level and keeps only new pairs, so links that form a loop end it too.
    """
    up = parents.select(F.col("category_id").alias("below"), "parent_id")
    reached = starts.where("category_id IS NOT NULL").select("category_id", F.col("category_id").alias("above_id"))
    reached = newest = reached.distinct().checkpoint()
    while not newest.isEmpty():
        climbed = newest.join(up, F.col("above_id") == F.col("below")).select(
            "category_id", F.col("parent_id").alias("above_id"))
        newest = climbed.subtract(reached).checkpoint()
        reached = reached.union(newest)
    return reached


def category_tree_sales(t: Tables) -> DataFrame:
    """Monthly sales of every category, with those of all categories below it.

    A line counts once per category, however many products or links lead there.
    """
    per_item = (distinct_lines(t.receipt_line, t.receipts_distinct)
                .groupBy(_month(F.col("sale_date")).alias("month"), "item_code")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                     F.sum("gross_actual_value").alias("gross_value"), F.sum("net_actual_value").alias("net_value")))
    above = categories_above(t.category_product, t.category_parent)
    links = t.category_product.select("product_id", "category_id")
    items = (t.product.select(F.col("id").alias("product_id"), F.col("code").alias("item_code"))
             .join(links, "product_id").join(above, "category_id")
             .select("item_code", F.col("above_id").alias("category_id")).distinct())
    sales = per_item.join(items, "item_code").groupBy("month", "category_id").agg(
        F.sum("lines").alias("lines"), F.sum("quantity").cast(SUM3).alias("quantity"),
        F.sum("gross_value").cast(SUM2).alias("gross_value"), F.sum("net_value").cast(SUM2).alias("net_value"))
    names = t.category.select(F.col("id").alias("category_id"), "name", "level")
    return sales.join(names, "category_id", "left").select(
        "month", "category_id", "name", "level", "lines", "quantity", "gross_value", "net_value")


CATEGORY_TREE_SALES_SQL = """
WITH RECURSIVE above AS (
  SELECT DISTINCT category_id, category_id AS above_id FROM category_product WHERE category_id IS NOT NULL
  UNION
  SELECT a.category_id, p.parent_id FROM above a JOIN category_parent p ON p.category_id = a.above_id),
items AS (
  SELECT DISTINCT p.code AS item_code, a.above_id AS category_id
  FROM product p JOIN category_product c ON c.product_id = p.id JOIN above a ON a.category_id = c.category_id)
SELECT CAST(date_trunc('month', l.sale_date) AS DATE) AS month, i.category_id, c.name, c.level, count(*) AS lines,
       sum(l.quantity) AS quantity, sum(l.gross_actual_value) AS gross_value, sum(l.net_actual_value) AS net_value
FROM (SELECT DISTINCT * FROM receipt_line) l JOIN items i ON i.item_code = l.item_code
LEFT JOIN category c ON c.id = i.category_id
GROUP BY ALL
"""


def product_flow_monthly(t: Tables) -> DataFrame:
    """Quantities produced, delivered, scrapped and sold per store, month and item code.

    Codes are compared without trailing spaces; products that share a code are one item.
    """
    key = ["store_code", "month", "item"]
    types = t.codes("doc_type").where(F.col("code").isin(*FLOWS)).select(F.col("id").alias("doc_type_id"), "code")
    docs = t.stock_doc.join(types, "doc_type_id").select(
        F.col("id").alias("doc_id"), "store_code", _month(F.col("doc_ts")).alias("month"), "code")
    moved = (docs.join(t.stock_line.select("doc_id", "product_id", "quantity"), "doc_id")
             .groupBy("store_code", "month", "product_id")
             .agg(*[F.sum(F.when(F.col("code") == code, F.col("quantity"))).alias(flow)
                    for code, flow in FLOWS.items()]))
    items = t.product.select(F.col("id").alias("product_id"), F.rtrim("code").alias("item"))
    stock = moved.join(items, "product_id").select(*key, *FLOWS.values())
    sold = (distinct_lines(t.receipt_line, t.receipts_distinct)
            .groupBy("store_code", _month(F.col("sale_date")).alias("month"), F.rtrim("item_code").alias("item"))
            .agg(F.sum("quantity").alias("sold")))
    both = stock.unionByName(sold, allowMissingColumns=True).dropna(subset=key)
    return both.groupBy(*key).agg(*[F.sum(c).cast(SUM3).alias(c) for c in (*FLOWS.values(), "sold")])


PRODUCT_FLOW_MONTHLY_SQL = """
WITH moves AS (
  SELECT d.store_code, CAST(date_trunc('month', d.doc_ts) AS DATE) AS month, rtrim(p.code, ' ') AS item,
         c.code AS flow, s.quantity
  FROM stock_doc d JOIN stock_line s ON s.doc_id = d.id JOIN product p ON p.id = s.product_id
  JOIN code_list c ON c.list_name = 'doc_type' AND c.id = d.doc_type_id
  WHERE c.code IN ('BEVGYAR', 'SZALLITO', 'SELEJT')
  UNION ALL
  SELECT store_code, CAST(date_trunc('month', sale_date) AS DATE), rtrim(item_code, ' '), 'sold', quantity
  FROM (SELECT DISTINCT * FROM receipt_line))
SELECT store_code, month, item, sum(quantity) FILTER (flow = 'BEVGYAR') AS produced,
       sum(quantity) FILTER (flow = 'SZALLITO') AS delivered, sum(quantity) FILTER (flow = 'SELEJT') AS scrapped,
       sum(quantity) FILTER (flow = 'sold') AS sold
FROM moves WHERE store_code IS NOT NULL AND month IS NOT NULL AND item IS NOT NULL
GROUP BY store_code, month, item
"""


def upload_delay_by_store(t: Tables) -> DataFrame:
    """How many days after the sale the lines of each store arrive.

    A line arrives when it is first logged; repeats and lines without a logged time or a
    sale date are left out.  ``share_by_then`` is the share of a store's lines that a
    lookback window of that many days finds.
    """
    arrivals = (t.receipt_upload.where("uploaded_at IS NOT NULL").groupBy("site", "trx_id")
                .agg(F.min("uploaded_at").alias("arrived_at")))
    lines = (distinct_lines(t.receipt_line, t.receipts_distinct).where("sale_date IS NOT NULL")
             .select("site", "trx_id", "store_code", "sale_date", "gross_actual_value"))
    delays = (lines.join(arrivals, ["site", "trx_id"])
              .groupBy("site", "store_code", F.datediff(F.to_date("arrived_at"), "sale_date").alias("delay_days"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("gross_actual_value").cast(SUM2).alias("gross_value")))
    store = Window.partitionBy("site", "store_code")
    return delays.withColumn("share_by_then", F.sum("lines").over(store.orderBy("delay_days"))
                             / F.sum("lines").over(store))


UPLOAD_DELAY_BY_STORE_SQL = """
WITH arrivals AS (SELECT site, trx_id, min(uploaded_at) AS arrived_at FROM receipt_upload GROUP BY site, trx_id),
delays AS (
  SELECT l.site, l.store_code, CAST(CAST(a.arrived_at AS DATE) - l.sale_date AS INTEGER) AS delay_days,
         count(*) AS lines, sum(l.gross_actual_value) AS gross_value
  FROM (SELECT DISTINCT * FROM receipt_line) l JOIN arrivals a ON a.site = l.site AND a.trx_id = l.trx_id
  WHERE a.arrived_at IS NOT NULL AND l.sale_date IS NOT NULL
  GROUP BY ALL)
SELECT *, CAST(sum(lines) OVER (PARTITION BY site, store_code ORDER BY delay_days) AS DOUBLE)
          / sum(lines) OVER (PARTITION BY site, store_code) AS share_by_then
FROM delays
"""


BASKET = ("site", "store_code", "till", "sale_date", "seq_no")


def items_bought_together(t: Tables, min_share: float = 0.001) -> DataFrame:
    """Pairs of items found on the same receipt more often than chance, for shelf placement.

    A pair must be in at least ``min_share`` of its site's receipts, so both of its items are
    too.  Rarer items are left out before pairs are built, which bounds the pairs of a receipt.
    """
    said = (t.receipt_line.select(*BASKET, F.regexp_replace("item_code", " +$", "").alias("item"))
            .dropna().distinct())
    totals = said.select(*BASKET).distinct().groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    frequent = (said.groupBy("site", "item").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(totals), "site")
                .where(F.col("n") / F.col("total") >= min_share)).checkpoint()
    held = said.join(frequent.select("site", "item"), ["site", "item"], "left_semi")
    pairs = (held.withColumnRenamed("item", "item_a").join(held.withColumnRenamed("item", "item_b"), list(BASKET))
             .where("item_a < item_b").groupBy("site", "item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")))
    a = frequent.select("site", F.col("item").alias("item_a"), F.col("n").alias("n_a"), "total")
    b = frequent.select("site", F.col("item").alias("item_b"), F.col("n").alias("n_b"))
    both, n_a, n_b = (F.col(c).cast("double") for c in ("baskets", "n_a", "n_b"))
    return (pairs.join(a, ["site", "item_a"]).join(b, ["site", "item_b"])
            .select("site", "item_a", "item_b", "baskets", (both / n_a).alias("share_a"), (both / n_b).alias("share_b"),
                    (both * F.col("total") / (n_a * n_b)).alias("lift"), (both / F.col("total")).alias("share"))
            .where((F.col("share") >= min_share) & (F.col("lift") > 1)).drop("share"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH said AS (
  SELECT DISTINCT site, store_code, till, sale_date, seq_no, rtrim(item_code, ' ') AS item FROM receipt_line
  WHERE site IS NOT NULL AND store_code IS NOT NULL AND till IS NOT NULL AND sale_date IS NOT NULL
    AND seq_no IS NOT NULL AND item_code IS NOT NULL),
totals AS (SELECT site, count(*) AS total
           FROM (SELECT DISTINCT site, store_code, till, sale_date, seq_no FROM said) GROUP BY site),
items AS (SELECT site, item, count(*) AS n FROM said GROUP BY 1, 2),
pairs AS (
  SELECT a.site, a.item AS item_a, b.item AS item_b, count(*) AS baskets
  FROM said a JOIN said b USING (site, store_code, till, sale_date, seq_no) WHERE a.item < b.item GROUP BY 1, 2, 3)
SELECT p.site, p.item_a, p.item_b, p.baskets, p.baskets / a.n AS share_a, p.baskets / b.n AS share_b,
       CAST(p.baskets * t.total AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs p JOIN totals t ON t.site = p.site JOIN items a ON a.site = p.site AND a.item = p.item_a
JOIN items b ON b.site = p.site AND b.item = p.item_b
WHERE p.baskets / t.total >= 0.001 AND p.baskets * t.total > a.n * b.n
"""


def forecast_store_sales(t: Tables, last_day: dt.date = dt.date(2026, 12, 17)) -> DataFrame:
    """Expected gross sales of each store on the 14 days after ``last_day``.

    The forecast is the mean of the same weekday in the ``FORECAST_WEEKS`` weeks before, in which
    a week counts ``WEEK_WEIGHT`` times as much as the one after it.  It leans on the store's
    usual day as if that had been seen ``USUAL_DAY_WEIGHT`` more times, so a single odd day or
    a new store's missing weekdays matter little.  Days without lines count as 0 from the
    store's first day on.
    """
    store = ["site", "store_code"]
    first_day = last_day - dt.timedelta(days=7 * FORECAST_WEEKS)
    recent = t.receipt_line.where(F.col("store_code").isNotNull() & F.col("sale_date").between(F.lit(first_day), F.lit(last_day)))
    ago = F.datediff(F.lit(last_day), "sale_date")
    weighted = F.coalesce("gross_actual_value", F.lit(0)).cast("double") * F.pow(F.lit(WEEK_WEIGHT), F.floor(ago / 7))
    sums = [F.sum(F.when(ago % 7 == day, weighted).otherwise(0.0)) for day in range(7)]
    history = (distinct_lines(recent, t.receipts_distinct).groupBy(*store)
               .agg(F.array(*sums).alias("sums"), F.max(ago).alias("oldest")))
    # The weights of all weeks since the first day, as a geometric series.
    weeks = [F.floor((F.col("oldest") - day) / 7) + 1 for day in range(7)]
    weights = F.array(*[(1 - F.pow(F.lit(WEEK_WEIGHT), n)) / (1 - WEEK_WEIGHT) for n in weeks])
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(14))).alias("ahead")
    weekday = (14 - F.col("ahead")) % 7
    expected = ((F.get("sums", weekday) + USUAL_DAY_WEIGHT * F.col("usual"))
                / (F.get("weights", weekday) + USUAL_DAY_WEIGHT))
    return (history.withColumn("weights", weights).withColumn("usual", total(F.col("sums")) / total(F.col("weights")))
            .select("*", ahead).select(*store, F.date_add(F.lit(last_day), F.col("ahead")).alias("day"),
                                       F.greatest(expected, F.lit(0.0)).alias("forecast")))
