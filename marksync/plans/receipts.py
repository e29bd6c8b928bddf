"""Reports over till receipt lines.

Re-sent uploads leave exact copies of lines in the source, so most reports
first reduce the lines to distinct rows (``distinct_lines``); that is one
shuffle of whole rows, after which copies are dropped.  Counts of distinct
things (receipts, items, days) are computed in two aggregation levels: first
per (group, thing), then per group.  That keeps every step a partial plus final
aggregate, so a hot store, day or item is combined before it is shuffled, and
avoids the row expansion of several ``countDistinct`` in one aggregate.

Lookups against the product catalogue join pre-aggregated facts (one row per
day and item code), not raw lines, so the carrier bag that sits on a tenth of
all lines costs one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.functions.text import normalise_card
from marksync.operators.joins import sized_broadcast
from marksync.operators.keys import distinct_rows
from marksync.operators.prefix import prior_max
from marksync.schemas import ALL_RECEIPT_COLUMNS
from marksync.sources.tables import Tables

LOOKBACK_DAYS = 5
TOP_ITEMS = 10
SUM2 = T.DecimalType(28, 2)
SUM3 = T.DecimalType(28, 3)


def distinct_lines(lines: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Lines with exact copies collapsed (all 22 columns, NULL equal to NULL)."""
    lines = lines.select(*ALL_RECEIPT_COLUMNS)
    return lines if already_distinct else distinct_rows(lines)


def _lines(t: Tables) -> DataFrame:
    return distinct_lines(t.receipt_line, t.receipts_distinct)


def daily_store_sales(t: Tables) -> DataFrame:
    """Lines, receipts, quantity, gross, net and discount per site, store and day."""
    day = ["site", "store_code", "sale_date"]
    per_receipt = _lines(t).groupBy(*day, "till", "seq_no").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum("gross_actual_value").alias("gross_value"), F.sum("net_actual_value").alias("net_value"),
        F.sum("gross_discount").alias("discount"))
    return per_receipt.groupBy(*day).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("receipts"),
        F.sum("quantity").cast(SUM3).alias("quantity"), F.sum("gross_value").cast(SUM2).alias("gross_value"),
        F.sum("net_value").cast(SUM2).alias("net_value"), F.sum("discount").cast(SUM2).alias("discount"))


DAILY_STORE_SALES_SQL = """
SELECT site, store_code, sale_date, count(*) AS lines,
       count(DISTINCT struct_pack(t := till, s := seq_no)) AS receipts,
       sum(quantity) AS quantity, sum(gross_actual_value) AS gross_value,
       sum(net_actual_value) AS net_value, sum(gross_discount) AS discount
FROM (SELECT DISTINCT * FROM receipt_line) GROUP BY site, store_code, sale_date
"""


def daily_vat_summary(t: Tables) -> DataFrame:
    """Gross, net and VAT per site, day and VAT code."""
    sums = _lines(t).groupBy("site", "sale_date", "vat_code").agg(
        F.sum("gross_actual_value").alias("gross_value"), F.sum("net_actual_value").alias("net_value"))
    return sums.withColumn("vat_value", F.col("gross_value") - F.col("net_value"))


DAILY_VAT_SUMMARY_SQL = """
SELECT site, sale_date, vat_code, sum(gross_actual_value) AS gross_value, sum(net_actual_value) AS net_value,
       sum(gross_actual_value) - sum(net_actual_value) AS vat_value
FROM (SELECT DISTINCT * FROM receipt_line) GROUP BY site, sale_date, vat_code
"""


def _item_days(t: Tables, keys: list[str]) -> DataFrame:
    return _lines(t).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum("gross_actual_value").alias("gross_value"))


def item_sales_daily(t: Tables) -> DataFrame:
    """Quantity and value per day and item code over both sites."""
    return _item_days(t, ["sale_date", "item_code"])


ITEM_SALES_DAILY_SQL = """
SELECT sale_date, item_code, count(*) AS lines, sum(quantity) AS quantity, sum(gross_actual_value) AS gross_value
FROM (SELECT DISTINCT * FROM receipt_line) GROUP BY sale_date, item_code
"""


def top_items_per_store(t: Tables, k: int = TOP_ITEMS) -> DataFrame:
    """The ``k`` items with the highest gross value per site and store."""
    per_item = _lines(t).groupBy("site", "store_code", "item_code").agg(
        F.sum("gross_actual_value").alias("gross_value"))
    order = Window.partitionBy("site", "store_code").orderBy(
        F.col("gross_value").desc_nulls_last(), F.col("item_code").asc_nulls_last())
    ranked = per_item.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("site", "store_code", "rank", "item_code", "gross_value")


TOP_ITEMS_PER_STORE_SQL = """
WITH s AS (SELECT site, store_code, item_code, sum(gross_actual_value) AS gross_value
           FROM (SELECT DISTINCT * FROM receipt_line) GROUP BY site, store_code, item_code),
r AS (SELECT *, row_number() OVER (PARTITION BY site, store_code
                                   ORDER BY gross_value DESC NULLS LAST, item_code ASC NULLS LAST) AS rank FROM s)
SELECT site, store_code, CAST(rank AS INTEGER) AS rank, item_code, gross_value FROM r WHERE rank <= 10
"""


def _product_codes(t: Tables) -> DataFrame:
    return t.product.select(F.col("code").alias("item_code"), F.col("id").alias("product_id"))


def category_sales_daily(t: Tables) -> DataFrame:
    """Lines and gross value per day and category, through products and links."""
    facts = _item_days(t, ["sale_date", "item_code"])
    links = t.category_product.select("product_id", "category_id")
    item_categories = _product_codes(t).join(links, "product_id").select("item_code", "category_id")
    joined = facts.join(sized_broadcast(item_categories), "item_code")
    return joined.groupBy("sale_date", "category_id").agg(
        F.sum("lines").alias("lines"), F.sum("gross_value").cast(SUM2).alias("gross_value"))


CATEGORY_SALES_DAILY_SQL = """
SELECT r.sale_date, cp.category_id, count(*) AS lines, sum(r.gross_actual_value) AS gross_value
FROM (SELECT DISTINCT * FROM receipt_line) r
JOIN product p ON p.code = r.item_code
JOIN category_product cp ON cp.product_id = p.id
GROUP BY r.sale_date, cp.category_id
"""


def banned_item_sales(t: Tables) -> DataFrame:
    """Lines and gross value of banned products per site, day and ban rule."""
    facts = _lines(t).groupBy("site", "sale_date", "item_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gross_actual_value").alias("gross_value"))
    rules = t.codes("ban_rule").select(F.col("id").alias("rule_id"), F.col("code").alias("rule_code"))
    banned = (_product_codes(t).join(t.product_ban.select("product_id", "rule_id"), "product_id")
              .join(rules, "rule_id").select("item_code", "rule_code").distinct())
    joined = facts.join(sized_broadcast(banned), "item_code")
    return joined.groupBy("site", "sale_date", "rule_code").agg(
        F.sum("lines").alias("lines"), F.sum("gross_value").cast(SUM2).alias("gross_value"))


BANNED_ITEM_SALES_SQL = """
WITH banned AS (
  SELECT DISTINCT p.code AS item_code, r.code AS rule_code
  FROM product p JOIN product_ban b ON b.product_id = p.id
  JOIN code_list r ON r.list_name = 'ban_rule' AND r.id = b.rule_id)
SELECT l.site, l.sale_date, b.rule_code, count(*) AS lines, sum(l.gross_actual_value) AS gross_value
FROM (SELECT DISTINCT * FROM receipt_line) l JOIN banned b ON b.item_code = l.item_code
GROUP BY l.site, l.sale_date, b.rule_code
"""


def enrich_receipt_lines(t: Tables) -> DataFrame:
    """Every line with the id and name of each product whose code equals its item code."""
    lines = t.receipt_line.select("site", "trx_id", "sale_date", "item_code", "gross_actual_value")
    names = t.product.select(F.col("code").alias("item_code"), F.col("id").alias("product_id"),
                             F.col("name").alias("product_name"))
    return lines.join(sized_broadcast(names), "item_code", "left").select(
        "site", "trx_id", "sale_date", "item_code", "gross_actual_value", "product_id", "product_name")


ENRICH_RECEIPT_LINES_SQL = """
SELECT l.site, l.trx_id, l.sale_date, l.item_code, l.gross_actual_value, p.id AS product_id, p.name AS product_name
FROM receipt_line l LEFT JOIN product p ON p.code = l.item_code
"""


def vat_mismatch_check(t: Tables) -> DataFrame:
    """Lines whose VAT rate differs from the rate of the product's tax class."""
    tax = t.codes("tax_class").select(F.col("id").alias("tax_class_id"), F.col("ref_id").alias("vat_id"))
    vat = t.codes("vat").select(F.col("id").alias("vat_id"),
                                F.col("name").try_cast("int").alias("product_vat_pct"))
    rates = (_product_codes(t).join(t.product_attr.select("product_id", "tax_class_id"), "product_id")
             .join(tax, "tax_class_id").join(vat, "vat_id")
             .select("item_code", "product_id", "product_vat_pct"))
    lines = _lines(t).select("site", "trx_id", "item_code", "vat_pct")
    joined = lines.join(sized_broadcast(rates), "item_code")
    differs = F.col("vat_pct").isNull() | ~F.col("vat_pct").eqNullSafe(F.col("product_vat_pct"))
    # Conflicting versions of one line can disagree on its rate; one row per key
    # reports a missing rate when any version lacks one, else the lowest rate.
    line_rate = F.when(F.max(F.col("vat_pct").isNull()), F.lit(None).cast("int")).otherwise(F.min("vat_pct"))
    return (joined.where(differs)
            .groupBy("site", "trx_id", "product_id", "product_vat_pct")
            .agg(F.min("item_code").alias("item_code"), line_rate.alias("line_vat_pct"))
            .select("site", "trx_id", "item_code", "product_id", "line_vat_pct", "product_vat_pct"))


VAT_MISMATCH_CHECK_SQL = """
WITH rates AS (
  SELECT p.code AS item_code, p.id AS product_id, TRY_CAST(v.name AS INTEGER) AS product_vat_pct
  FROM product p JOIN product_attr a ON a.product_id = p.id
  JOIN code_list tc ON tc.list_name = 'tax_class' AND tc.id = a.tax_class_id
  JOIN code_list v ON v.list_name = 'vat' AND v.id = tc.ref_id)
SELECT l.site, l.trx_id, min(l.item_code) AS item_code, r.product_id,
       CASE WHEN bool_or(l.vat_pct IS NULL) THEN NULL ELSE min(l.vat_pct) END AS line_vat_pct, r.product_vat_pct
FROM (SELECT DISTINCT * FROM receipt_line) l JOIN rates r ON r.item_code = l.item_code
WHERE l.vat_pct IS NULL OR l.vat_pct IS DISTINCT FROM r.product_vat_pct
GROUP BY l.site, l.trx_id, r.product_id, r.product_vat_pct
"""

ARITHMETIC_TOLERANCE = "0.01"
EXPECTED = T.DecimalType(38, 5)


def receipt_arithmetic_check(t: Tables) -> DataFrame:
    """Lines whose values disagree with price times quantity, or whose discounts do not add up."""
    checks = [
        ("book_value", F.col("book_price") * F.col("quantity"), "book_value"),
        ("list_value", F.col("gross_list_price") * F.col("quantity"), "gross_list_value"),
        ("actual_value", F.col("gross_actual_price") * F.col("quantity"), "gross_actual_value"),
        ("gross_discount", F.col("gross_list_value") - F.col("gross_actual_value"), "gross_discount"),
        ("net_discount", F.col("net_list_value") - F.col("net_actual_value"), "net_discount"),
    ]
    cases = F.array(*[F.struct(F.lit(name).alias("check_name"), expected.cast(EXPECTED).alias("expected"),
                               F.col(actual).alias("actual")) for name, expected, actual in checks])
    exploded = _lines(t).select("site", "trx_id", F.inline(cases))
    fails = F.abs(F.col("expected") - F.col("actual")) > F.lit(ARITHMETIC_TOLERANCE).cast("decimal(3,2)")
    return exploded.where(fails).select("site", "trx_id", "check_name", "expected", "actual")


RECEIPT_ARITHMETIC_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM receipt_line),
c AS (
  SELECT site, trx_id, 'book_value' AS check_name, book_price * quantity AS expected, book_value AS actual FROM d
  UNION ALL SELECT site, trx_id, 'list_value', gross_list_price * quantity, gross_list_value FROM d
  UNION ALL SELECT site, trx_id, 'actual_value', gross_actual_price * quantity, gross_actual_value FROM d
  UNION ALL SELECT site, trx_id, 'gross_discount', gross_list_value - gross_actual_value, gross_discount FROM d
  UNION ALL SELECT site, trx_id, 'net_discount', net_list_value - net_actual_value, net_discount FROM d)
SELECT site, trx_id, check_name, CAST(expected AS DECIMAL(38,5)) AS expected, actual FROM c
WHERE abs(expected - actual) > 0.01
"""


def loyalty_card_daily(t: Tables) -> DataFrame:
    """Receipts, lines and gross value per normalised card and day."""
    carded = _lines(t).withColumn("card", normalise_card(F.col("loyalty_id"))).where(
        F.col("card").isNotNull())
    per_receipt = carded.groupBy("card", "sale_date", "site", "store_code", "till", "seq_no").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gross_actual_value").alias("gross_value"))
    return per_receipt.groupBy("card", "sale_date").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("lines").alias("lines"),
        F.sum("gross_value").cast(SUM2).alias("gross_value"))


LOYALTY_CARD_DAILY_SQL = """
WITH c AS (SELECT *, NULLIF(upper(trim(loyalty_id, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), '')
                  AS card
           FROM (SELECT DISTINCT * FROM receipt_line))
SELECT card, sale_date, count(DISTINCT struct_pack(a := site, b := store_code, c := till, d := seq_no)) AS receipts,
       count(*) AS lines, sum(gross_actual_value) AS gross_value
FROM c WHERE card IS NOT NULL GROUP BY card, sale_date
"""

BASKET = ["site", "store_code", "till", "sale_date", "seq_no"]


def basket_summary(t: Tables) -> DataFrame:
    """One row per till receipt: lines, distinct items, quantity, value, discount, card use."""
    per_item = _lines(t).groupBy(*BASKET, "item_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum("gross_actual_value").alias("gross_value"), F.sum("gross_discount").alias("discount"),
        F.max(F.col("loyalty_id").isNotNull()).alias("has_card"))
    return per_item.groupBy(*BASKET).agg(
        F.sum("lines").alias("lines"), F.count("item_code").alias("items"),
        F.sum("quantity").cast(SUM3).alias("quantity"), F.sum("gross_value").cast(SUM2).alias("gross_value"),
        F.sum("discount").cast(SUM2).alias("discount"), F.max("has_card").alias("has_card"))


BASKET_SUMMARY_SQL = """
SELECT site, store_code, till, sale_date, seq_no, count(*) AS lines, count(DISTINCT item_code) AS items,
       sum(quantity) AS quantity, sum(gross_actual_value) AS gross_value, sum(gross_discount) AS discount,
       bool_or(loyalty_id IS NOT NULL) AS has_card
FROM (SELECT DISTINCT * FROM receipt_line) GROUP BY site, store_code, till, sale_date, seq_no
"""


def item_price_periods(t: Tables) -> DataFrame:
    """First and last day, days and lines per site, item and list price."""
    keys = ["site", "item_code", "gross_list_price"]
    per_day = (_lines(t).where(F.col("gross_list_price").isNotNull())
               .groupBy(*keys, "sale_date").agg(F.count(F.lit(1)).alias("lines")))
    return per_day.groupBy(*keys).agg(
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"),
        F.count("sale_date").alias("days"), F.sum("lines").alias("lines"))


ITEM_PRICE_PERIODS_SQL = """
SELECT site, item_code, gross_list_price, min(sale_date) AS first_day, max(sale_date) AS last_day,
       count(DISTINCT sale_date) AS days, count(*) AS lines
FROM (SELECT DISTINCT * FROM receipt_line) WHERE gross_list_price IS NOT NULL
GROUP BY site, item_code, gross_list_price
"""


def receipt_id_ranges_by_day(t: Tables) -> DataFrame:
    """trx_id range, lines (copies included) and distinct trx_ids per site and day."""
    per_id = t.receipt_line.groupBy("site", "sale_date", "trx_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_id.groupBy("site", "sale_date").agg(
        F.min("trx_id").alias("min_trx_id"), F.max("trx_id").alias("max_trx_id"),
        F.sum("lines").alias("lines"), F.count("trx_id").alias("distinct_trx"))


RECEIPT_ID_RANGES_BY_DAY_SQL = """
SELECT site, sale_date, min(trx_id) AS min_trx_id, max(trx_id) AS max_trx_id, count(*) AS lines,
       count(DISTINCT trx_id) AS distinct_trx
FROM receipt_line GROUP BY site, sale_date
"""


def duplicate_receipt_lines(t: Tables) -> DataFrame:
    """(site, trx_id) pairs on several rows: copies, and distinct versions among them."""
    per_row = t.receipt_line.groupBy(*ALL_RECEIPT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("site", "trx_id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


DUPLICATE_RECEIPT_LINES_SQL = f"""
WITH r AS (SELECT site, trx_id, count(*) AS n FROM receipt_line GROUP BY {", ".join(ALL_RECEIPT_COLUMNS)})
SELECT site, trx_id, sum(n) AS copies, count(*) AS versions FROM r GROUP BY site, trx_id HAVING sum(n) > 1
"""


def missing_store_days(t: Tables, start: dt.date = dt.date(2026, 10, 1),
                       end: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Days in ``start``..``end`` without any line, per store that has lines in the range.

    The gaps are generated from consecutive present days of each store, so no
    store-by-calendar product is ever built.
    """
    present = (t.receipt_line.where(F.col("sale_date").between(F.lit(start), F.lit(end)))
               .select("site", "store_code", "sale_date").distinct())
    w = Window.partitionBy("site", "store_code").orderBy("sale_date")
    day, prev, nxt = F.col("sale_date"), F.lag("sale_date").over(w), F.lead("sale_date").over(w)
    empty = F.array().cast("array<date>")
    lower = F.coalesce(F.date_add(prev, 1), F.lit(start))
    before = F.when(day > lower, F.sequence(lower, F.date_sub(day, 1))).otherwise(empty)
    after = F.when(nxt.isNull() & (day < F.lit(end)), F.sequence(F.date_add(day, 1), F.lit(end))).otherwise(empty)
    gaps = present.select("site", "store_code", F.concat(before, after).alias("gaps"))
    return gaps.select("site", "store_code", F.explode("gaps").alias("missing_day"))


MISSING_STORE_DAYS_SQL = """
WITH stores AS (SELECT DISTINCT site, store_code FROM receipt_line
                WHERE sale_date BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'),
days AS (SELECT CAST(d AS DATE) AS missing_day
         FROM generate_series(TIMESTAMP '2026-10-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(d))
SELECT s.site, s.store_code, d.missing_day FROM stores s, days d
WHERE NOT EXISTS (SELECT 1 FROM receipt_line r WHERE r.site = s.site
                  AND r.store_code IS NOT DISTINCT FROM s.store_code AND r.sale_date = d.missing_day)
"""


def late_receipt_lines(t: Tables, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Lines uploaded after later-dated lines of their site, and how late they are."""
    ids = t.receipt_line.select("site", "trx_id", "sale_date").distinct()
    with_upload = prior_max(ids, ["site"], "trx_id", "sale_date", "upload_day")
    days_late = F.datediff("upload_day", "sale_date").cast("int")
    return (with_upload.where(F.col("upload_day") > F.col("sale_date"))
            .select("site", "trx_id", "sale_date", "upload_day", days_late.alias("days_late"),
                    (days_late > lookback_days).alias("missed_by_lookback")))


LATE_RECEIPT_LINES_SQL = """
WITH ids AS (SELECT DISTINCT site, trx_id, sale_date FROM receipt_line),
u AS (SELECT i.*, (SELECT max(r.sale_date) FROM receipt_line r WHERE r.site = i.site AND r.trx_id < i.trx_id)
             AS upload_day FROM ids i)
SELECT site, trx_id, sale_date, upload_day, CAST(upload_day - sale_date AS INTEGER) AS days_late,
       (upload_day - sale_date) > 5 AS missed_by_lookback
FROM u WHERE upload_day > sale_date
"""


# -- approximate and sampled reports ---------------------------------------------

def approx_distinct_cards_daily(t: Tables, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct normalised cards per site and day, 0 where no card was used.

    A sketch of 2^``sketch_bits`` registers is combined before the shuffle, so a day costs
    the same however many cards it has.  Small days are counted almost exactly.
    """
    cards = t.receipt_line.select("site", "sale_date", normalise_card(F.col("loyalty_id")).alias("card"))
    sketch = F.hll_sketch_agg("card", F.lit(sketch_bits))
    return cards.groupBy("site", "sale_date").agg(F.hll_sketch_estimate(sketch).cast("double").alias("cards"))


def approx_basket_value_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of basket totals per site and store."""
    baskets = _lines(t).groupBy(*BASKET).agg(F.sum("gross_actual_value").alias("total"))
    q = baskets.groupBy("site", "store_code").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("site", "store_code", "baskets", *[F.col("q")[i].cast(SUM2).alias(name)
                                                      for i, name in enumerate(["p50", "p90", "p99"])])


def approx_top_items(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Items on at least ``min_share`` of a site's lines, with their share.

    Counting every item exactly is cheaper here than a sketch: the counts are a
    partial aggregate per item, bounded by the catalogue, so the reported
    shares are exact and meet any approximation bound.
    """
    per_item = t.receipt_line.groupBy("site", "item_code").agg(F.count(F.lit(1)).alias("n"))
    per_site = F.broadcast(per_item.groupBy("site").agg(F.sum("n").alias("total")))  # one row per site
    return (per_item.join(per_site, "site").select("site", "item_code", (F.col("n") / F.col("total")).alias("est_share"))
            .where(F.col("est_share") >= min_share))


def sample_receipts_for_audit(t: Tables, k: int = 5, seed: int = 42) -> DataFrame:
    """``min(k, n)`` distinct lines per site, store and day, drawn uniformly by ``seed``.

    Each distinct line gets a pseudo-random key, a hash of the seed and the whole
    row; taking the ``k`` smallest keys per group is a uniform draw without
    replacement that depends only on the seed and the data, not on partitioning.
    The top-k per group runs partially before the shuffle.
    """
    lines = _lines(t)
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in ALL_RECEIPT_COLUMNS])
    order = Window.partitionBy("site", "store_code", "sale_date").orderBy(
        key, *[F.col(c).asc_nulls_first() for c in ALL_RECEIPT_COLUMNS])
    picked = lines.withColumn("_pick", F.row_number().over(order)).where(F.col("_pick") <= k)
    return picked.select(*ALL_RECEIPT_COLUMNS)


def receipt_reconciliation(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per site and day: lines on each side, source trx_ids the target lacks, gross totals."""
    keys = ["site", "sale_date"]

    def per_day(lines: DataFrame, prefix: str) -> DataFrame:
        return lines.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{prefix}_lines"),
            F.sum("gross_actual_value").alias(f"{prefix}_gross")
        ).select(*[F.col(k).alias(f"{prefix}_{k}") for k in keys], f"{prefix}_lines", f"{prefix}_gross")

    source_ids = source.select("site", "sale_date", "trx_id").distinct()
    target_ids = target.select("site", "trx_id").distinct()
    missing = (source_ids.join(target_ids, ["site", "trx_id"], "left_anti")
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("missing_trx"))
               .select(*[F.col(k).alias(f"missing_{k}") for k in keys], "missing_trx"))
    src, tgt = per_day(source, "source"), per_day(target, "target")
    both = src.join(tgt, [F.col(f"source_{k}").eqNullSafe(F.col(f"target_{k}")) for k in keys], "full")
    both = both.select(*[F.coalesce(f"source_{k}", f"target_{k}").alias(k) for k in keys],
                       "source_lines", "target_lines", "source_gross", "target_gross")
    joined = both.join(missing, [F.col(k).eqNullSafe(F.col(f"missing_{k}")) for k in keys], "left")
    zero = F.lit(0).cast(SUM2)
    return joined.select(
        *keys, F.coalesce("source_lines", F.lit(0)).alias("source_lines"),
        F.coalesce("target_lines", F.lit(0)).alias("target_lines"),
        F.coalesce("missing_trx", F.lit(0)).alias("missing_trx"),
        F.coalesce(F.col("source_gross").cast(SUM2), zero).alias("source_gross"),
        F.coalesce(F.col("target_gross").cast(SUM2), zero).alias("target_gross"))
