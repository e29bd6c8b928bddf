"""The ten reporting feeds.

Each feed is a function from source tables and already-read marks to the batch
of rows its target is missing.  Marks are plain Python values read before any
extract (see ``plans.sync``), so every bound below is a literal that Catalyst
folds and pushes into the parquet scans.

=================  =====================================================
feed               rows appended
=================  =====================================================
products           new products with their base unit code and VAT id
barcodes           barcodes (code type 3) of new product units
alt_codes          alternate codes (code type 10) over the barcode range
product_bans       new sales bans with the ban rule's name
categories         new categories of all levels, up to the newest leaf
category_products  new product-to-category links
receipts           new main-site till lines of the six-day lookback window
tobacco_receipts   the same for the tobacco kiosks, with their own mark
movement_daily     book value of movements 103 and 114 per day and store
production_daily   four production measures per closed day
=================  =====================================================

The ``*_compat`` variants keep the legacy selection rules where they differ:
the skipped window minimum, the midnight and 23:59:59 end bounds, and alternate
codes without a mark of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.functions.dates import day_start, in_half_open, lookback_window
from marksync.operators.increments import (backfill_window, closed_day_increment, id_increment,
                                           lookback_increment)
from marksync.operators.keys import consecutive_ids
from marksync.operators.marks import latest_id, window_id_bounds
from marksync.operators.pruning import within_range_of
from marksync.schemas import RECEIPT_COLUMNS
from marksync.sources.tables import Tables

# Business constants of the source system.
BASE_UNIT_LINK = 1  # product_unit.link_type of a product's base unit
BARCODE_TYPE = 3  # product_code.code_type_id of an EAN barcode
ALT_CODE_TYPE = 10  # product_code.code_type_id of an alternate code
LEAF_LEVEL = 5  # category.level of a leaf category
NET_BOOK, NET, GROSS = 17, 18, 19  # value_type ids of line values
GRILL_MOVEMENTS = ("103", "114")  # movement codes of grill-counter purchases
PRODUCTION_RECEIPT, PRODUCTION_ISSUE = "BEVGYAR", "KIADGYAR"  # doc_type codes

DEFAULT_AS_OF = dt.date(2027, 1, 1)
DEFAULT_LAST_DAY = dt.date(2026, 9, 30)


def _floor_mark(mark: int | None) -> int:
    """An empty target has mark 0, so ids of 0 or less never load."""
    return max(int(mark or 0), 0)


# -- master data --------------------------------------------------------------

def products_source_mark(t: Tables) -> int | None:
    return t.max_of("product", "id")


def products(t: Tables, mark: int = 0, hi: int | None = None) -> DataFrame:
    """New products, once per attribute row and base unit that both resolve."""
    hi = products_source_mark(t) if hi is None else hi
    new = id_increment(t.product, "id", _floor_mark(mark), hi).select(
        F.col("id").alias("product_id"), "code", "name")
    attrs = t.product_attr.select("product_id", "tax_class_id")
    vat = t.codes("tax_class").select(
        F.col("id").alias("tax_class_id"), F.col("ref_id").alias("vat_id"))
    units = t.product_unit.where(F.col("link_type") == BASE_UNIT_LINK).select("product_id", "unit_id")
    unit_codes = t.codes("unit").select(
        F.col("id").alias("unit_id"), F.col("code").alias("unit_code"))
    return (new.join(attrs, "product_id").join(vat, "tax_class_id")
            .join(units, "product_id").join(unit_codes, "unit_id")
            .select("product_id", "code", "name", "unit_code", "vat_id"))


def units_source_mark(t: Tables) -> int | None:
    """Highest product_unit id whose product exists."""
    known = t.product.select(F.col("id").alias("product_id"))
    return latest_id(t.product_unit.join(known, "product_id", "left_semi"), "id")


def unit_codes(t: Tables, mark: int, hi: int | None,
               code_types: tuple[int, ...] = (BARCODE_TYPE, ALT_CODE_TYPE)) -> DataFrame:
    """Codes of the given types on product units above ``mark`` whose product exists.

    Barcodes and alternate codes share one unit range; a sync run extracts both
    types with one join and lets each feed keep its own type.
    """
    known = t.product.select(F.col("id").alias("product_id"))
    units = (id_increment(t.product_unit, "id", _floor_mark(mark), hi)
             .join(known, "product_id", "left_semi")
             .select(F.col("id").alias("product_unit_id"), "product_id"))
    codes = (t.product_code.where(F.col("code_type_id").isin(*code_types))
             .select("product_unit_id", "code_type_id", "code"))
    return units.join(codes, "product_unit_id")


def _codes_of(t: Tables, mark: int, hi: int | None, code_type: int, shared: DataFrame | None) -> DataFrame:
    codes = shared if shared is not None else unit_codes(t, mark, hi, (code_type,))
    return codes.where(F.col("code_type_id") == code_type)


def barcodes(t: Tables, mark: int = 0, hi: int | None = None, loaded: DataFrame | None = None,
             shared: DataFrame | None = None) -> DataFrame:
    """Distinct (unit, barcode) pairs of units above the barcode mark, text exact."""
    hi = units_source_mark(t) if hi is None and shared is None else hi
    rows = (_codes_of(t, mark, hi, BARCODE_TYPE, shared)
            .select("product_id", "product_unit_id", F.col("code").alias("barcode"))
            .dropDuplicates(["product_unit_id", "barcode"]))
    if loaded is not None:
        # Only loaded rows above the mark could match; none exist by definition of
        # the mark, and the range filter keeps this check to row-group statistics.
        recent = loaded.where(F.col("product_unit_id") > F.lit(_floor_mark(mark)))
        rows = rows.join(recent.select("product_unit_id", "barcode"), ["product_unit_id", "barcode"], "left_anti")
    return rows


def alt_codes(t: Tables, mark: int = 0, hi: int | None = None, loaded: DataFrame | None = None,
              shared: DataFrame | None = None) -> DataFrame:
    """Distinct alternate codes over the barcode range that are not loaded yet."""
    hi = units_source_mark(t) if hi is None and shared is None else hi
    rows = (_codes_of(t, mark, hi, ALT_CODE_TYPE, shared)
            .select("product_id", F.col("code").alias("alt_code")).distinct())
    if loaded is not None:
        rows = rows.join(loaded.select("product_id", "alt_code"), ["product_id", "alt_code"], "left_anti")
    return rows


def alt_codes_compat(t: Tables, mark: int = 0, hi: int | None = None) -> DataFrame:
    """Every matching alternate-code row above the barcode mark, repeats included."""
    hi = units_source_mark(t) if hi is None else hi
    return _codes_of(t, mark, hi, ALT_CODE_TYPE, None).select("product_id", F.col("code").alias("alt_code"))


def bans_source_mark(t: Tables) -> int | None:
    return t.max_of("product_ban", "id")


def product_bans(t: Tables, mark: int = 0, hi: int | None = None) -> DataFrame:
    """New bans whose rule exists, with the rule's name."""
    hi = bans_source_mark(t) if hi is None else hi
    rules = t.codes("ban_rule").select(
        F.col("id").alias("rule_id"), F.col("name").alias("rule_name"))
    return (id_increment(t.product_ban, "id", _floor_mark(mark), hi)
            .join(rules, "rule_id")
            .select(F.col("id").alias("ban_id"), "product_id", "rule_id", "rule_name"))


def categories_source_mark(t: Tables) -> int | None:
    """Newest leaf category: the upper bound for categories of every level."""
    return latest_id(t.category, "id", F.col("level") == LEAF_LEVEL)


def categories(t: Tables, mark: int = 0, hi: int | None = None) -> DataFrame:
    hi = categories_source_mark(t) if hi is None else hi
    return id_increment(t.category, "id", _floor_mark(mark), hi).select("id", "code", "name", "level")


def category_links_source_mark(t: Tables) -> int | None:
    return t.max_of("category_product", "id")


def category_products(t: Tables, mark: int = 0, hi: int | None = None) -> DataFrame:
    hi = category_links_source_mark(t) if hi is None else hi
    return id_increment(t.category_product, "id", _floor_mark(mark), hi).select("id", "category_id", "product_id")


# -- receipt lines --------------------------------------------------------------

def receipt_window_bounds(t: Tables, site: str, start: dt.date, end: dt.date) -> tuple[int | None, int | None]:
    return window_id_bounds(t.site(site), "trx_id", "sale_date", start, end)


def receipts(t: Tables, site: str = "main", as_of: dt.date = DEFAULT_AS_OF, mark: int = 0,
             bounds: tuple[int | None, int | None] | None = None, compat: bool = False) -> DataFrame:
    """New till lines of one site inside the six-day lookback window.

    ``bounds`` are the window's lowest and highest trx_id as probed before the
    extract.  With ``compat`` the window's lowest id is skipped when it lies
    above the mark.
    """
    start, end = lookback_window(as_of)
    lo, hi = receipt_window_bounds(t, site, start, end) if bounds is None else bounds
    if hi is None:
        return t.site(site).select(*RECEIPT_COLUMNS).limit(0)
    batch = lookback_increment(t.site(site), "trx_id", "sale_date", start, end,
                               _floor_mark(mark), hi, lo, skip_window_min=compat)
    return batch.select(*RECEIPT_COLUMNS)


def backfill_receipts(t: Tables, site: str, start: dt.date, end: dt.date, loaded: DataFrame,
                      bounds: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Lines of one site dated ``start`` through ``end`` whose trx_id the target lacks.

    ``bounds`` (the lowest and highest trx_id dated in the range, as probed) cut
    the target to that id range, so only its matching row groups are read.
    """
    if bounds is not None:
        lo, hi = bounds
        if lo is None:
            return t.site(site).select(*RECEIPT_COLUMNS).limit(0)
        loaded = loaded.where(F.col("trx_id").between(F.lit(lo), F.lit(hi)))
    return backfill_window(t.site(site).select(*RECEIPT_COLUMNS), loaded, "trx_id", "sale_date", start, end)


def backfill_receipts_compat(t: Tables, site: str, start: dt.date, end: dt.date, mark: int) -> DataFrame:
    """A dated backfill under the legacy rule: above the target's mark only."""
    lo, hi = receipt_window_bounds(t, site, start, end)
    if hi is None:
        return t.site(site).select(*RECEIPT_COLUMNS).limit(0)
    return (lookback_increment(t.site(site), "trx_id", "sale_date", start, end,
                               _floor_mark(mark), hi, lo, skip_window_min=True)
            .select(*RECEIPT_COLUMNS))


# -- daily rollups of stock documents -----------------------------------------

def _documents(t: Tables, last_day: dt.date | None, as_of: dt.date, compat_end: dt.datetime | None) -> DataFrame:
    """Documents of the closed days after ``last_day``; with ``compat_end``, through that instant."""
    if compat_end is None:
        return closed_day_increment(t.stock_doc, "doc_ts", last_day, as_of)
    start = day_start(last_day + dt.timedelta(days=1)) if last_day else None
    ts = F.col("doc_ts")
    window = (ts <= F.lit(compat_end)) & (ts >= F.lit(start) if start is not None else F.lit(True))
    return t.stock_doc.where(window)


def _lines_and_values(t: Tables, docs: DataFrame, line_filter=None, value_filter=None,
                      prune: bool = True) -> DataFrame:
    """Documents joined to their lines and line values (inner joins)."""
    lines = t.stock_line if line_filter is None else t.stock_line.where(line_filter)
    values = t.line_value if value_filter is None else t.line_value.where(value_filter)
    docs = docs.select(F.col("id").alias("doc_id"), "doc_ts", "store_code", "doc_type_id")
    if prune:
        lines = within_range_of(lines, "doc_id", docs, "doc_id")
    joined_lines = docs.join(lines.select(F.col("id").alias("line_id"), "doc_id", "movement_code", "quantity"),
                             "doc_id")
    if prune:
        values = within_range_of(values, "line_id", joined_lines, "line_id")
    return joined_lines.join(values.select("line_id", "value_type_id", "value"), "line_id")


def movement_daily(t: Tables, as_of: dt.date = DEFAULT_AS_OF, last_day: dt.date | None = DEFAULT_LAST_DAY,
                   id_mark: int = 0, compat: bool = False, prune: bool = True) -> DataFrame:
    """Net book value of grill-counter movements per closed day, store and movement.

    With ``compat`` documents run through midnight of the day before ``as_of``
    inclusive and groups are per raw document timestamp.
    """
    compat_end = day_start(as_of - dt.timedelta(days=1)) if compat else None
    docs = _documents(t, last_day, as_of, compat_end)
    joined = _lines_and_values(t, docs,
                               line_filter=F.col("movement_code").isin(*GRILL_MOVEMENTS),
                               value_filter=F.col("value_type_id") == NET_BOOK, prune=prune)
    keys = ["doc_ts"] if compat else []
    rolled = (joined.groupBy(F.to_date("doc_ts").alias("day"), *keys, "store_code", "movement_code")
              .agg(F.sum("value").alias("book_value")))
    numbered = consecutive_ids(rolled, "id", "day", [*keys, "store_code", "movement_code"], _floor_mark(id_mark))
    return numbered.select("id", "day", "store_code", "book_value", "movement_code")


def production_measures(t: Tables, docs: DataFrame, prune: bool = True) -> DataFrame:
    """The four production measures per day of ``docs`` (no ids)."""
    joined = _lines_and_values(t, docs, prune=prune)
    value_types = t.codes("value_type").select(F.col("id").alias("value_type_id"))
    doc_types = t.codes("doc_type").select(
        F.col("id").alias("doc_type_id"), F.col("code").alias("doc_type"))
    typed = joined.join(value_types, "value_type_id").join(doc_types, "doc_type_id")
    vt, kind = F.col("value_type_id"), F.col("doc_type")

    def measure(value_type: int, doc_type: str, column: str):
        return F.sum(F.when((vt == value_type) & (kind == doc_type), F.col(column)))

    return typed.groupBy(F.to_date("doc_ts").alias("day")).agg(
        measure(GROSS, PRODUCTION_RECEIPT, "value").alias("gross_value"),
        measure(NET, PRODUCTION_RECEIPT, "value").alias("net_value"),
        measure(NET_BOOK, PRODUCTION_ISSUE, "value").alias("net_book_value"),
        measure(NET, PRODUCTION_RECEIPT, "quantity").alias("quantity"),
    )


def production_daily(t: Tables, as_of: dt.date = DEFAULT_AS_OF, last_day: dt.date | None = DEFAULT_LAST_DAY,
                     id_mark: int = 0, compat: bool = False, prune: bool = True) -> DataFrame:
    """Gross, net and net book value and quantity of production per closed day.

    A day with joined rows but no matching value or document type still gives a
    row, with NULL measures, and so still advances the target's last day.  With
    ``compat`` the range ends at 23:59:59 of the day before ``as_of``.
    """
    compat_end = (day_start(as_of) - dt.timedelta(seconds=1)) if compat else None
    rolled = production_measures(t, _documents(t, last_day, as_of, compat_end), prune=prune)
    numbered = consecutive_ids(rolled, "id", "day", [], _floor_mark(id_mark))
    return numbered.select("id", "day", "gross_value", "net_value", "net_book_value", "quantity")


MEASURES = ("gross_value", "net_value", "net_book_value", "quantity")


def production_drift(t: Tables, loaded: DataFrame) -> DataFrame:
    """Days of a production target whose measures differ from a fresh computation.

    Each target day is recomputed over all documents dated on it; a day with no
    source rows recomputes as NULL.  NULL equals NULL.
    """
    days = loaded.select("day").where(F.col("day").isNotNull()).distinct()
    lo, hi = days.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        docs = t.stock_doc.limit(0)
    else:
        docs = t.stock_doc.where(in_half_open(F.col("doc_ts"), day_start(lo), day_start(hi + dt.timedelta(days=1))))
    fresh = production_measures(t, docs).join(days, "day", "left_semi")
    value = T.DecimalType(28, 3)

    def long_form(df: DataFrame, name: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(value).alias(name)) for m in MEASURES])
        return df.select("day", F.inline(pairs))

    mine, theirs = long_form(loaded, "target_value"), long_form(fresh, "source_value")
    compared = mine.join(theirs, ["day", "measure"], "left")
    return (compared.where(~F.col("target_value").eqNullSafe(F.col("source_value")))
            .select("day", "measure", "target_value", "source_value"))


# -- reference SQL of the default runs (mark 0, empty targets, as_of 2027-01-01) --

NEW_PRODUCTS_SQL = """
SELECT p.id AS product_id, p.code, p.name, u.code AS unit_code, tc.ref_id AS vat_id
FROM product p
JOIN product_attr a ON a.product_id = p.id
JOIN code_list tc ON tc.list_name = 'tax_class' AND tc.id = a.tax_class_id
JOIN product_unit pu ON pu.product_id = p.id AND pu.link_type = 1
JOIN code_list u ON u.list_name = 'unit' AND u.id = pu.unit_id
WHERE p.id > 0
"""

_KNOWN_UNITS = """
WITH known AS (SELECT * FROM product_unit WHERE product_id IN (SELECT id FROM product))
"""

NEW_BARCODES_SQL = _KNOWN_UNITS + """
SELECT DISTINCT k.product_id, k.id AS product_unit_id, c.code AS barcode
FROM known k JOIN product_code c ON c.product_unit_id = k.id
WHERE k.id > 0 AND k.id <= (SELECT max(id) FROM known) AND c.code_type_id = 3
"""

NEW_ALT_CODES_SQL = _KNOWN_UNITS + """
SELECT DISTINCT k.product_id, c.code AS alt_code
FROM known k JOIN product_code c ON c.product_unit_id = k.id
WHERE k.id > 0 AND k.id <= (SELECT max(id) FROM known) AND c.code_type_id = 10
"""

ALT_CODE_ROWS_SQL = _KNOWN_UNITS + """
SELECT k.product_id, c.code AS alt_code
FROM known k JOIN product_code c ON c.product_unit_id = k.id
WHERE k.id > 0 AND k.id <= (SELECT max(id) FROM known) AND c.code_type_id = 10
"""

NEW_PRODUCT_BANS_SQL = """
SELECT b.id AS ban_id, b.product_id, b.rule_id, r.name AS rule_name
FROM product_ban b JOIN code_list r ON r.list_name = 'ban_rule' AND r.id = b.rule_id
WHERE b.id > 0
"""

NEW_CATEGORIES_SQL = """
SELECT id, code, name, level FROM category
WHERE id > 0 AND id <= (SELECT max(id) FROM category WHERE level = 5)
"""

NEW_CATEGORY_LINKS_SQL = """
SELECT id, category_id, product_id FROM category_product WHERE id > 0
"""

_RECEIPT_COLS = ", ".join(RECEIPT_COLUMNS)


def _lookback_sql(site: str, compat: bool) -> str:
    window = "sale_date BETWEEN DATE '2026-12-27' AND DATE '2027-01-01'"
    lower = "0"
    if compat:
        lower = (f"(SELECT CASE WHEN min(trx_id) > 0 THEN min(trx_id) ELSE 0 END FROM receipt_line "
                 f"WHERE site = '{site}' AND {window})")
    return f"SELECT {_RECEIPT_COLS} FROM receipt_line WHERE site = '{site}' AND {window} AND trx_id > {lower}"


NEW_MAIN_RECEIPTS_SQL = _lookback_sql("main", compat=False)
NEW_TOBACCO_RECEIPTS_SQL = _lookback_sql("tobacco", compat=False)
NEW_MAIN_RECEIPTS_SKIPPING_WINDOW_MIN_SQL = _lookback_sql("main", compat=True)

_MOVEMENT_JOIN = """
FROM stock_doc d JOIN stock_line l ON l.doc_id = d.id JOIN line_value v ON v.line_id = l.id
WHERE v.value_type_id = 17 AND l.movement_code IN ('103', '114')
"""

MOVEMENT_DAILY_SQL = f"""
WITH g AS (
  SELECT CAST(d.doc_ts AS DATE) AS day, d.store_code, l.movement_code, SUM(v.value) AS book_value
  {_MOVEMENT_JOIN}
    AND d.doc_ts >= TIMESTAMP '2026-10-01 00:00:00' AND d.doc_ts < TIMESTAMP '2027-01-01 00:00:00'
  GROUP BY 1, 2, 3)
SELECT ROW_NUMBER() OVER (ORDER BY day, store_code NULLS FIRST, movement_code NULLS FIRST) AS id,
       day, store_code, book_value, movement_code
FROM g
"""

MOVEMENT_BY_TIMESTAMP_SQL = f"""
WITH g AS (
  SELECT d.doc_ts, CAST(d.doc_ts AS DATE) AS day, d.store_code, l.movement_code, SUM(v.value) AS book_value
  {_MOVEMENT_JOIN}
    AND d.doc_ts >= TIMESTAMP '2026-10-01 00:00:00' AND d.doc_ts <= TIMESTAMP '2026-12-31 00:00:00'
  GROUP BY 1, 2, 3, 4)
SELECT ROW_NUMBER() OVER (ORDER BY day, doc_ts, store_code NULLS FIRST, movement_code NULLS FIRST) AS id,
       day, store_code, book_value, movement_code
FROM g
"""


def _production_sql(end_condition: str) -> str:
    return f"""
WITH j AS (
  SELECT CAST(d.doc_ts AS DATE) AS day, v.value_type_id AS vt, dt.code AS kind, v.value, l.quantity
  FROM stock_doc d JOIN stock_line l ON l.doc_id = d.id JOIN line_value v ON v.line_id = l.id
  JOIN code_list t ON t.list_name = 'value_type' AND t.id = v.value_type_id
  JOIN code_list dt ON dt.list_name = 'doc_type' AND dt.id = d.doc_type_id
  WHERE d.doc_ts >= TIMESTAMP '2026-10-01 00:00:00' AND {end_condition})
SELECT ROW_NUMBER() OVER (ORDER BY day) AS id, day,
  SUM(CASE WHEN vt = 19 AND kind = 'BEVGYAR' THEN value END) AS gross_value,
  SUM(CASE WHEN vt = 18 AND kind = 'BEVGYAR' THEN value END) AS net_value,
  SUM(CASE WHEN vt = 17 AND kind = 'KIADGYAR' THEN value END) AS net_book_value,
  SUM(CASE WHEN vt = 18 AND kind = 'BEVGYAR' THEN quantity END) AS quantity
FROM j GROUP BY day
"""


PRODUCTION_DAILY_SQL = _production_sql("d.doc_ts < TIMESTAMP '2027-01-01 00:00:00'")
PRODUCTION_DAILY_TO_LAST_SECOND_SQL = _production_sql("d.doc_ts <= TIMESTAMP '2026-12-31 23:59:59'")

BACKFILL_OCTOBER_SQL = f"""
SELECT {_RECEIPT_COLS} FROM receipt_line
WHERE site = 'main' AND sale_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'
"""

BACKFILL_OCTOBER_ABOVE_MARK_SQL = f"""
SELECT {_RECEIPT_COLS} FROM receipt_line
WHERE site = 'main' AND sale_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'
  AND trx_id > (SELECT CASE WHEN min(trx_id) > 0 THEN min(trx_id) ELSE 0 END FROM receipt_line
                WHERE site = 'main' AND sale_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31')
"""

PRODUCTION_SINCE_START_SQL = _production_sql("d.doc_ts < TIMESTAMP '2027-01-01 00:00:00'").replace(
    "d.doc_ts >= TIMESTAMP '2026-10-01 00:00:00' AND ", "")
