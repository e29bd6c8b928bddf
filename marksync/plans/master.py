"""Reports over product and category master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.operators.marks import latest_id
from marksync.plans import feeds
from marksync.sources.tables import Tables


def categories_waiting(t: Tables) -> DataFrame:
    """Categories above the newest leaf, which the category feed holds back."""
    top = feeds.categories_source_mark(t)
    waiting = t.category if top is None else t.category.where(F.col("id") > F.lit(top))
    return waiting.select("id", "code", "name", "level")


CATEGORIES_WAITING_SQL = """
SELECT id, code, name, level FROM category
WHERE id > coalesce((SELECT max(id) FROM category WHERE level = 5), -9223372036854775808)
   OR (SELECT max(id) FROM category WHERE level = 5) IS NULL
"""


def barcode_conflicts(t: Tables) -> DataFrame:
    """Barcodes on units of more than one product."""
    codes = t.product_code.where(F.col("code_type_id") == feeds.BARCODE_TYPE).select("product_unit_id", "code")
    units = t.product_unit.select(F.col("id").alias("product_unit_id"), "product_id")
    pairs = codes.join(units, "product_unit_id").select("code", "product_id", "product_unit_id").distinct()
    per_product = pairs.groupBy("code", "product_id").agg(F.count("product_unit_id").alias("units"))
    return (per_product.groupBy("code")
            .agg(F.count("product_id").alias("products"), F.sum("units").alias("units"))
            .where(F.col("products") > 1))


BARCODE_CONFLICTS_SQL = """
SELECT c.code, count(DISTINCT u.product_id) AS products, count(DISTINCT c.product_unit_id) AS units
FROM product_code c JOIN product_unit u ON u.id = c.product_unit_id
WHERE c.code_type_id = 3
GROUP BY c.code HAVING count(DISTINCT u.product_id) > 1
"""


def product_feed_coverage(t: Tables) -> DataFrame:
    """Per product: resolvable attribute rows, base units, and the rows the product feed emits."""
    tax = t.codes("tax_class").select(F.col("id").alias("tax_class_id"))
    units = t.codes("unit").select(F.col("id").alias("unit_id"))
    attrs = (t.product_attr.join(tax, "tax_class_id", "left_semi")
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("attr_rows")))
    base = (t.product_unit.where(F.col("link_type") == feeds.BASE_UNIT_LINK).join(units, "unit_id", "left_semi")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("base_units")))
    joined = (t.product.select(F.col("id").alias("product_id"))
              .join(attrs, "product_id", "left").join(base, "product_id", "left")
              .fillna(0, ["attr_rows", "base_units"]))
    rows = F.col("attr_rows") * F.col("base_units")
    status = F.when(rows == 1, "ok").when(rows == 0, "dropped").otherwise("multiplied")
    return joined.select("product_id", "attr_rows", "base_units", rows.alias("feed_rows"), status.alias("status"))


PRODUCT_FEED_COVERAGE_SQL = """
WITH a AS (SELECT product_id, count(*) AS n FROM product_attr
           WHERE tax_class_id IN (SELECT id FROM code_list WHERE list_name = 'tax_class') GROUP BY 1),
u AS (SELECT product_id, count(*) AS n FROM product_unit
      WHERE link_type = 1 AND unit_id IN (SELECT id FROM code_list WHERE list_name = 'unit') GROUP BY 1)
SELECT p.id AS product_id, coalesce(a.n, 0) AS attr_rows, coalesce(u.n, 0) AS base_units,
       coalesce(a.n, 0) * coalesce(u.n, 0) AS feed_rows,
       CASE WHEN coalesce(a.n, 0) * coalesce(u.n, 0) = 1 THEN 'ok'
            WHEN coalesce(a.n, 0) * coalesce(u.n, 0) = 0 THEN 'dropped' ELSE 'multiplied' END AS status
FROM product p LEFT JOIN a ON a.product_id = p.id LEFT JOIN u ON u.product_id = p.id
"""


def _sorted_set(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    return df.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias(alias))


def product_master_snapshot(t: Tables) -> DataFrame:
    """One row per product with its base units, VAT ids, barcodes and categories."""
    unit_codes = t.codes("unit").select(F.col("id").alias("unit_id"), F.col("code").alias("unit_code"))
    base = (t.product_unit.where(F.col("link_type") == feeds.BASE_UNIT_LINK).select("product_id", "unit_id")
            .join(unit_codes, "unit_id"))
    vat = t.codes("tax_class").select(F.col("id").alias("tax_class_id"), F.col("ref_id").alias("vat_id"))
    vats = t.product_attr.join(vat, "tax_class_id")
    codes = t.product_code.where(F.col("code_type_id") == feeds.BARCODE_TYPE).select("product_unit_id", "code")
    barcodes = codes.join(t.product_unit.select(F.col("id").alias("product_unit_id"), "product_id"),
                          "product_unit_id")
    lists = {
        "base_units": (_sorted_set(base, "product_id", "unit_code", "base_units"), T.StringType()),
        "vat_ids": (_sorted_set(vats, "product_id", "vat_id", "vat_ids"), T.LongType()),
        "barcodes": (_sorted_set(barcodes, "product_id", "code", "barcodes"), T.StringType()),
        "category_ids": (_sorted_set(t.category_product, "product_id", "category_id", "category_ids"),
                         T.LongType()),
    }
    out = t.product.select("id", "code", "name")
    for name, (frame, kind) in lists.items():
        out = out.join(frame.withColumnRenamed("product_id", "id"), "id", "left").withColumn(
            name, F.coalesce(F.col(name), F.array().cast(T.ArrayType(kind))))
    return out.select("id", "code", "name", *lists)


PRODUCT_MASTER_SNAPSHOT_SQL = """
WITH b AS (SELECT pu.product_id, list_sort(list_distinct(list(u.code))) AS v
           FROM product_unit pu JOIN code_list u ON u.list_name = 'unit' AND u.id = pu.unit_id
           WHERE pu.link_type = 1 GROUP BY 1),
t AS (SELECT a.product_id, list_sort(list_distinct(list(tc.ref_id))) AS v
      FROM product_attr a JOIN code_list tc ON tc.list_name = 'tax_class' AND tc.id = a.tax_class_id GROUP BY 1),
c AS (SELECT pu.product_id, list_sort(list_distinct(list(pc.code))) AS v
      FROM product_code pc JOIN product_unit pu ON pu.id = pc.product_unit_id WHERE pc.code_type_id = 3 GROUP BY 1),
k AS (SELECT product_id, list_sort(list_distinct(list(category_id))) AS v FROM category_product GROUP BY 1)
SELECT p.id, p.code, p.name, coalesce(b.v, []) AS base_units, coalesce(t.v, []) AS vat_ids,
       coalesce(c.v, []) AS barcodes, coalesce(k.v, []) AS category_ids
FROM product p LEFT JOIN b ON b.product_id = p.id LEFT JOIN t ON t.product_id = p.id
LEFT JOIN c ON c.product_id = p.id LEFT JOIN k ON k.product_id = p.id
"""

# (child table, child column, parent label, parent table or code list, parent column)
REFERENCES = [
    ("product_attr", "product_id", "product", "product", "id"),
    ("product_unit", "product_id", "product", "product", "id"),
    ("product_ban", "product_id", "product", "product", "id"),
    ("category_product", "product_id", "product", "product", "id"),
    ("stock_line", "product_id", "product", "product", "id"),
    ("product_code", "product_unit_id", "product_unit", "product_unit", "id"),
    ("category_product", "category_id", "category", "category", "id"),
    ("stock_line", "doc_id", "stock_doc", "stock_doc", "id"),
    ("line_value", "line_id", "stock_line", "stock_line", "id"),
    ("product_attr", "tax_class_id", "code_list:tax_class", "code_list:tax_class", "id"),
    ("product_unit", "unit_id", "code_list:unit", "code_list:unit", "id"),
    ("product_code", "code_type_id", "code_list:code_type", "code_list:code_type", "id"),
    ("product_ban", "rule_id", "code_list:ban_rule", "code_list:ban_rule", "id"),
    ("line_value", "value_type_id", "code_list:value_type", "code_list:value_type", "id"),
    ("stock_doc", "doc_type_id", "code_list:doc_type", "code_list:doc_type", "id"),
]


def _parent_ids(t: Tables, parent: str, column: str) -> DataFrame:
    if parent.startswith("code_list:"):
        return t.codes(parent.split(":", 1)[1]).select(F.col(column).alias("_ref"))
    return t[parent].select(F.col(column).alias("_ref"))


def orphan_references(t: Tables) -> DataFrame:
    """Per reference the feeds join on: child rows, orphan rows and orphan keys.

    Each child column is first reduced to (value, rows), a partial aggregate, so
    a value carried by a third of the child rows is one row before any join.
    """
    parts = []
    for child, column, label, parent, parent_col in REFERENCES:
        counts = t[child].groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_rows"))
        known = _parent_ids(t, parent, parent_col).distinct().withColumn("_known", F.lit(True))
        orphan = F.col("_ref").isNotNull() & F.col("_known").isNull()
        parts.append(counts.join(known, "_ref", "left").agg(
            F.sum("_rows").alias("child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
            F.count(F.when(orphan, F.lit(1))).alias("orphan_keys"),
        ).select(F.lit(f"{child}.{column}").alias("child"), F.lit(label).alias("parent"),
                 F.coalesce(F.col("child_rows"), F.lit(0)).cast("long").alias("child_rows"),
                 F.col("orphan_rows").cast("long").alias("orphan_rows"), "orphan_keys"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _orphan_sql(child: str, column: str, label: str, parent: str, parent_col: str) -> str:
    if parent.startswith("code_list:"):
        ids = f"SELECT id FROM code_list WHERE list_name = '{parent.split(':', 1)[1]}' AND id IS NOT NULL"
    else:
        ids = f"SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL"
    orphan = f"c.{column} IS NOT NULL AND c.{column} NOT IN ({ids})"
    return (f"SELECT '{child}.{column}' AS child, '{label}' AS parent, count(*) AS child_rows, "
            f"count(*) FILTER (WHERE {orphan}) AS orphan_rows, "
            f"count(DISTINCT c.{column}) FILTER (WHERE {orphan}) AS orphan_keys FROM {child} c")


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*ref) for ref in REFERENCES)


def product_changes(t: Tables, loaded: DataFrame) -> DataFrame:
    """Products whose loaded rows differ from what the product feed now extracts.

    Compares, per product_id, the multiset of (code, name, unit_code, vat_id) in
    the target with the feed's rows from an empty target.  Source rows above the
    target's highest product_id have not been loaded yet and are not reported.
    """
    cols = ["product_id", "code", "name", "unit_code", "vat_id"]
    top = latest_id(loaded, "product_id")
    source = feeds.products(t, mark=0)
    source = source.where(F.col("product_id") <= F.lit(top)) if top is not None else source.limit(0)
    loaded = loaded.select(*cols)
    differing = (loaded.exceptAll(source.select(*cols)).select("product_id")
                 .unionByName(source.select(*cols).exceptAll(loaded).select("product_id")).distinct())
    in_target = loaded.select("product_id").distinct().withColumn("_t", F.lit(True))
    in_source = source.select("product_id").distinct().withColumn("_s", F.lit(True))
    flagged = differing.join(in_target, "product_id", "left").join(in_source, "product_id", "left")
    status = (F.when(F.col("_t") & F.col("_s"), "changed")
              .when(F.col("_t"), "missing_in_source").otherwise("missing_in_target"))
    return flagged.select("product_id", status.alias("status"))
