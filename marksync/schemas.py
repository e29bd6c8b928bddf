"""Declared schemas of the source tables and of the reporting targets.

Schemas are never inferred: every read applies one of these, so a type drift in
the source fails fast instead of silently changing a target.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(18, 3)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CODE_LIST = _struct(
    ("list_name", T.StringType()),
    ("id", T.LongType()),
    ("code", T.StringType()),
    ("name", T.StringType()),
    ("ref_id", T.LongType()),
)

PRODUCT = _struct(
    ("id", T.LongType()),
    ("code", T.StringType()),
    ("name", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

PRODUCT_ATTR = _struct(("product_id", T.LongType()), ("tax_class_id", T.LongType()))

PRODUCT_UNIT = _struct(
    ("id", T.LongType()),
    ("product_id", T.LongType()),
    ("unit_id", T.LongType()),
    ("link_type", T.IntegerType()),
    ("pack_size", QUANTITY),
)

PRODUCT_CODE = _struct(
    ("product_unit_id", T.LongType()),
    ("code_type_id", T.LongType()),
    ("code", T.StringType()),
)

PRODUCT_BAN = _struct(
    ("id", T.LongType()),
    ("product_id", T.LongType()),
    ("rule_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
)

CATEGORY = _struct(
    ("id", T.LongType()),
    ("code", T.StringType()),
    ("name", T.StringType()),
    ("level", T.IntegerType()),
)

CATEGORY_PRODUCT = _struct(
    ("id", T.LongType()),
    ("category_id", T.LongType()),
    ("product_id", T.LongType()),
)

# The till line as the source lists it: 21 columns in load order, then the site.
RECEIPT_FIELDS: list[tuple[str, T.DataType]] = [
    ("trx_id", T.LongType()),
    ("store_code", T.StringType()),
    ("till", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("seq_no", T.LongType()),
    ("item_code", T.StringType()),
    ("quantity", QUANTITY),
    ("unit_code", T.StringType()),
    ("vat_code", T.StringType()),
    ("vat_pct", T.IntegerType()),
    ("book_price", MONEY),
    ("book_value", MONEY),
    ("gross_list_price", MONEY),
    ("gross_list_value", MONEY),
    ("net_list_value", MONEY),
    ("gross_actual_price", MONEY),
    ("gross_actual_value", MONEY),
    ("net_actual_value", MONEY),
    ("net_discount", MONEY),
    ("gross_discount", MONEY),
    ("loyalty_id", T.StringType()),
]
RECEIPT_LINE = _struct(*RECEIPT_FIELDS, ("site", T.StringType()))
RECEIPT_COLUMNS = [name for name, _ in RECEIPT_FIELDS]
RECEIPT_TARGET = _struct(*RECEIPT_FIELDS)
ALL_RECEIPT_COLUMNS = RECEIPT_COLUMNS + ["site"]

STOCK_DOC = _struct(
    ("id", T.LongType()),
    ("doc_ts", T.TimestampNTZType()),
    ("store_code", T.StringType()),
    ("doc_type_id", T.LongType()),
    ("doc_no", T.StringType()),
    ("note", T.StringType()),
)

STOCK_LINE = _struct(
    ("id", T.LongType()),
    ("doc_id", T.LongType()),
    ("product_id", T.LongType()),
    ("movement_code", T.StringType()),
    ("quantity", QUANTITY),
)

LINE_VALUE = _struct(
    ("line_id", T.LongType()),
    ("value_type_id", T.LongType()),
    ("value", MONEY),
)

CATEGORY_PARENT = _struct(
    ("category_id", T.LongType()),
    ("parent_id", T.LongType()),
)

RECEIPT_UPLOAD = _struct(
    ("trx_id", T.LongType()),
    ("site", T.StringType()),
    ("uploaded_at", T.TimestampNTZType()),
)

BACKFILL_REQUEST = _struct(
    ("id", T.LongType()),
    ("site", T.StringType()),
    ("start_text", T.StringType()),
    ("end_text", T.StringType()),
    ("requested_at", T.TimestampNTZType()),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "code_list": CODE_LIST,
    "product": PRODUCT,
    "product_attr": PRODUCT_ATTR,
    "product_unit": PRODUCT_UNIT,
    "product_code": PRODUCT_CODE,
    "product_ban": PRODUCT_BAN,
    "category": CATEGORY,
    "category_product": CATEGORY_PRODUCT,
    "receipt_line": RECEIPT_LINE,
    "stock_doc": STOCK_DOC,
    "stock_line": STOCK_LINE,
    "line_value": LINE_VALUE,
    "category_parent": CATEGORY_PARENT,
    "receipt_upload": RECEIPT_UPLOAD,
    "backfill_request": BACKFILL_REQUEST,
}

# Reporting targets, columns in load order.
PRODUCTS = _struct(
    ("product_id", T.LongType()),
    ("code", T.StringType()),
    ("name", T.StringType()),
    ("unit_code", T.StringType()),
    ("vat_id", T.LongType()),
)
BARCODES = _struct(
    ("product_id", T.LongType()),
    ("product_unit_id", T.LongType()),
    ("barcode", T.StringType()),
)
ALT_CODES = _struct(("product_id", T.LongType()), ("alt_code", T.StringType()))
PRODUCT_BANS = _struct(
    ("ban_id", T.LongType()),
    ("product_id", T.LongType()),
    ("rule_id", T.LongType()),
    ("rule_name", T.StringType()),
)
CATEGORIES = CATEGORY
CATEGORY_PRODUCTS = CATEGORY_PRODUCT
MOVEMENT_DAILY = _struct(
    ("id", T.LongType()),
    ("day", T.DateType()),
    ("store_code", T.StringType()),
    ("book_value", T.DecimalType(28, 2)),
    ("movement_code", T.StringType()),
)
PRODUCTION_DAILY = _struct(
    ("id", T.LongType()),
    ("day", T.DateType()),
    ("gross_value", T.DecimalType(28, 2)),
    ("net_value", T.DecimalType(28, 2)),
    ("net_book_value", T.DecimalType(28, 2)),
    ("quantity", T.DecimalType(28, 3)),
)

TARGET_SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "barcodes": BARCODES,
    "alt_codes": ALT_CODES,
    "product_bans": PRODUCT_BANS,
    "categories": CATEGORIES,
    "category_products": CATEGORY_PRODUCTS,
    "receipts": RECEIPT_TARGET,
    "tobacco_receipts": RECEIPT_TARGET,
    "movement_daily": MOVEMENT_DAILY,
    "production_daily": PRODUCTION_DAILY,
}
STORE_SALES_DAILY = _struct(
    ("site", T.StringType()),
    ("store_code", T.StringType()),
    ("sale_date", T.DateType()),
    ("lines", T.LongType()),
    ("gross_value", T.DecimalType(28, 2)),
    ("net_value", T.DecimalType(28, 2)),
)
