"""Receipt lines are checked before they reach the reporting targets; what fails waits in quarantine."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.operators.joins import fits
from marksync.plans.repairs import TARGET_OF
from marksync.schemas import ALL_RECEIPT_COLUMNS, RECEIPT_COLUMNS, RECEIPT_LINE
from marksync.session import run_folder
from marksync.sources.tables import SITES, Tables
from marksync.sources.targets import Target

QUARANTINE = T.StructType([*RECEIPT_LINE.fields, T.StructField("reason", T.StringType())])


def _is_blank(text: str) -> Column:
    return F.coalesce(F.trim(text) == "", F.lit(True))


def with_reasons(t: Tables, lines: DataFrame) -> DataFrame:
    """Add ``reason``, the first check that each of the distinct ``lines`` fails; NULL if it passes all."""
    versions = (lines.groupBy("site", "trx_id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1"))
    known = t.product.select(F.rtrim("code").alias("item")).where("item IS NOT NULL").distinct().withColumn("known", F.lit(True))
    known = F.broadcast(known) if fits(t.product.select("code")) else known
    off = F.abs(F.col("gross_actual_value") - F.col("gross_actual_price") * F.col("quantity"))
    reason = (F.when(~F.coalesce(F.col("site").isin(*SITES), F.lit(False)), "unknown_site")
              .when(_is_blank("store_code") | F.col("sale_date").isNull() | _is_blank("item_code"), "missing")
              .when(F.col("versions").isNotNull(), "conflict")
              .when(F.col("known").isNull(), "unknown_item")
              .when(off > F.lit(0.01).cast("decimal(3,2)"), "wrong_value"))
    return (lines.join(versions, ["site", "trx_id"], "left").join(known, F.rtrim("item_code") == F.col("item"), "left")
            .select(*lines.columns, reason.alias("reason")))


def load_checked_receipts(t: Tables, targets: Mapping[str, Target], quarantine: Target) -> DataFrame:
    """Append lines that pass every check to their site's target, keep the others, and return these.

    Each run checks the source's lines and the quarantined ones that no target holds yet, so a
    line leaves the quarantine once its product has arrived.  A line is appended once, also
    if an earlier run was stopped halfway.  A new version of a loaded line is a conflict.
    """
    held = [targets[TARGET_OF[site]].read().withColumn("site", F.lit(site)) for site in SITES]
    loaded = functools.reduce(DataFrame.unionByName, held).select(*ALL_RECEIPT_COLUMNS)
    waiting = t.receipt_line.select(*ALL_RECEIPT_COLUMNS).union(quarantine.read().select(*ALL_RECEIPT_COLUMNS))
    lines = (waiting.withColumn("loaded", F.lit(False)).union(loaded.withColumn("loaded", F.lit(True)))
             .groupBy(*ALL_RECEIPT_COLUMNS).agg(F.max("loaded").alias("loaded")))
    # The outcome is written before any target changes, because it was computed from them.
    path = run_folder(t.spark, "checked-receipts")
    with_reasons(t, lines).where("NOT loaded").drop("loaded").write.parquet(path)
    checked = t.spark.read.schema(QUARANTINE).parquet(path)
    for site in SITES:
        passed = checked.where((F.col("site") == site) & F.col("reason").isNull())
        if not passed.isEmpty():
            targets[TARGET_OF[site]].append(passed.select(*RECEIPT_COLUMNS))
    failed, before = checked.where("reason IS NOT NULL"), quarantine.read()
    if not (failed.exceptAll(before).isEmpty() and before.exceptAll(failed).isEmpty()):
        quarantine.replace(failed)
    return quarantine.read()


QUARANTINED_RECEIPTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM receipt_line),
k AS (SELECT site, trx_id FROM d GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT *, CASE
    WHEN site IS NULL OR site NOT IN ('main', 'tobacco') THEN 'unknown_site'
    WHEN coalesce(trim(store_code), '') = '' OR sale_date IS NULL OR coalesce(trim(item_code), '') = '' THEN 'missing'
    WHEN EXISTS (SELECT 1 FROM k WHERE k.site = d.site AND k.trx_id = d.trx_id) THEN 'conflict'
    WHEN rtrim(item_code) NOT IN (SELECT rtrim(code) FROM product WHERE code IS NOT NULL) THEN 'unknown_item'
    WHEN abs(gross_actual_value - gross_actual_price * quantity) > 0.01 THEN 'wrong_value' END AS reason FROM d)
SELECT {", ".join(ALL_RECEIPT_COLUMNS)}, reason FROM r WHERE reason IS NOT NULL
"""
