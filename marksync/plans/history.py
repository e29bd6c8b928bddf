"""Product history: every version of a product's row with the period in which it held.

The products target only ever gains rows, and a refresh overwrites old values.  The
history keeps both: each load of the full products content closes the rows it no longer
holds and opens those that are new, so the content of any past day can be read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.schemas import TARGET_SCHEMAS
from marksync.sources.targets import Target

CONTENT = TARGET_SCHEMAS["products"].fieldNames()
PRODUCT_HISTORY = T.StructType([*TARGET_SCHEMAS["products"].fields, T.StructField("valid_from", T.DateType()),
                                T.StructField("valid_to", T.DateType())])


def add_load(target: Target, load: DataFrame, day: dt.date) -> int:
    """Bring ``target`` up to the full products content ``load`` of ``day``; returns the rows changed.

    Rows are compared whole, NULL equal to NULL.  A second load of the last day replaces the
    first, so repeating a load changes nothing.  Days before the last change are refused.
    The new history is published as a whole: readers see it before or after the load.
    """
    history = target.read()
    last = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if last and day < last:
        raise ValueError(f"the history already holds changes of {last}, after {day}")
    d = F.lit(day)
    # What an earlier load of this day opened or closed is decided anew.
    is_open = F.col("valid_to").isNull() | (F.col("valid_to") == d)
    known = history.where(is_open).withColumn("loaded", F.lit(False))
    new = load.select(*CONTENT).withColumn("loaded", F.lit(True))
    # Of each content, at most one row is open.
    versions = (known.unionByName(new, allowMissingColumns=True).groupBy(*CONTENT)
                .agg(F.max("loaded").alias("loaded"), F.max("valid_from").alias("was_from"), F.max("valid_to").alias("was_to"))
                .withColumn("held_before", F.coalesce(F.col("was_from") < d, F.lit(False)))
                .withColumn("valid_from", F.when(F.col("held_before"), F.col("was_from")).when(F.col("loaded"), d))
                .withColumn("valid_to", F.when(~F.col("loaded"), d)))
    is_same = F.col("valid_from").eqNullSafe(F.col("was_from")) & F.col("valid_to").eqNullSafe(F.col("was_to"))
    changed = versions.where(~is_same).count()
    if changed:
        kept = versions.where("held_before OR loaded").select(*history.columns)
        target.replace(history.where(~is_open).unionByName(kept))
    return changed


def products_on(target: Target, day: dt.date) -> DataFrame:
    """The distinct products content as loaded last on or before ``day``."""
    d = F.lit(day)
    return target.read().where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") > d))).select(*CONTENT)
