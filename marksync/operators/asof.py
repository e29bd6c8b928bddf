"""As-of join: the last known value before each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(wanted: DataFrame, known: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """For each (key, day) of ``wanted``, the latest row of ``known`` with an earlier day.

    ``known`` has one row per key and day, so a key's window holds no more rows than there
    are days, however many facts the key has: reduce facts to one value a day first, and join
    them to the result on both columns.  Returns key, day, ``<value>_day`` and value; days
    without an earlier value are left out, as are NULL keys and days.
    """
    days = wanted.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    rows = days.withColumn("is_wanted", F.lit(True)).unionByName(
        known.select(key, day, F.struct(F.col(day).alias("since"), F.col(value).alias("held")).alias("entry")),
        allowMissingColumns=True)
    earlier = Window.partitionBy(key).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(day, F.unix_date(day)).withColumn("last", F.last("entry", ignorenulls=True).over(earlier))
    return rows.where("is_wanted AND last IS NOT NULL").select(
        key, F.date_from_unix_date(day).alias(day), F.col("last.since").alias(f"{value}_day"), F.col("last.held").alias(value))
