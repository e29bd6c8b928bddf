"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.session import run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the cluster's shared folder and read back.

    This cuts the lineage: an executor lost later costs a file read, not a new
    computation.  Each call takes a folder of its own.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(table: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    """The rows of ``table`` with the highest counts ``n``, ``limit`` at most, and whether these are all.

    Rows are taken by powers of 2 ** (1 / 8) of their counts, all of one power or none, so
    nothing is sorted and only a few hundred sums reach the driver.
    """
    power = F.floor(F.log2(F.col("n") + 1) * 8)
    sizes = sorted(table.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True)
    least, total = None, 0
    for row in sizes:
        total += row["n"]
        if total > limit:
            break
        least = row["power"]
    return table.where(F.lit(False) if least is None else power >= least), total <= limit
