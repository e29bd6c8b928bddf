"""Jobs around stages and targets: CSV round trips, positional loads, rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.operators.keys import append_new_keys, distinct_rows
from marksync.schemas import CATEGORY, STOCK_DOC
from marksync.session import run_folder
from marksync.sources.stage import publish_kept, read_csv_stage, write_csv_stage
from marksync.sources.tables import Tables
from marksync.sources.targets import Target


def csv_roundtrip(spark: SparkSession, batch: DataFrame, folder: str, header: bool = False) -> DataFrame:
    """Write ``batch`` as a CSV stage in ``folder`` and read it back with its own schema."""
    write_csv_stage(batch, folder, header=header)
    return read_csv_stage(spark, folder, batch.schema, header=header)


def stage_roundtrip(spark: SparkSession, t: Tables) -> DataFrame:
    """Every stock document through a headerless CSV stage and back."""
    docs = t.stock_doc.select(*STOCK_DOC.fieldNames())
    return csv_roundtrip(spark, docs, f"{run_folder(spark, 'stage-roundtrip')}/stock_doc.csv")


def stage_header_flag(spark: SparkSession, t: Tables) -> DataFrame:
    """Every category through CSV stages with and without a header line."""
    cats = t.category.select(*CATEGORY.fieldNames())
    root = run_folder(spark, "stage-header")
    with_header = csv_roundtrip(spark, cats, f"{root}/with_header.csv", header=True)
    without = csv_roundtrip(spark, cats, f"{root}/without_header.csv", header=False)
    return (with_header.select(F.lit("with_header").alias("copy"), "*")
            .unionByName(without.select(F.lit("without_header").alias("copy"), "*")))


def dedupe_target(target: Target) -> DataFrame:
    """Rewrite a receipt target so each distinct row appears once; publish atomically.

    Rows sharing a trx_id but differing anywhere all stay.  Running it again
    writes an identical version.
    """
    target.replace(distinct_rows(target.read()))
    return target.read()


def append_missing_keys(batch: DataFrame, target: Target, keys: list[str]) -> DataFrame:
    """Append batch rows whose key the target lacks, one per key; return the rows appended."""
    _, stage = publish_kept(append_new_keys(batch, target.read(), keys), target)
    return stage.read(target.spark, target.schema)
