"""Streaming receipt feed: every arriving line lands in its site's target once.

Files of receipt lines arrive in a landing folder; some may be delivered again
under another name.  The file source's log skips files it has seen, and each
micro-batch keeps one row per (site, trx_id) and appends only keys its site's
target does not hold yet.  The target itself is the de-duplication state, so a
replayed batch, a restart after any stop, or a re-delivered file adds nothing.
The anti-join reads only the batch's trx_id range of the target, which parquet
prunes by row-group statistics.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.operators.keys import append_new_keys
from marksync.schemas import RECEIPT_COLUMNS, RECEIPT_LINE
from marksync.sources.stage import publish, replay_leftovers
from marksync.sources.targets import Target
from marksync.streaming.rollups import run_until_drained

#: Landed files that one micro-batch takes, so that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 64
SITE_TARGETS = {"main": "receipts", "tobacco": "tobacco_receipts"}


def _append_new_lines(targets: Mapping[str, Target]):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each pass reads the batch's files again, only the columns it needs, so no task holds or reads whole cached parts.
        for site, name in SITE_TARGETS.items():
            # A batch stopped between stage and append left its rows in the stage.
            replay_leftovers(targets[name], "trx_id")
            lines = batch.where(F.col("site") == site).select(*RECEIPT_COLUMNS)
            lo, hi = lines.agg(F.min("trx_id"), F.max("trx_id")).first()
            if lo is None:
                continue
            loaded = targets[name].read().where(F.col("trx_id").between(lo, hi))
            publish(append_new_keys(lines, loaded, ["trx_id"]), targets[name])
    return write


def stream_receipts(spark: SparkSession, landing: str, targets: Mapping[str, Target], checkpoint: str,
                    max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Drain the landing folder into both site targets; return their union with the site."""
    reader = spark.readStream.schema(RECEIPT_LINE).option("maxFilesPerTrigger", max_files)
    run_until_drained(reader.parquet(landing), _append_new_lines(targets), checkpoint)
    return loaded_receipts(targets)


def loaded_receipts(targets: Mapping[str, Target]) -> DataFrame:
    parts = [targets[name].read().withColumn("site", F.lit(site)) for site, name in SITE_TARGETS.items()]
    return parts[0].unionByName(parts[1])
