"""Stages: the batch of a feed is written once, appended, then cleared.

Staging fixes a lazily defined batch before the append changes the target it
was computed from, and keeps the rows until the append has succeeded, so a stop
at any point can be recovered without loading a row twice:

* a stage folder without Spark's ``_SUCCESS`` file is incomplete and ignored;
* a complete stage without ``_PUBLISHED`` is a leftover: its rows that the
  target does not hold yet (as a multiset) are appended before marks are read;
* a published stage is done; this run deletes the stage folders it made itself.

Stages are parquet by default.  CSV stages use a lossless dialect: NULL is an
unquoted empty field, an empty string is ``""``, quotes are doubled, white
space is kept, line breaks stay inside quoted fields, and timestamps keep
microseconds.  A CSV stage needs two columns or more: the line of a lone NULL is blank and skipped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.sources import files
from marksync.sources.targets import Target

CSV_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# On read an unquoted empty field is NULL and a quoted one the empty string.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def write_csv_stage(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as comma-separated UTF-8 part files, optionally with a header."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).option("header", header).csv(path)


def read_csv_stage(spark: SparkSession, path: str, schema: T.StructType, header: bool) -> DataFrame:
    """Read a CSV stage with declared types; ``header`` says whether line one is names."""
    # Spark needs a text that stands for NULL; a new random one is no value of the stage.
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
            .option("nullValue", uuid.uuid4().hex).option("header", header).csv(path))


def append_by_position(stage: DataFrame, target: Target) -> None:
    """Append rows whose column names differ from the target's, column by column."""
    names = [f.name for f in target.schema.fields]
    if len(stage.columns) != len(names):
        raise ValueError(f"stage has {len(stage.columns)} columns, target {len(names)}")
    target.append(stage.toDF(*names))


@dataclass
class Stage:
    path: str
    fmt: str = "parquet"
    made_here: bool = True

    def complete(self, spark: SparkSession) -> bool:
        return files.exists(spark, f"{self.path}/_SUCCESS")

    def published(self, spark: SparkSession) -> bool:
        return files.exists(spark, f"{self.path}/_PUBLISHED")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        if self.fmt == "csv":
            return read_csv_stage(spark, self.path, schema, header=False)
        return spark.read.schema(schema).parquet(self.path)


def write_stage(batch: DataFrame, target: Target, fmt: str = "parquet") -> Stage:
    stage = Stage(f"{target.stage_root}/{uuid.uuid4().hex}.{fmt}", fmt)
    conformed = target.conform(batch)
    if fmt == "csv":
        write_csv_stage(conformed, stage.path, header=False)
    else:
        conformed.write.mode("errorifexists").parquet(stage.path)
    return stage


def finish_stage(spark: SparkSession, stage: Stage) -> None:
    """Mark a stage as loaded; delete it when this run created it."""
    files.touch(spark, f"{stage.path}/_PUBLISHED")
    if stage.made_here:
        files.remove_own_folder(spark, stage.path)


def publish(batch: DataFrame, target: Target, fmt: str = "parquet") -> int:
    """Stage ``batch``, append it to ``target`` and clear the stage.

    Returns the number of rows appended.  An empty batch appends nothing.
    """
    spark = target.spark
    stage = write_stage(batch, target, fmt)
    staged = stage.read(spark, target.schema)
    rows = staged.count()
    if rows:
        target.append(staged)
    finish_stage(spark, stage)
    return rows


def publish_kept(batch: DataFrame, target: Target, fmt: str = "parquet") -> tuple[int, Stage]:
    """As ``publish``, but keep the stage (marked as loaded) for reading back."""
    spark = target.spark
    stage = write_stage(batch, target, fmt)
    staged = stage.read(spark, target.schema)
    rows = staged.count()
    if rows:
        target.append(staged)
    files.touch(spark, f"{stage.path}/_PUBLISHED")
    stage.made_here = False
    return rows, stage


def leftover_stages(target: Target) -> list[Stage]:
    """Complete stages of earlier runs that were never marked as loaded."""
    spark = target.spark
    found = []
    for path in files.list_dirs(spark, target.stage_root):
        fmt = "csv" if path.endswith(".csv") else "parquet"
        stage = Stage(path, fmt, made_here=False)
        if stage.complete(spark) and not stage.published(spark):
            found.append(stage)
    return found


def missing_from_target(staged: DataFrame, target_rows: DataFrame, range_column: str | None = None) -> DataFrame:
    """Staged rows the target does not hold yet, counted with multiplicity.

    With ``range_column`` the target is first cut to the staged range of that
    column, which parquet answers from row-group statistics.
    """
    if range_column:
        bounds = staged.agg(F.min(range_column).alias("lo"), F.max(range_column).alias("hi")).first()
        if bounds["lo"] is None:
            return staged.limit(0)
        target_rows = target_rows.where(F.col(range_column).between(bounds["lo"], bounds["hi"]))
    return staged.exceptAll(target_rows.select(staged.columns))


def replay_leftovers(target: Target, range_column: str | None = None) -> int:
    """Append what complete leftover stages still lack, then mark them loaded."""
    spark = target.spark
    appended = 0
    for stage in leftover_stages(target):
        staged = stage.read(spark, target.schema)
        missing = missing_from_target(staged, target.read(), range_column)
        # Fix the difference before appending: it is computed from the target.
        fixed = write_stage(missing, target)
        rows = fixed.read(spark, target.schema).count()
        if rows:
            target.append(fixed.read(spark, target.schema))
        finish_stage(spark, fixed)
        finish_stage(spark, stage)
        appended += rows
    return appended
