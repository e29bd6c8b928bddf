"""Reporting targets: append-only parquet tables with atomic rewrites.

A target is a folder.  Its rows live in one version folder, ``v00000`` to start
with.  Appends add part files to the live version.  A rewrite (deduplication)
writes a complete new version and then publishes it by creating an empty marker
in ``_versions`` that bears the folder's name.  Creating one file is atomic, so a
reader sees either the old rows or the new ones, never a mix.  Old versions
are left in place for readers that already resolved them.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.sources import files

# Errors a read planned for footer statistics may raise, e.g. a file without them.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

FIRST_VERSION = "v00000"


class Target:
    """One reporting table at ``path`` with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, name: str = "",
                 partition_by: tuple[str, ...] = ()):
        """``partition_by`` names columns the rows are laid out by (e.g. the sale
        date of receipt lines), so reads bounded on them skip whole folders."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.name = name or self.path.rsplit("/", 1)[-1]
        self.partition_by = tuple(partition_by)

    # -- layout -------------------------------------------------------------
    @property
    def stage_root(self) -> str:
        return f"{self.path}/_stages"

    def live_version(self) -> str:
        fs, jpath = files._fs(self.spark, f"{self.path}/_versions")
        if not fs.exists(jpath):
            return FIRST_VERSION
        names = sorted(s.getPath().getName() for s in fs.listStatus(jpath))
        return names[-1] if names else FIRST_VERSION

    def data_path(self) -> str:
        return f"{self.path}/{self.live_version()}"

    # -- reading ------------------------------------------------------------
    def read(self) -> DataFrame:
        """The target's rows; a target that was never written reads as empty."""
        data = self.data_path()
        if not files.exists(self.spark, data):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(data).select(*self.schema.fieldNames())

    def max_of(self, column: str):
        """Highest value of ``column``; None when the target holds no rows.

        Read from parquet footer statistics (aggregate push-down of the parquet
        V2 reader), so a mark on a huge target reads only file footers.  Falls
        back to scanning the one column when a file carries no statistics.
        """
        data = self.data_path()
        if not files.exists(self.spark, data):
            return None
        try:
            with footer_statistics(self.spark):
                return self.spark.read.schema(self.schema).parquet(data).agg(F.max(column)).first()[0]
        except SPARK_ERRORS:
            return self.read().agg(F.max(column)).first()[0]

    # -- writing ------------------------------------------------------------
    def conform(self, df: DataFrame) -> DataFrame:
        """Columns in the target's order and types, matched by name."""
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _writer(self, df: DataFrame, mode: str):
        """A writer in the target's layout.

        For a laid-out target Spark rebalances the rows by the partition columns: small
        partition values are written by one task each, and large ones are split by size.
        """
        rows = self.conform(df)
        if not self.partition_by:
            return rows.write.mode(mode)
        rows = rows.hint("rebalance", *[F.col(c) for c in self.partition_by])
        return rows.write.mode(mode).partitionBy(*self.partition_by)

    def append(self, df: DataFrame) -> None:
        self._writer(df, "append").parquet(self.data_path())

    def replace(self, df: DataFrame, max_records_per_file: int | None = None) -> str:
        """Write ``df`` as a new version and publish it atomically.

        Every attempt writes to a folder of its own, so one that was stopped is in nobody's way.
        """
        number = int(self.live_version().split("-")[0][1:]) + 1
        new = f"v{number:05d}-{uuid.uuid4().hex[:12]}"
        writer = self._writer(df, "errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(f"{self.path}/{new}")
        files.touch(self.spark, f"{self.path}/_versions/{new}")
        return new


def compact(target: Target, max_records_per_file: int = 5_000_000) -> str:
    """Rewrite a target's many small per-run files as few large ones, atomically.

    Files are capped at ``max_records_per_file`` rows.
    """
    return target.replace(target.read(), max_records_per_file)


def targets_under(spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                  layouts: dict[str, tuple[str, ...]] | None = None) -> dict[str, Target]:
    """One target per name, each in its own folder under ``root``."""
    root = root.rstrip("/")
    layouts = layouts or {}
    return {name: Target(spark, f"{root}/{name}", schema, name, layouts.get(name, ()))
            for name, schema in schemas.items()}


@contextmanager
def footer_statistics(spark: SparkSession):
    """Plan parquet reads with the V2 reader and let it answer MIN/MAX/COUNT from footers."""
    v1 = spark.conf.get("spark.sql.sources.useV1SourceList", "avro,csv,json,kafka,orc,parquet,text")
    settings = {
        "spark.sql.sources.useV1SourceList": ",".join(x for x in v1.split(",") if x.strip() != "parquet"),
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
