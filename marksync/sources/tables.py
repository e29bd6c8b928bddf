"""Source tables: one parquet table per source, read with its declared schema.

``Tables`` is a lazy mapping from table name to DataFrame.  Nothing is read
until a feed touches a table, and every read is a plain parquet scan, so column
pruning and range filters reach the files.  A deployment that reads the
operational database directly passes DataFrames built with ``spark.read.jdbc``
instead (see ``sources.jdbc``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.operators.joins import fits
from marksync.schemas import SOURCE_SCHEMAS
from marksync.sources.targets import SPARK_ERRORS, footer_statistics

SITES = ("main", "tobacco")
CODE_LIST_MAX_ROWS = 100_000  # code tables hold a few dozen rows; far more means a wrong table


class Tables:
    """Source tables of one database snapshot, keyed by table name."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, receipts_distinct: bool = False):
        """``receipts_distinct`` declares that receipt_line holds no exact copies
        (for instance because it is the output of the receipt dedupe job), so
        reports over distinct lines can skip their de-duplication shuffle."""
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self.receipts_distinct = receipts_distinct
        self._codes_fit: bool | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(name)
            reader = self.spark.read
            if name in SOURCE_SCHEMAS:
                reader = reader.schema(SOURCE_SCHEMAS[name])
            self._frames[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as missing:
            raise AttributeError(name) from missing

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are swapped for other DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged, self.receipts_distinct)

    def max_of(self, name: str, column: str):
        """Highest value of one column of a whole table, from parquet footers when possible."""
        if self.folder is not None and name not in self._frames:
            try:
                with footer_statistics(self.spark):
                    reader = self.spark.read.schema(SOURCE_SCHEMAS[name])
                    return reader.parquet(f"{self.folder}/{name}.parquet").agg(F.max(column)).first()[0]
            except SPARK_ERRORS:
                pass
        return self[name].agg(F.max(column)).first()[0]

    def site(self, site: str) -> DataFrame:
        """Receipt lines of one site (main shops or tobacco kiosks)."""
        return site_lines(self.receipt_line, site)

    def codes(self, list_name: str) -> DataFrame:
        """One code list (unit, tax_class, vat, ban_rule, doc_type, ...).

        The code table's size is checked once; when it fits, every list drawn
        from it carries a broadcast hint, which survives the callers' selects.
        """
        if self._codes_fit is None:
            self._codes_fit = fits(self.code_list, CODE_LIST_MAX_ROWS)
        codes = F.broadcast(self.code_list) if self._codes_fit else self.code_list
        return code_list(codes, list_name)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def site_lines(receipt_line: DataFrame, site: str) -> DataFrame:
    if site not in SITES:
        raise ValueError(f"unknown site {site!r}; expected one of {SITES}")
    return receipt_line.where(F.col("site") == F.lit(site))


def code_list(codes: DataFrame, list_name: str) -> DataFrame:
    """Entries of one code list; ids are unique within a list."""
    return (codes.where(F.col("list_name") == F.lit(list_name))
            .select("id", "code", "name", "ref_id"))
