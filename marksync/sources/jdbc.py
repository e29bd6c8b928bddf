"""JDBC sources and targets.

Reading a large source table in parallel needs a numeric partition column and
its bounds; ``lowerBound`` and ``upperBound`` only split the range, they do not
filter, so the increment's own range goes into the ``where`` of the table
expression.  Marks are probed with the ``query`` option so the database
computes the aggregate instead of Spark pulling the column.

Spark's JDBC writer commits once per partition.  A load that must become
visible all at once is written to a staging table first and moved into the
target by one ``INSERT ... SELECT`` in a single transaction on the database.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH_ROWS = 1_000


def read_range(spark: SparkSession, url: str, table: str, id_col: str, lo: int, hi: int,
               partitions: int, properties: dict[str, str]) -> DataFrame:
    """Rows with ``lo < id <= hi``, read in ``partitions`` parallel id slices."""
    bounded = f"(SELECT * FROM {table} WHERE {id_col} > {int(lo)} AND {id_col} <= {int(hi)}) increment"
    return spark.read.jdbc(url, bounded, column=id_col, lowerBound=int(lo) + 1, upperBound=int(hi),
                           numPartitions=partitions, properties=properties)


def probe(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """A one-row aggregate computed by the database."""
    return spark.read.format("jdbc").options(url=url, query=query, **properties).load()


def append(df: DataFrame, url: str, table: str, properties: dict[str, str],
           batch_rows: int = INSERT_BATCH_ROWS) -> None:
    """Append ``df`` by column name, ``batch_rows`` rows per round trip."""
    (df.write.format("jdbc").mode("append")
     .options(url=url, dbtable=table, batchsize=str(batch_rows), isolationLevel="READ_COMMITTED", **properties)
     .save())


def append_committed_once(df: DataFrame, url: str, table: str, staging_table: str,
                          properties: dict[str, str], batch_rows: int = INSERT_BATCH_ROWS) -> None:
    """Append ``df`` so that readers of ``table`` see all of it or none of it.

    The rows are written in parallel, ``batch_rows`` per round trip, into
    ``staging_table``, which must not exist yet.  One transaction on the database
    then copies them into ``table`` and drops the staging table, and commits once.
    A failure before that commit leaves ``table`` untouched.
    """
    (df.write.format("jdbc").mode("errorifexists")
     .options(url=url, dbtable=staging_table, batchsize=str(batch_rows), **properties).save())
    jvm = df.sparkSession.sparkContext._jvm
    info = jvm.java.util.Properties()
    for key, value in properties.items():
        if key in ("user", "password"):
            info.setProperty(key, value)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging_table}")
        statement.executeUpdate(f"DROP TABLE {staging_table}")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


class JdbcTarget:
    """A reporting table in a relational database, usable wherever a ``Target`` is.

    Marks are computed by the database (``SELECT max(...)``), rows are appended
    through a staging table and one commit, and stages stay in the shared work
    folder ``stage_folder``.  Atomic rewrites are left to the database.
    """

    def __init__(self, spark, url: str, table: str, schema, properties: dict[str, str], stage_folder: str):
        self.spark = spark
        self.url = url
        self.table = table
        self.name = table
        self.schema = schema
        self.properties = dict(properties)
        self.path = stage_folder.rstrip("/")
        self.partition_by: tuple[str, ...] = ()

    @property
    def stage_root(self) -> str:
        return f"{self.path}/_stages"

    def read(self) -> DataFrame:
        """The table's rows in the declared column order and types."""
        rows = self.spark.read.format("jdbc").options(url=self.url, dbtable=self.table, **self.properties).load()
        return self.conform(rows)

    def max_of(self, column: str):
        query = f"SELECT max({column}) AS mark FROM {self.table}"
        return probe(self.spark, self.url, query, self.properties).first()["mark"]

    def conform(self, df: DataFrame) -> DataFrame:
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def append(self, df: DataFrame) -> None:
        staging = f"{self.table}_stage_{uuid.uuid4().hex[:12]}"
        append_committed_once(self.conform(df), self.url, self.table, staging, self.properties)
