"""Small file-system helpers over the Hadoop FileSystem of the session.

Used for existence checks, listing stage folders and writing marker files; all
bulk data moves through Spark's readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path``, sorted by name; empty when ``path`` is missing."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = [s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory()]
    return sorted(found)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (creating one is atomic)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (stages, scratch copies)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
