"""Keys: surrogate ids for rollup rows and key-based appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marksync.operators.joins import sized_broadcast
from marksync.session import shared_root

#: Rows that a task holds at once, on average, while copies are dropped.
ROWS_OF_A_TASK = 1 << 18


def consecutive_ids(df: DataFrame, id_col: str, group_col: str, order_cols: Sequence[str],
                    start: int, fix_input: bool = True) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` without gaps, never decreasing with ``group_col``.

    Rows are counted per group (one small row per day), the groups' offsets come
    from a running sum over those counts, and rows are numbered inside their
    group.  No step puts all rows into one partition.  The input is read twice
    (counts, then rows), so by default it is first fixed with a reliable
    checkpoint in the shared folder: the rows to number are rollup output, small
    next to the joins that produce them, which then run once.
    """
    if fix_input:
        shared_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_rows"))
    ordered = Window.orderBy(F.col(group_col).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(group_col, (F.sum("_rows").over(ordered) - F.col("_rows")).alias("_offset"))
    within = Window.partitionBy(group_col).orderBy(*[F.col(c).asc_nulls_first() for c in [group_col, *order_cols]])
    numbered = (df.join(sized_broadcast(offsets), on=[df[group_col].eqNullSafe(offsets[group_col])], how="inner")
                .drop(offsets[group_col]))
    return numbered.withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(within)).cast("long")
    ).drop("_offset")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows with exact copies collapsed, NULL equal to NULL.

    Rows are dealt out by all columns first, as the rows of a split of the input rarely have equals
    there.  They are counted for that, and more rows are dealt out to more tasks, so that the rows
    a task holds in memory don't grow with the table.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_OF_A_TASK))
    return df.repartition(tasks, *df.columns).distinct()


def append_new_keys(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key the target lacks, one row per key.

    Exact copies collapse; when a key has differing rows in the batch, one of
    them is kept.  Appending the result and running again yields nothing.
    """
    keys = list(keys)
    one_per_key = batch.dropDuplicates(keys)
    return one_per_key.join(target.select(*keys), on=keys, how="left_anti").select(batch.columns)
