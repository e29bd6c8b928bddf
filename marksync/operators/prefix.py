"""Running maximum over an id order, computed without a single-partition window.

``prior_max`` gives every row the greatest value among rows of the same
partition key with a strictly smaller order value.  A plain window ordered by
the id would put a whole site into one task.  Instead ids are cut into blocks
of ``block_size`` consecutive values:

1. the maximum of each block is an aggregate (one row per block);
2. the maximum of all earlier blocks is a running max over those block rows,
   small enough for one task even at billions of ids;
3. inside a block a range window gives the maximum of smaller ids.

Blocks are sized from the probed id range so that there are at most a million
of them.  Callers deduplicate first, so a group of copies never makes a block
large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_BLOCK = 1 << 16
MAX_BLOCKS = 1_000_000


def block_size_for(df: DataFrame, order_col: str) -> int:
    """Ids per block so that the id range makes at most ``MAX_BLOCKS`` blocks."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return MIN_BLOCK
    return max(MIN_BLOCK, -(-(int(hi) - int(lo) + 1) // MAX_BLOCKS))


def prior_max(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, out_col: str,
              block_size: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows with the same ``keys``
    and a strictly smaller ``order_col`` (NULL when there is none)."""
    keys = list(keys)
    if block_size is None:
        block_size = block_size_for(df, order_col)
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))
    block_max = blocked.groupBy(*keys, "_block").agg(F.max(value_col).alias("_block_max"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*keys, "_block", F.max("_block_max").over(earlier).alias("_carry"))
    smaller = (Window.partitionBy(*keys, "_block").orderBy(F.col(order_col))
               .rangeBetween(Window.unboundedPreceding, -1))
    inside = blocked.withColumn("_inside", F.max(value_col).over(smaller))
    joined = inside.join(carried, on=[*keys, "_block"], how="inner")
    return (joined.withColumn(out_col, F.greatest(F.col("_carry"), F.col("_inside")))
            .drop("_block", "_carry", "_inside"))
