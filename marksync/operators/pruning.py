"""Range pruning across a join on ids.

A daily rollup reads the documents of a few days, but their lines and values
live in tables without a date.  Those tables are written in entry order, so the
lines of recent documents sit in a narrow id range.  Probing the id range of
the selected parents and filtering the child to it lets parquet skip row groups
by their statistics; the inner join that follows still decides membership, so
the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_range_of(child: DataFrame, child_col: str, parents: DataFrame, parent_col: str) -> DataFrame:
    """``child`` limited to the id range of ``parents[parent_col]``; empty when no parents."""
    lo, hi = parents.agg(F.min(parent_col), F.max(parent_col)).first()
    if lo is None:
        return child.limit(0)
    return child.where(F.col(child_col).between(F.lit(lo), F.lit(hi)))
