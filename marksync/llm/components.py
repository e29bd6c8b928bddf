"""Connected components of a graph of linked ids."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksync.llm.tables import written


#: Ids that a task remembers while it looks for links that close a loop.
REMEMBERED = 1 << 20


def without_loops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links (a, b), a < b, that connect the same ids as those of ``batches``, without loops.

    A group of n ids keeps fewer than n links in a task, however many there are, and each of
    its ids is linked with one smaller id at most.
    """
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    for batch in batches:
        kept = []
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = sorted((top(a), top(b)))
            if a != b:
                above[b] = a
                kept.append((a, b))
        yield pd.DataFrame(kept, columns=["a", "b"], dtype="int64")
        if len(above) > REMEMBERED:
            above.clear()


def followed(steps: DataFrame) -> DataFrame:
    """The last id that ``steps`` (id, root) lead to from each id; a last id leads to itself."""
    while True:
        further = steps.select(F.col("id").alias("up"), F.col("root").alias("top"))
        jumped = written(steps.join(further, F.col("root") == F.col("up"))
                         .select("id", F.col("root").alias("before"), F.col("top").alias("root")), "steps")
        steps = jumped.select("id", "root")
        if jumped.where("before <> root").isEmpty():
            return steps


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) is connected to: id, root.

    Every id steps to the smallest id linked with it, and on from there to the last one.
    Links within such a group are then done with, and the others link the groups, so that
    each round has fewer links than the one before.
    """
    roots = None
    while True:
        links = written(links.select("a", "b").mapInPandas(without_loops, "a long, b long").distinct(), "links")
        if roots is not None and links.isEmpty():
            return roots
        both = links.union(links.select("b", "a"))
        groups = followed(written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots"))
        for side in ("a", "b"):
            own = groups.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}"))
            links = links.join(own, side)
        links = links.where("root_a <> root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        if roots is None:
            roots = groups
        else:
            further = groups.select(F.col("id").alias("up"), F.col("root").alias("top"))
            roots = written(roots.join(further, F.col("root") == F.col("up"), "left")
                            .select("id", F.coalesce("top", "root").alias("root")), "roots")
