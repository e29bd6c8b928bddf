"""Mix document sources along a training curriculum.

Every source has a weight schedule: relative weights at points of training
progress, linear in between.  The integral of the schedule is the source's
weight, which gives its share of the token budget.  The same integral, taken up
to a moment of training, is the share of the source's tokens demanded by then;
inverting it turns a document's place in its source into a training position.

A source is read in a fixed random order, again from the start when its target
is larger than the source, and ends where the target is reached, so the words
taken meet the target to the word.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksync.llm.tables import written

Schedule = Sequence[tuple[float, float]]

#: Progress and weight.  The first starts strong and fades, the last rises in the second half.
FADING: Schedule = ((0.0, 7.0), (1.0, 3.0))
STEADY: Schedule = ((0.0, 2.0), (1.0, 2.0))
RISING: Schedule = ((0.0, 0.5), (0.5, 0.5), (1.0, 2.5))

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source that are ordered together in one task, on average.
DOCS_PER_BLOCK = 4096


def total_weight(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False))


def progress_at(schedule: Schedule, share: Column) -> Column:
    """The moment by which ``share`` (0 to 1) of a source's tokens has been demanded."""
    whole, done, found = total_weight(schedule), 0.0, None
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
        demanded = (t1 - t0) * (w0 + w1) / 2
        if demanded > 0:
            rest = F.greatest(share * whole - done, F.lit(0.0))
            slope = (w1 - w0) / (t1 - t0)
            # The root of w0 * x + slope / 2 * x^2 = rest, in the form that holds for a slope of 0.
            root = F.sqrt(F.greatest(F.lit(w0 * w0) + rest * (2 * slope), F.lit(0.0)))
            x = F.when(rest > 0, rest * 2 / (root + w0)).otherwise(F.lit(0.0))
            moment = F.least(x + t0, F.lit(float(t1)))
            found = moment if found is None else F.when(share * whole < done, found).otherwise(moment)
            done += demanded
    return found


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], epochs: float, most: float) -> DataFrame:
    """Word targets of the sources in ``sizes`` (source, source_size, n_docs).

    Sources in code-point order, NULL last, take the schedules in turn.  They share
    ``epochs`` times all words by weight; no target exceeds ``most`` times its
    source, and what that leaves is shared among the others.  One row per source
    goes through the windows.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(total_weight(s)) for s in schedules]), F.col("schedule") + 1)
    ranked = (sizes.withColumn("schedule", ((F.row_number().over(order) - 1) % len(schedules)).cast("int"))
              .withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most))))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    # Sources that reach their limit first come first; ``level`` is words per weight for the rest.
    filled = (ranked
              .withColumn("before", F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0.0)))
              .withColumn("others", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.sum("source_size").over(everywhere) * F.lit(float(epochs)) - F.col("before"))
                          / F.col("others"))
              .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level")))
                          .over(everywhere)))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return filled.select("source", "source_size", "n_docs", "schedule", target.alias("target"))


def mixing_plan(docs: DataFrame, schedules: Sequence[Schedule] = (FADING, STEADY, RISING), epochs: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, source, text), sorted by training position.

    Returns doc_id, size, source_size, target, taken, and ``passes``: one (position,
    words) for each time the document is read; positions run from 0 to 1.  A NULL or
    empty text has size 0 and is never read; its position is NULL, which sorts first.
    Repeated rows count as documents of their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(docs.select("doc_id", "source", size.alias("size"),
                                F.xxhash64(F.lit(seed), "doc_id").alias("draw")), "mix-sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = written(source_targets(per_source, schedules, epochs, most), "mix-targets")

    # A source is cut into blocks of its random order, so that no task orders a whole source.
    blocks = F.ceil(F.col("n_docs") / DOCS_PER_BLOCK)
    block = F.floor((F.col("draw") / F.lit(2.0 ** 64) + 0.5) * blocks).cast("long")
    rows = (sized.withColumnRenamed("source", "of")
            .join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of").withColumn("block", block))
    ahead = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("of"), F.col("block").alias("at"),
                      F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("start")))
    inside = Window.partitionBy("source", "block").orderBy("draw", "doc_id", "size")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
              .withColumn("offset", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))))

    def one_pass(k: int) -> Column:
        at = F.col("offset") + F.col("source_size") * k
        words = F.greatest(F.least(F.col("size"), F.round("target").cast("long") - at), F.lit(0))
        share = at / F.greatest(F.col("target"), F.lit(1.0))
        position = F.coalesce(*[F.when(F.col("schedule") == i, progress_at(s, share)) for i, s in enumerate(schedules)])
        return F.struct(position.alias("position"), words.alias("words"))

    passes = F.filter(F.array(*[one_pass(k) for k in range(math.ceil(most))]), lambda p: p["words"] > 0)
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return (placed.withColumn("passes", passes)
            .select("doc_id", "size", "source_size", "target", taken.alias("taken"), "passes")
            .orderBy(F.get("passes", F.lit(0))["position"], "doc_id"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` in training order: a row for each time a document is read.

    Adds ``position`` and ``words`` (how many words of the text to read; fewer than
    it has only where a source's target ends); columns of these names are replaced.
    Rows that share a doc_id share their positions; rows without one are left out.
    """
    passes = (mixing_plan(docs, **settings).groupBy("doc_id").agg(F.max("passes").alias("passes"))
              .select(F.col("doc_id").alias("of"), F.explode("passes").alias("reading")))
    kept = [c for c in docs.columns if c not in ("position", "words")]
    return (docs.select(*kept).join(passes, F.col("doc_id") == F.col("of"))
            .select(*kept, F.col("reading.position").alias("position"), F.col("reading.words").alias("words"))
            .orderBy("position", "doc_id"))
