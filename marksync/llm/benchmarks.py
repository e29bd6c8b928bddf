"""Find benchmark questions in documents, also when their numbers or names were changed.

Numbers, names and units become typed placeholders, which leaves the template of
a text.  Runs of five template words are looked up among those of the benchmark.
As case tells names apart, runs of the text in lower case are looked up as well.
A document holds an item when it has most of the item's runs in place and its
placeholders are filled consistently: wherever the item repeats a value, the
document repeats the value that stands for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksync.llm.tables import written
from marksync.operators.joins import sized_broadcast

WORDS = 5
LEAST_COVERAGE = 0.8
BLANKS = r"[\x20\x09-\x0D]+"
#: Units of measure that may follow a number.
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "cl", "l", "s", "min", "h", "days", "weeks", "months",
         "years", "hours", "minutes", "seconds", "miles", "feet", "inches", "pounds", "ounces", "dollars", "euros",
         "cents", "percent", "kmh", "mph")


def template(text: Column) -> Column:
    """``text`` with placeholders, in lower case, and with the same number of words."""
    text = F.regexp_replace(text, rf"(?<=[0-9] )(?i:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", "<unit>")
    # Any capital word may be a name; at the start of a sentence it must only be used consistently.
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])\p{Lu}[\p{L}'-]*+", "<name>")
    return F.lower(F.regexp_replace(text, r"[0-9]++(?:[.,][0-9]++)*+", "<number>"))


def split_templates(rows: DataFrame, key: str) -> DataFrame:
    """The words of ``text``: key, said (as they stand), typed (its template) and plain (the
    template of the text in lower case, which has no names)."""
    text = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "))
    return rows.select(key, F.split(text, " ").alias("said"), F.split(template(text), " ").alias("typed"),
                       F.split(template(F.lower(text)), " ").alias("plain"))


def template_runs(words: DataFrame) -> DataFrame:
    """Every run of five words of both templates: the columns of ``words``, place, run (a hash),
    is_plain, and the hashed text of its first and last word, whatever its case.

    Typed runs are found under other names, plain ones also in capitals or in lower case.
    Where a run has no name, both are the same and come once.
    """
    def run(kind: str) -> Column:
        return F.xxhash64(*[F.get(kind, F.col("place") + k) for k in range(WORDS)])

    def value(at: Column) -> Column:
        return F.xxhash64(F.lower(F.get("said", at)))

    places = words.where(F.size("said") >= WORDS).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("said") - WORDS)).alias("place"))
    typed, plain = (F.struct(F.col(kind).alias("run"), F.lit(kind == "plain_run").alias("is_plain"))
                    for kind in ("typed_run", "plain_run"))
    runs = (places.select("*", run("typed").alias("typed_run"), run("plain").alias("plain_run"))
            .select(*places.columns, F.inline(F.when(F.col("typed_run") == F.col("plain_run"), F.array(typed))
                                              .otherwise(F.array(typed, plain)))))
    return runs.select("*", value(F.col("place")).alias("first"), value(F.col("place") + (WORDS - 1)).alias("last"))


def item_runs(benchmark: DataFrame) -> DataFrame:
    """Runs of the benchmark with their item's number of runs, and which end words are placeholders."""
    def is_slot(at: Column) -> Column:
        return F.when(F.col("is_plain"), F.get("plain", at)).otherwise(F.get("typed", at)).rlike("<(unit|name|number)>")

    return template_runs(split_templates(benchmark, "item_id")).select(
        "item_id", F.col("place").alias("item_place"), "run", (F.size("said") - WORDS + 1).alias("n_runs"),
        F.when(is_slot(F.col("place")), F.col("first")).alias("item_first"),
        F.when(is_slot(F.col("place") + (WORDS - 1)), F.col("last")).alias("item_last"))


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, coverage, is_exact.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``coverage`` is the
    share of the item's runs found, at least ``least``; ``is_exact`` tells that all
    placeholders hold the item's own values, whatever their case.  Texts under five words and NULLs hold
    nothing and are not searched for; repeated rows count once.
    """
    items = written(item_runs(benchmark.where("item_id IS NOT NULL").dropDuplicates(["item_id"])), "benchmark-runs")
    runs = template_runs(split_templates(docs.where("doc_id IS NOT NULL"), "doc_id"))
    hits = runs.select("doc_id", "place", "run", "first", "last").join(sized_broadcast(items), "run")
    # Within one alignment, each value of the item must stand for one value of the document.
    ends = F.array(F.struct(F.col("item_first").alias("asked"), F.col("first").alias("said")),
                   F.struct(F.col("item_last").alias("asked"), F.col("last").alias("said")))
    aligned = (hits.groupBy("doc_id", "item_id", "n_runs", (F.col("place") - F.col("item_place")).alias("shift"))
               .agg(F.collect_set("item_place").alias("places"),
                    F.array_distinct(F.flatten(F.collect_set(F.filter(ends, lambda e: e["asked"].isNotNull()))))
                    .alias("slots")))
    consistent = aligned.where(F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda e: e["asked"]))))
    found = F.size(F.array_distinct(F.flatten(F.collect_list("places"))))
    return (consistent.groupBy("doc_id", "item_id", "n_runs")
            .agg((found / F.first("n_runs")).alias("coverage"),
                 F.min(F.forall("slots", lambda e: e["asked"] == e["said"])).alias("is_exact"))
            .where(F.col("coverage") >= least).select("doc_id", "item_id", "coverage", "is_exact"))
