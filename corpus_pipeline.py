"""Turn the documents table into a training mix, one stage after another.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and returns
a DataFrame; between stages the documents are written, so each starts from a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.llm import benchmarks, language, lines, mixing, near_duplicates
from marksync.llm.tables import documents, written

#: A text of whose n-grams less than this share is typical of any one language is no prose.
LEAST_LANGUAGE_SHARE = 0.25


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and all others as one, so that those it adds replace none of them."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used]).alias("others"))


def _unpacked(columns: list[str], new: dict[str, Column]) -> list[Column]:
    return [new.get(c, F.col("others")[c]).alias(c) for c in columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that read like no known language."""
    model = language.learn_languages(docs)
    judged = language.identify_languages(_packed(docs, "text"), model)
    return (judged.where((F.col("lang_pred") != "und") & (F.col("lang_share") >= LEAST_LANGUAGE_SHARE))
            .select(*_unpacked(docs.columns, {"text": F.col("text")})))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds; documents stay, even without text."""
    cleaned = lines.drop_repeated_lines(_packed(docs, "doc_id", "text"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*_unpacked(docs.columns, {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": n_chars}))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = benchmarks.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in training order, weighted by source."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
