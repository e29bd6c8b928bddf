"""Every job of this package over a folder of tables, with its production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksync.llm import alignment, archive, benchmarks, fingerprints, language, lines, mixing, privacy, quality, scoring
from marksync.llm import set_joins
from marksync.llm import near_duplicates as duplicates
from marksync.llm.tables import documents
from marksync.session import run_folder


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix of one and a half times the corpus takes of each document."""
    return mixing.mixing_plan(documents(spark, folder))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages and list the records as read back."""
    path = run_folder(spark, "warc")
    archive.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path, captured_at="2026-01-01T00:00:00Z")
    return archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                    "refers_to")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because an earlier document holds them."""
    kept = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    return (lines.drop_repeated_lines(documents(spark, folder))
            .select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256")))


def compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all texts, held against an edited copy and an unrelated text."""
    return fingerprints.compare_with_edits(documents(spark, folder))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, folder).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.learn_languages(docs.where(~F.col("held_out")))
    return (language.identify_languages(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "lang_share"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return duplicates.near_duplicates(documents(spark, folder))


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return benchmarks.find_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def select_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are probably not toxic, with their expected grade.

    Grades are 0 for toxic documents, 1 for other poor ones and 2 for good ones.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    graded = quality.grade_documents(docs, quality.learn_grades(docs, labels.select("doc_id", grade.alias("grade")), 3))
    return (graded.where(F.col("reaching")[0] >= 0.5)
            .select("doc_id", "expected_grade", F.col("reaching")[0].alias("acceptable"),
                    F.col("reaching")[1].alias("good")))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document."""
    found = privacy.find_private_data(documents(spark, folder))
    counts = [privacy.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in privacy.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(privacy.listing(F.col("base")), 256).alias("base_sha256"),
                        privacy.listing(F.col("spans")).alias("spans"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return scoring.score_texts(documents(spark, folder).select("doc_id", "text", held_out.alias("held_out")))


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document that a byte-level and a piece tokenizer end at the same bytes.

    ``tokenizers`` is the folder of the tokenizers' files; environment variable TOKENIZER_DIR
    names it by default.  The files are read once, here, and sent to the tasks.
    """
    files = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    return alignment.align_tokens(documents(spark, folder), (files / "byte_bpe_50k.json").read_bytes(),
                                  (files / "piece_bpe_32k.model").read_bytes())


def link_by_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by links between texts that share 90% of their runs of three words."""
    return set_joins.link_by_runs(documents(spark, folder))
