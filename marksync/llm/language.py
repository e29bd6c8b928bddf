"""Tell the language of a text from n-gram filters.

One Bloom filter serves all languages: each of its cells holds a bitmask of
languages, so one look-up of an n-gram returns every language that it is typical
of.  A text belongs to the language typical of most of its n-grams, after the
share expected from false positives is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NGRAM_BYTES = 4
#: Cells of the filter; its size is fixed, 8 bytes a cell and 63 languages.
CELLS = 1 << 21
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
LANGUAGES_A_MASK = 63
#: An n-gram is typical of a language that uses it at least half as often as the language using it most.
TYPICAL = 0.5
#: Texts handled together in a task, in bytes.
CHUNK_BYTES = 4 << 20


def chunks(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased UTF-8 texts in groups of about ``CHUNK_BYTES``, each with the place of its first."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").lower().encode())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all texts in a row, and where each text's begin; blanks keep the texts apart."""
    gap = b" " * (NGRAM_BYTES - 1)
    joined = np.frombuffer(gap.join([b"", *texts, b""]), np.uint8).astype(np.uint32)
    starts = np.cumsum([0, *(len(t) + len(gap) for t in texts[:-1])]) if texts else np.zeros(0, np.int64)
    grams = joined[: len(joined) - NGRAM_BYTES + 1].copy()
    for k in range(1, NGRAM_BYTES):
        grams = (grams << np.uint32(8)) | joined[k : len(joined) - NGRAM_BYTES + 1 + k]
    return grams, starts


def cells_of(grams: np.ndarray, probe: int) -> np.ndarray:
    shift = np.uint64(64 - (CELLS - 1).bit_length())
    return ((grams.astype(np.uint64) + np.uint64(1)) * np.uint64(probe)) >> shift


@dataclass
class LanguageFilter:
    """``masks``: for each group of 63 languages, a mask in every cell."""

    languages: list[str]
    masks: np.ndarray

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language, the corrected share of n-grams that are typical."""
        grams, starts = ngrams(texts)
        total = np.diff([*starts, len(grams)])
        out = np.zeros((len(texts), len(self.languages)))
        for group, masks in enumerate(self.masks):
            found = masks[cells_of(grams, PROBES[0])] & masks[cells_of(grams, PROBES[1])]
            for bit, _ in enumerate(self.languages[group * LANGUAGES_A_MASK : (group + 1) * LANGUAGES_A_MASK]):
                hits = np.add.reduceat(((found >> bit) & 1).astype(np.int64), starts) / total
                false = (((masks >> bit) & 1).mean()) ** len(PROBES)
                out[:, group * LANGUAGES_A_MASK + bit] = np.maximum(0, (hits - false) / (1 - false))
        return out


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Fit on every row of ``docs`` (text, lang) that has both.

    Languages are ordered by their number of documents, so that a tie goes to the
    most common.  N-grams seen once are left out of the filter.
    """
    spark = docs.sparkSession
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                for _, texts in chunks(own["text"]):
                    grams, n = np.unique(ngrams(texts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    known = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()  # one row a language
    languages = [row["lang"] for row in known]
    groups = max(1, -(-len(languages) // LANGUAGES_A_MASK))
    masks = np.zeros((groups, CELLS), np.int64)
    if not languages:
        return LanguageFilter([], masks)
    codes = spark.createDataFrame([(lang, i) for i, lang in enumerate(languages)], "lang string, code int")
    counts = labelled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).where("n > 1").join(codes, "lang").select("code", "gram", "n")
    totals = {row["code"]: row["n"] for row in counts.groupBy("code").agg(F.sum("n").alias("n")).collect()}
    rate = F.col("n") / F.element_at(F.array(*[F.lit(float(totals.get(i, 1))) for i in range(len(languages))]),
                                     F.col("code") + 1)
    uses = F.collect_list(F.struct("code", rate.alias("rate")))
    typical = (counts.groupBy("gram").agg(uses.alias("uses"), F.max(rate).alias("most"))
               .select("gram", F.explode(F.filter("uses", lambda u: u["rate"] >= F.col("most") * TYPICAL)).alias("use"))
               .select("gram", F.floor(F.col("use.code") / LANGUAGES_A_MASK).cast("int").alias("part"),
                       F.expr(f"shiftleft(1L, use.code % {LANGUAGES_A_MASK})").alias("mask"))
               .groupBy("gram", "part").agg(F.bit_or("mask").alias("mask")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for probe in PROBES:
                cells = cells_of(batch["gram"].to_numpy(), probe).astype(np.int64)
                yield pd.DataFrame({"part": batch["part"], "cell": cells, "mask": batch["mask"]})

    filled = (typical.mapInPandas(place, "part int, cell long, mask long")
              .groupBy("part", "cell").agg(F.bit_or("mask").alias("mask")))
    for row in filled.toArrow().to_batches():  # no more rows than the filter has cells
        part, cell, mask = (column.to_numpy(zero_copy_only=False) for column in row.columns)
        masks[part, cell] = mask
    return LanguageFilter(languages, masks)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``; columns of these names are replaced.

    ``score`` is the winner's part of all languages' shares (0 to 1); ``lang_share`` is its
    own share of the text's n-grams.  A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, share double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for _, held in chunks(texts):
            shares = shared.value.shares(held)
            best, total = shares.argmax(axis=1), shares.sum(axis=1)
            top = shares[np.arange(len(held)), best]
            parts.append(pd.DataFrame({"lang": np.array(shared.value.languages, object)[best],
                                       "score": np.where(total > 0, top / np.maximum(total, 1e-12), 0), "share": top}))
        return pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": [], "share": []})

    others = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_share")]
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    found = F.when(readable, predict("text")) if model.languages else F.lit(None).cast(
        "struct<lang string, score double, share double>")
    return (docs.select(*others, found.alias("lang_pred"))
            .select(*others, F.coalesce("lang_pred.lang", F.lit("und")).alias("lang_pred"),
                    F.coalesce("lang_pred.score", F.lit(0.0)).alias("score"),
                    F.coalesce("lang_pred.share", F.lit(0.0)).alias("lang_share")))
