"""Grade documents with ordinal regression on hashed words.

One weight for each hashed word or word ending gives a text's score; ordered
thresholds cut the scores into grades (a cumulative-link model).  From it come the
expected grade and the probability of reaching a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksync.llm.shingles import groups_of_texts, word_hashes, word_places
from marksync.operators.joins import sized_broadcast

FEATURES = 1 << 18
#: Rated documents that the model is fitted on, drawn by the hash of their ids.
TRAINING_DOCS = 20_000
EPOCHS, BATCH, RATE = 8, 64, 0.7
#: A feature has no weight until its gradients add up to this much.  Ratings are noisy, and without
#: it, rare words would learn single documents by heart.
EVIDENCE = 12.0


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, and the index of its text, in order."""
    words, owners = word_hashes(texts)
    joined, _, stops, _ = word_places(texts)
    ends = joined[stops - 2].astype(np.int64) * 256 + joined[stops - 1]
    # The last two characters of a word tell markup and symbols whatever the word.
    both = np.r_[(words % np.uint64(FEATURES // 2)).astype(np.int64), FEATURES // 2 + ends]
    keys = np.unique(np.r_[owners, owners] * FEATURES + both)
    return keys % FEATURES, keys // FEATURES


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def reaching(self, texts: list[bytes]) -> np.ndarray:
        """For each text, the probabilities of grade 1 or more, 2 or more, and so on."""
        found, owners = features(texts)
        scores = np.bincount(owners, self.weights[found], minlength=len(texts))
        return sigmoid(scores[:, None] - self.thresholds)


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int) -> GradeModel:
    """Maximum likelihood with a penalty on the size of weights, by FTRL-Proximal over small batches."""
    weights, thresholds = np.zeros(FEATURES), np.linspace(-1.0, 1.0, n_grades - 1)
    pull, seen, seen_cuts = np.zeros(FEATURES), np.zeros(FEATURES), np.full(n_grades - 1, 1e-3)
    order = np.random.default_rng(7)
    for _ in range(EPOCHS if len(rows) else 0):
        for batch in np.array_split(order.permutation(len(rows)), -(-len(rows) // BATCH)):
            at = np.concatenate([rows[i] for i in batch])
            of = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            scores = np.bincount(of, weights[at], minlength=len(batch))
            below = np.c_[np.zeros(len(batch)), sigmoid(thresholds - scores[:, None]), np.ones(len(batch))]
            own = grades[batch]
            upper, lower = below[np.arange(len(batch)), own + 1], below[np.arange(len(batch)), own]
            slope = np.bincount(at, (upper + lower - 1)[of], minlength=FEATURES)
            touched = np.unique(at)
            up, before = slope[touched], seen[touched]
            seen[touched] += up**2
            pull[touched] += up + (np.sqrt(seen[touched]) - np.sqrt(before)) / RATE * weights[touched]
            force = np.sign(pull[touched]) * np.maximum(np.abs(pull[touched]) - EVIDENCE, 0)
            weights[touched] = force * RATE / (1 + np.sqrt(seen[touched]))
            likely = np.maximum(upper - lower, 1e-9)
            cuts = np.zeros(n_grades + 1)
            np.add.at(cuts, own + 1, upper * (1 - upper) / likely)
            np.add.at(cuts, own, -lower * (1 - lower) / likely)
            seen_cuts += cuts[1:-1] ** 2
            thresholds = np.maximum.accumulate(thresholds + RATE * cuts[1:-1] / np.sqrt(seen_cuts))
    return GradeModel(weights, thresholds)


def learn_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, n_docs: int = TRAINING_DOCS) -> GradeModel:
    """Fit on at most ``n_docs`` of the ``ratings`` (doc_id, grade from 0 to ``n_grades`` - 1).

    Ratings without a grade or a document are passed over; of several for one document the lowest counts.
    """
    drawn = (ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_docs).select(F.col("doc_id").alias("rated"), "grade"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, held in groups_of_texts(batch["text"]):
                found, owners = features(held)
                ends = np.cumsum(np.bincount(owners, minlength=len(held)))
                yield pd.DataFrame({"grade": batch["grade"].to_numpy()[first : first + len(held)],
                                    "found": [x.astype(np.int32).tobytes() for x in np.split(found, ends[:-1])]})

    rated = docs.select("doc_id", "text").join(sized_broadcast(drawn), F.col("doc_id") == F.col("rated"))
    rows = rated.select("text", F.col("grade").cast("int")).mapInPandas(describe, "grade int, found binary").collect()
    return fit([np.frombuffer(r["found"], np.int32) for r in rows], np.array([r["grade"] for r in rows], int), n_grades)


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add ``expected_grade`` and ``reaching``, the probabilities of grade 1, 2, ... or more.

    Columns of these names are replaced.  A NULL text counts as empty: it has no words,
    so only the thresholds grade it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def reaching(texts: pd.Series) -> pd.Series:
        rows = [row for _, held in groups_of_texts(texts) for row in shared.value.reaching(held)]
        return pd.Series(rows, dtype=object)

    kept = [c for c in docs.columns if c not in ("expected_grade", "reaching")]
    total: Column = F.aggregate("reaching", F.lit(0.0), lambda a, p: a + p)
    return docs.select(*kept, reaching("text").alias("reaching")).select(*kept, total.alias("expected_grade"), "reaching")
