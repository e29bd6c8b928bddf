"""Remove lines that repeat across documents.

Two Bloom filters hold the line keys seen once and those seen again.  The
filters have a fixed size, are filled where the documents are read and merged
by slices.  Only lines that the second filter suspects are shuffled, as 16-byte
digests; grouping those finds the true repeats and the document that keeps its
lines.  More lines than the filters are made for (about a tenth of their bits)
only make more suspects, so the result never depends on their size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksync.llm.tables import written

#: Bits of a filter; 16 MB each, of which one is sent to every executor.
FILTER_BITS = 1 << 27
SLICE_BYTES = 1 << 16
BLANK = " \t\n\v\f\r"
MIN_CHARS = 10


def line_key(line: str, min_chars: int) -> bytes | None:
    """Digest of a line without outer blanks and ASCII case; None for a short one."""
    line = line.strip(BLANK)
    if len(line) < min_chars:
        return None
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest()


def keys_of(text: str | None, min_chars: int) -> set[bytes]:
    return {key for line in (text or "").split("\n") if (key := line_key(line, min_chars))}


def bits_of(keys: list[bytes], bits: int) -> np.ndarray:
    return (np.frombuffer(b"".join(keys), dtype="<u8")[::2] % np.uint64(bits)).astype(np.int64)


def is_set(filter_bytes: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (filter_bytes[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def put(filter_bytes: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(filter_bytes, at >> 3, np.left_shift(np.uint8(1), (at & 7).astype(np.uint8)))


def seen_again(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The filter of line keys that at least two documents hold."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            at = bits_of([key for text in batch["text"] for key in keys_of(text, min_chars)], bits)
            at, n = np.unique(at, return_counts=True)
            put(again, at[(n > 1) | is_set(once, at)])
            put(once, at)
        for start in range(0, len(once), SLICE_BYTES):
            part = slice(start, start + SLICE_BYTES)
            if once[part].any():
                yield pd.DataFrame({"start": [start], "once": [once[part].tobytes()], "again": [again[part].tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for start, *pair in zip(batch["start"], batch["once"], batch["again"], strict=True):
                once, again = (np.frombuffer(part, np.uint8) for part in pair)
                if start in slices:
                    before = slices[start]
                    slices[start] = [before[0] | once, before[1] | again | (before[0] & once)]
                else:
                    slices[start] = [once, again]
        for start, (_, again) in slices.items():
            if again.any():
                yield pd.DataFrame({"start": [start], "again": [again.tobytes()]})

    filled = docs.select("text").mapInPandas(fill, "start int, once binary, again binary")
    whole = np.zeros(bits // 8, np.uint8)
    for row in filled.repartition("start").mapInPandas(merge, "start int, again binary").toLocalIterator():
        whole[row["start"]:row["start"] + len(row["again"])] = np.frombuffer(row["again"], np.uint8)
    return whole


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> DataFrame:
    """Digests of the lines each document loses: doc_id, lost_lines (array of binary)."""
    again = docs.sparkSession.sparkContext.broadcast(seen_again(docs, min_chars, bits))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                own = list(keys_of(text, min_chars))
                ids += [doc_id] * len(own)
                keys += own
            hit = np.flatnonzero(is_set(again.value, bits_of(keys, bits)))
            yield pd.DataFrame({"doc_id": [ids[i] for i in hit], "line": [keys[i] for i in hit]})

    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = written(named.mapInPandas(suspects, "doc_id long, line binary"), "line-suspects")
    firsts = (found.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("line", "first"))
    firsts = written(firsts, "line-firsts")  # a plain table, so that Spark can split the join where a line is common
    return (found.join(firsts, "line").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("line").alias("lost_lines")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without lines that an earlier document (a smaller doc_id) holds.

    Lines are compared without outer blanks and ASCII case; those under ``min_chars``
    characters stay.  Replaces ``text`` and adds ``n_lines`` (before) and
    ``n_dropped``, replacing columns of these names.  A NULL text is one empty line and
    stays NULL; a document without doc_id keeps its lines; rows with one doc_id are one document.
    """

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, digests in zip(texts, lost, strict=True):
            lines = (text or "").split("\n")
            drop = {bytes(d) for d in digests} if digests is not None else ()
            kept = [x for x in lines if line_key(x, min_chars) not in drop] if drop else lines
            rows.append((text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    lost = repeated_lines(docs, min_chars, bits).withColumnRenamed("doc_id", "lost_by")
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    cleaned = (docs.select(*others).join(lost, F.col("doc_id") == F.col("lost_by"), "left")
               .withColumn("lost_lines", clean("text", "lost_lines")))
    return cleaned.select(*[F.col("lost_lines.text").alias(c) if c == "text" else F.col(c) for c in others],
                          "lost_lines.n_lines", "lost_lines.n_dropped")
