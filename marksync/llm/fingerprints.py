"""SimHash fingerprints of texts, and a search for all fingerprints within a Hamming radius.

Every term of a text (a run of five words) votes on each bit of the fingerprint
with the sign of that bit in the term's hash and a weight that grows with the
square root of the term's count.  Two fingerprints differ in the share of bits
that the angle between the texts' term vectors sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marksync.llm.shingles import counted, groups_of_texts, shingle_hashes
from marksync.llm.tables import written

BITS = 128
#: Bits in which texts that share 80% of their terms differ, on average.
RADIUS = 20
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


def fingerprints(texts: list[str | None]) -> list[str]:
    """Fingerprints as 32 hexadecimal digits; a text without words has only zeros."""
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for first, held in groups_of_texts(texts):
        terms, owners = shingle_hashes(held)
        if not len(terms):
            continue
        terms, owners, counts = counted(terms, owners)
        weights = np.sqrt(counts)
        second = (terms ^ (terms >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        hashed = np.stack([terms, second ^ (second >> np.uint64(32))], axis=1).view(np.uint8)
        votes = np.zeros((len(held), BITS), np.float32)
        for byte in range(BITS // 8):  # the weight of each byte value, then of its eight bits
            at = owners * 256 + hashed[:, byte]
            by_value = np.bincount(at, weights, minlength=len(held) * 256).reshape(len(held), 256)
            votes[:, byte * 8 : byte * 8 + 8] = by_value.astype(np.float32) @ _SIGNS
        out[first : first + len(held)] = np.packbits(votes > 0, axis=1)
    return [row.tobytes().hex() for row in out]


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text; NULL counts as empty."""
    return pd.Series(fingerprints(list(texts)), dtype=object)


def hamming(a: Column, b: Column) -> Column:
    def signed(fp: Column, i: int) -> Column:
        return F.conv(F.substring(fp, 1 + i * 8, 8), 16, 10).cast("long")

    parts = [F.bit_count(signed(a, i).bitwiseXOR(signed(b, i))) for i in range(BITS // 32)]
    return sum(parts[1:], parts[0])


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, 0 to 1."""
    return F.lit(1.0) - hamming(a, b) / F.lit(float(BITS))


def count_near(held: np.ndarray, fps: np.ndarray, n: np.ndarray, radius: int) -> np.ndarray:
    """For each row of ``held``, the sum of ``n`` over all rows of ``fps`` within ``radius`` bits.

    Both hold one row of 16 bytes for each fingerprint.  Every pair is compared, but only few
    go beyond the first half of the bits.
    """
    found = np.zeros(len(held), np.int64)
    first, second = np.ascontiguousarray(held.view(np.uint64).T)
    for (own_first, own_second), times in zip(fps.view(np.uint64), n, strict=True):
        bits = np.bitwise_count(first ^ own_first)
        at = np.flatnonzero(bits <= radius)
        found[at[bits[at] + np.bitwise_count(second[at] ^ own_second) <= radius]] += times
    return found


def as_bytes(fps: Iterable[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fps)), np.uint8).reshape(-1, BITS // 8)


def count_within_radius(queries: DataFrame, stored: DataFrame, radius: int = RADIUS, at_once: int = 1 << 17) -> DataFrame:
    """How many rows of ``stored`` have a fingerprint within ``radius`` bits: fingerprint, n_alike.

    Both inputs have the column fingerprint; the result has one row for each distinct one
    of ``queries``.  About ``at_once`` queries are sent to all tasks at a time, 16 bytes each,
    and only counts come back, so neither copies nor near copies of one text gather anywhere.
    """
    spark = queries.sparkSession
    asked = written(queries.select("fingerprint").distinct(), "asked-fingerprints")
    n_parts = -(-asked.count() // at_once)
    counts = spark.createDataFrame([], "fingerprint string, n_alike long")
    for part in range(n_parts):
        own = asked.where(F.pmod(F.xxhash64("fingerprint"), F.lit(n_parts)) == part)
        names = sorted(row["fingerprint"] for row in own.toLocalIterator())
        if names:
            counts = counts.union(_counted_near(spark.sparkContext.broadcast(as_bytes(names)), stored, radius))
    return counts.groupBy("fingerprint").agg(F.sum("n_alike").alias("n_alike"))


def _counted_near(asked: Broadcast[np.ndarray], stored: DataFrame, radius: int) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(asked.value), np.int64)
        for batch in batches:
            fps, n = np.unique(batch["fingerprint"].to_numpy(str), return_counts=True)
            total += count_near(asked.value, as_bytes(fps), n, radius)
        at = np.flatnonzero(total)
        if len(at):
            yield pd.DataFrame({"fingerprint": [asked.value[i].tobytes().hex() for i in at], "n_alike": total[at]})

    return stored.select("fingerprint").mapInPandas(count, "fingerprint string, n_alike long")


def with_next(docs: DataFrame, columns: list[str], n_blocks: int) -> DataFrame:
    """Add ``next``: a struct of ``columns`` of the row with the next smaller doc_id.

    The smallest doc_id is followed by the largest; a NULL one counts as smaller than all.
    Ids are cut into about ``n_blocks`` blocks at quantiles, so no task orders the whole
    table.  The head of each block, its largest id, is also read at the end of the block above.
    """
    shares = [i / n_blocks for i in range(1, n_blocks)] + [1.0]
    found = docs.select(F.percentile_approx("doc_id", shares, 100 * n_blocks)).first()[0] or [0]
    heads = np.unique(np.array(found, np.int64))

    @F.pandas_udf("array<int>")
    def blocks(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(heads, ids.to_numpy())
        is_head = heads[np.minimum(at, len(heads) - 1)] == ids.to_numpy()
        return pd.Series([[k, (k + 1) % len(heads)] if head else [k] for k, head in zip(at, is_head, strict=True)],
                         dtype=object)

    lowest = F.lit(-(1 << 63)).cast("long")
    read = docs.select("*", F.posexplode(blocks(F.coalesce(F.col("doc_id").cast("long"), lowest)))
                       .alias("is_extra", "block"))
    down = Window.partitionBy("block").orderBy("is_extra", F.col("doc_id").desc_nulls_last())
    return (read.withColumn("next", F.struct(*[F.lead(c).over(down).alias(c) for c in columns])).where("is_extra = 0")
            .drop("is_extra", "block"))


def compare_with_edits(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How the fingerprint of each text of ``docs`` (doc_id, text) stands a large edit.

    The edit replaces the last third of the text by the beginning of the next document, in
    descending doc_id.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and the likeness of the fingerprint to the edited text's and to
    the next document's.  ``n_alike`` counts the documents within ``radius`` bits, itself
    included, for every doc_id divisible by 50, and is NULL elsewhere.
    A NULL text is empty; repeated rows are documents of their own.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    linked = with_next(texts.withColumn("fingerprint", fingerprint("text")), ["text", "fingerprint"], n_blocks)
    n_chars = F.length("text")
    cut = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - cut), F.substring("next.text", F.lit(1), cut))
    compared = (linked.select("doc_id", n_chars.cast("long").alias("n_chars"), "fingerprint",
                              F.col("next.fingerprint").alias("next_fingerprint"), edited.alias("edited"))
                .withColumn("edited_fingerprint", fingerprint("edited"))
                .select("doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint",
                        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
    stored = written(compared, "fingerprints")
    is_query = F.coalesce(F.col("doc_id") % 50 == 0, F.lit(False))
    queries = stored.where(is_query)
    alike = count_within_radius(queries, stored, radius)
    return (queries.join(alike, "fingerprint").select(*stored.columns, "n_alike")
            .union(stored.where(~is_query).withColumn("n_alike", F.lit(None).cast("long"))))
