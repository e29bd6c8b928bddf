"""Near-duplicate texts by weighted Jaccard similarity of their runs of five words.

Signatures follow BagMinHash.  A run that occurs c times covers the weights from 0
to c.  Weights are cut at 1, 2, 4, 8, ..., and each interval has a Poisson process
whose rate is its length; every event falls on a random register and a random
weight, and counts if that weight is covered.  A register keeps the earliest
event.  Two texts have a register in common with the probability of their
weighted Jaccard similarity.

Texts that agree on a band of registers become neighbours in a sorted order, and
neighbours are linked if the overlap of their runs, counted with repeats, is high
enough.  That joins most groups with few comparisons.  Where texts that agree on a
band are still in separate classes, all of them are then compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksync.llm.components import connected, without_loops
from marksync.llm.shingles import counted, groups_of_texts, mixed, shingle_hashes
from marksync.llm.tables import written

BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
LEAST_SIMILARITY = 0.8
#: Distances in the sorted order at which texts are compared, in rounds; later rounds
#: skip texts that are linked already.
ROUNDS = ((1,), (2, 3, 4))
#: Texts compared all with all are cut into parts of about this many bytes, and any two
#: parts are compared in one place.  Each text counts for at least ``TEXT_BYTES``.
PART_BYTES, TEXT_BYTES = 1 << 20, 1 << 11
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(texts: list[bytes]) -> np.ndarray:
    """A row of registers for each text; a text without words has only infinities."""
    registers = np.full((len(texts), REGISTERS), np.inf)
    terms, owners = shingle_hashes(texts)
    if not len(terms):
        return registers
    terms, owners, counts = counted(terms, owners)
    weights = np.bincount(owners, counts, minlength=len(texts))
    # One process for each interval that the count reaches: up to 1, 2, 4, 8, ...
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    of = np.repeat(np.arange(len(terms)), levels)
    level = np.arange(len(of)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    length = np.where(level == 0, 1.0, low)
    seeds = mixed(terms[of] + level.astype(np.uint64) * _STEP)
    owner, covered = owners[of], counts[of]

    # By this time all registers of a text are filled, but for one text in 150.
    until = REGISTERS * (np.log(REGISTERS) + 5) / np.maximum(weights, 1)
    waiting = np.arange(len(of))
    while len(waiting):
        running, n = waiting, 1
        while len(running):
            # The first n events of each process; those found before are found again.
            draws = mixed(seeds[running, None] + np.arange(1, n + 1, dtype=np.uint64) * _STEP)
            times = np.cumsum(-np.log(((draws >> np.uint64(11)) + 0.5) / 2.0 ** 53) / length[running, None], axis=1)
            spots = mixed(draws)
            at = low[running, None] + length[running, None] * ((spots >> np.uint64(32)) / 2.0 ** 32)
            hit = (times <= until[owner[running], None]) & (at < covered[running, None])
            place = owner[running, None] * REGISTERS + (spots & np.uint64(0xFFFFFFFF)).astype(np.int64) % REGISTERS
            np.minimum.at(registers.reshape(-1), place[hit], times[hit])
            running = running[times[:, -1] <= until[owner[running]]]
            n *= 4
        unfilled = np.isinf(registers).any(axis=1) & (weights > 0)
        until[unfilled] *= 2
        waiting = np.flatnonzero(unfilled[owner])
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    rows = registers.view(np.uint64).reshape(len(registers), BANDS, ROWS)
    key = np.zeros(rows.shape[:2], np.uint64)
    for k in range(ROWS):
        key = mixed(key * _STEP + rows[:, :, k])
    return key.view(np.int64)


def signed_texts(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, a digest of its words, its size in bytes, and its band keys."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, held in groups_of_texts(batch["text"]):
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[first : first + len(held)],
                    "words": [hashlib.blake2b(b" ".join(t.split()), digest_size=16).digest() for t in held],
                    "size": [len(t) for t in held],
                    "bands": list(band_keys(signatures(held)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, words binary, size long, bands array<long>")


def neighbours(texts: DataFrame, distances: tuple[int, ...]) -> DataFrame:
    """Pairs (a <= b) of texts (id, bands) that share a band and stand close in its order.

    Texts with equal bands are ordered by the two bands that follow, which brings the most
    alike together.  Sorting by range spreads a large group over several tasks.  The first
    and last text of a task may share a band only with texts of the next one; they are
    paired with themselves, so every text that shares a band is in some pair.
    """
    following = [F.get("bands", (F.col("band") + k) % BANDS).alias(f"then{k}") for k in (1, 2)]
    rows = texts.select("id", "bands", F.posexplode("bands").alias("band", "key")).select("id", "band", "key", *following)
    order = ["band", "key", "then1", "then2", "id"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            new = 0 if held is None else len(held)
            ids, bands, keys = (rows[c].to_numpy() for c in ("id", "band", "key"))
            for d in distances:
                at = np.arange(max(d, new), len(rows))
                at = at[(keys[at] == keys[at - d]) & (bands[at] == bands[at - d])]
                yield pd.DataFrame({"a": np.minimum(ids[at], ids[at - d]), "b": np.maximum(ids[at], ids[at - d])})
            if held is None:
                yield pd.DataFrame({"a": ids[:1], "b": ids[:1]})
            held = rows.tail(max(distances))
        if held is not None:
            yield pd.DataFrame({"a": held["id"].tail(1), "b": held["id"].tail(1)})

    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(link, "a long, b long").distinct())


def run_sets(docs: DataFrame) -> DataFrame:
    """The runs of each text as packed sorted integers: id, runs.  Repeats are numbered, so
    that comparing sets counts them."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, held in groups_of_texts(batch["text"]):
                terms, owners, counts = counted(*shingle_hashes(held))
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                terms = mixed(np.repeat(terms, counts) + nth.astype(np.uint64)).astype(np.uint32)
                ends = np.cumsum(np.bincount(np.repeat(owners, counts), minlength=len(held)))
                yield pd.DataFrame({"id": batch["doc_id"].to_numpy()[first : first + len(held)],
                                    "runs": [np.unique(x).tobytes() for x in np.split(terms, ends[:-1])]})

    return docs.mapInPandas(pack, "id long, runs binary").dropDuplicates(["id"])


def common_runs(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of runs that each set of ``left`` has in common with each of ``right``."""
    common = np.zeros((len(left), len(right)), np.float32)
    terms = [np.concatenate(side) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (left, right)]
    shared = np.intersect1d(*terms)
    if not len(shared):
        return common
    places = []
    for side in (0, 1):
        at = np.minimum(np.searchsorted(shared, terms[side]), len(shared) - 1)
        held = shared[at] == terms[side]
        at, of = at[held], owners[side][held]
        order = np.argsort(at, kind="stable")
        places.append((at[order], of[order]))
    step = 4096
    for start in range(0, len(shared), step):
        width = min(step, len(shared) - start)
        tables = []
        for (at, of), n in zip(places, common.shape, strict=True):
            part = slice(*np.searchsorted(at, (start, start + width)))
            tables.append(np.zeros((n, width), np.float32))
            tables[-1][of[part], at[part] - start] = 1
        common += tables[0] @ tables[1].T
    return common


def links_between_classes(texts: DataFrame, roots: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between texts that share a band and are alike, where a band joins several classes.

    All such texts are compared; links that only repeat what others of a task connect are left out.

    ``texts`` has id, size and bands, ``roots`` the class (root) of linked ids, ``sets`` the
    runs of every text that shares a band.  A large group is cut into parts, and each two
    parts are compared in a task of their own.
    """
    known = texts.join(roots.withColumnRenamed("id", "of"), F.col("id") == F.col("of"), "left")
    members = known.select("id", F.greatest("size", F.lit(TEXT_BYTES)).alias("size"), F.coalesce("root", "id").alias("root"),
                           F.posexplode("bands").alias("band", "key"))
    # Bands with the same members are compared once.
    groups = (members.groupBy("band", "key")
              .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"),
                   F.bit_xor(F.xxhash64("id")).alias("held"), F.ceil(F.sum("size") / PART_BYTES).cast("int").alias("parts"))
              .where("low < high").groupBy("n", "held")
              .agg(F.min(F.struct("band", "key", "parts")).alias("g")).select("g.*"))
    own = F.pmod(F.xxhash64("id", "band"), "parts").cast("int")
    placed = (members.join(groups, ["band", "key"])
              .select("id", "root", "band", "key", own.alias("own"),
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .select("id", "root", (F.col("own") > F.col("other")).alias("is_right"),
                      F.xxhash64("band", "key", F.least("own", "other"), F.greatest("own", "other")).alias("block")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, roots, is_right = (rows[c].to_numpy() for c in ("id", "root", "is_right"))
        runs = [np.frombuffer(x, np.uint32) for x in rows["runs"]]
        sizes = np.array([len(x) for x in runs])
        left = np.flatnonzero(~is_right)
        right = np.flatnonzero(is_right) if is_right.any() else left
        if not len(left):
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        both = common_runs([runs[i] for i in left], [runs[i] for i in right]).astype(float)
        alike = both / np.maximum(1, sizes[left][:, None] + sizes[right] - both) >= least
        a, b = np.nonzero(alike & (roots[left][:, None] != roots[right]))
        a, b = ids[left[a]], ids[right[b]]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for part in np.split(np.arange(len(blocks)), np.flatnonzero(blocks[1:] != blocks[:-1]) + 1):
                if held and len(part) and held[-1]["block"].iloc[0] != blocks[part[0]]:
                    yield compare(pd.concat(held) if len(held) > 1 else held[0])
                    held = []
                if len(part):
                    held.append(batch.iloc[part[0] : part[-1] + 1])
        if held:
            yield compare(pd.concat(held))

    return (placed.join(sets, "id").repartition("block").sortWithinPartitions("block")
            .mapInPandas(lambda batches: without_loops(link(batches)), "a long, b long").distinct())


def joined_classes(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """The classes (id, root) after ``links`` (a, b) are added; one link for each id stands for the earlier ones."""
    if roots is not None:
        links = links.union(roots.where("id <> root").select("root", "id"))
    return connected(links)


def near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The class of each document of ``docs`` (doc_id, text): doc_id, class_id.

    ``class_id`` is the smallest doc_id of the texts linked by a similarity of at least
    ``least``, directly or through others.  Texts with the same words, whatever their
    blanks and ASCII case, are one text; all texts without words, NULL included, are
    one.  Under five words a text has only copies.  Rows without doc_id are left out.
    """

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(both / max(1, len(a) + len(b) - both))
        return pd.Series(out, dtype=float)

    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(signed_texts(docs), "signatures")
    texts = written(signed.groupBy("words").agg(F.min("doc_id").alias("id"), F.max("size").alias("size"),
                                                 F.first("bands").alias("bands")), "texts")
    sets, roots = None, None
    for distances in ROUNDS:
        pairs = neighbours(texts, distances)
        if sets is None:
            pairs = written(pairs, "pairs")
            # The ids grow with the documents, so they are shuffled, not broadcast, at every size.
            compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
            sets = written(run_sets(docs.join(compared, "doc_id", "left_semi")), "run-sets")
        else:
            for side in ("a", "b"):
                own = roots.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}"))
                pairs = pairs.join(own, side, "left")
            pairs = pairs.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
        found = (pairs.join(sets.select(F.col("id").alias("a"), F.col("runs").alias("runs_a")), "a")
                 .join(sets.select(F.col("id").alias("b"), F.col("runs").alias("runs_b")), "b")
                 .where(similarity("runs_a", "runs_b") >= least).select("a", "b"))
        roots = joined_classes(roots, written(found, "near-links"))
    found = written(links_between_classes(texts, roots, sets, least), "near-links")
    if not found.isEmpty():
        roots = joined_classes(roots, found)
    classes = texts.join(roots.withColumnRenamed("id", "of"), F.col("id") == F.col("of"), "left").select(
        "words", F.coalesce("root", "id").alias("class_id"))
    return signed.select("doc_id", "words").join(written(classes, "classes"), "words").select("doc_id", "class_id")
