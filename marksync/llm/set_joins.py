"""Link texts that share nearly all of their runs of three words.

Texts are compared as sets of runs.  A set of n runs can only be 90% alike with sets
that differ from it by n / 9 runs at most.  The runs' hashes are XORed into the words
of a sketch, each into one, so two sketches differ in no more words than the sets
differ in runs.  With more words than may differ, the sketches of two linked sets have
words in common, and joining on the words finds all links.  Sizes are divided into
bands, with a number of words for each; a set also has the sketch of the next lower
band if it may have links there.

First, sets with a word in common are compared with the first of them only.  Where
that leaves several classes, all sets outside the largest class are then compared with
all others.  There, a second sketch, in which each run flips one bit, sorts out most
pairs: it differs in no more bits than the sets differ in runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksync.llm.components import connected
from marksync.llm.shingles import counted, groups_of_texts, mixed, shingle_hashes
from marksync.llm.tables import written

RUN_WORDS = 3
#: Sets are linked if 100 times the common runs reach this many times all their runs.
PERCENT = 90
#: A band's sizes end where they have grown by this much.
BAND_GROWTH = 1.25
#: Words in common beyond the one that two linked sets must have.  A set with no more
#: empty words than these needs no join on them; such words are the same in many sets.
SPARE = 2
#: Bytes of the sketches in which runs flip bits.
SKETCH_BYTES = 256
#: Sets of a large group that are compared in one place, on each side.
PART = 1024
#: Bits of the filter of ids whose sets are compared: 16 MB, sent to every task.
FILTER_BITS = 1 << 27


def most_different(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Runs by which a linked set of ``size`` runs or more may differ from one of ``size`` runs."""
    return size * (100 - percent) // percent


def bands_of(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the set, band and number of words for each sketch that the sets of these sizes need.

    A set that is too small to be linked with any but an equal one needs none.
    """
    least = -(-percent // (100 - percent))
    edges = [least]
    while edges[-1] <= sizes.max(initial=0):
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    edges = np.array(edges)
    band = np.searchsorted(edges, sizes, side="right") - 1
    own = np.flatnonzero(band >= 0)
    # The smallest set that this one may be linked with.
    partner = -(-sizes * percent // 100)
    guest = np.flatnonzero((band > 0) & (partner < edges[np.maximum(band, 0)]))
    of, band = np.r_[own, guest], np.r_[band[own], band[guest] - 1]
    return of, band, most_different(edges[band + 1] - 1, percent) + 1 + SPARE if len(of) else band


def sketched_sets(docs: DataFrame, percent: int) -> DataFrame:
    """For each row: doc_id, a digest of its set of runs, the set's size, and its sketches."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, held in groups_of_texts(batch["text"]):
                runs, owners, _ = counted(*shingle_hashes(held, RUN_WORDS))
                sizes = np.bincount(owners, minlength=len(held))
                ends = np.cumsum(sizes)
                of, band, n_words = bands_of(sizes, percent)
                starts = np.cumsum(n_words) - n_words
                words = np.zeros(n_words.sum(), np.uint64)
                # Every run once for each sketch of its set.
                each = sizes[of]
                at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat((ends - sizes)[of], each)
                spots = mixed(runs[at])
                place = np.repeat(starts, each) + ((spots >> np.uint64(32)) % np.repeat(n_words, each).astype(np.uint64)).astype(np.int64)
                np.bitwise_xor.at(words, place, runs[at])
                sketches = [[] for _ in held]
                for i, b, start, n in zip(of, band, starts, n_words, strict=True):
                    own = words[start : start + n].view(np.int64)
                    sketches[i].append({"band": b, "words": own, "joins_empty": (own == 0).sum() > SPARE})
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[first : first + len(held)],
                    "runs": [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in np.split(runs, ends[:-1])],
                    "size": sizes, "sketches": sketches})

    return docs.mapInPandas(sketch, "doc_id long, runs binary, size long, "
                                     "sketches array<struct<band int, words array<long>, joins_empty boolean>>")


def in_common(sketches: DataFrame) -> DataFrame:
    """The sets (id) that have a word in common with others: band, key of the word, id, and
    the first such id that its task knows.

    Sorting by range spreads a frequent word over several tasks.  The first and last word of
    a task may also stand in the next one, so they are returned even for a single set.
    """
    words = (sketches.select("id", "band", "joins_empty", F.posexplode("words").alias("place", "word"))
             .where("word <> 0 OR joins_empty")
             .select("band", F.xxhash64("band", "place", "word").alias("key"), "id"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, waiting = None, None
        for batch in batches:
            if waiting is not None:
                batch = pd.concat([waiting, batch])
            keys, ids = batch["key"].to_numpy(), batch["id"].to_numpy()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            lengths = np.diff(np.r_[starts, len(keys)])
            firsts = ids[starts]
            if first is not None and first[0] == keys[0]:
                firsts[0] = first[1]
            shared = lengths > 1
            shared[0] |= first is None or first[0] == keys[0]
            # A last word that has one set so far is decided with the next batch.
            waiting = None if shared[-1] else batch.tail(1)
            first = (keys[-1], firsts[-1]) if shared[-1] else first or (keys[0], firsts[0])
            yield batch.assign(first=np.repeat(firsts, lengths))[np.repeat(shared, lengths)]
        if waiting is not None:
            yield waiting.assign(first=waiting["id"])

    return (words.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
            .mapInPandas(find, "band int, key long, id long, first long"))


def spot(doc_id: str) -> Column:
    """The bit of an id in ``filter_of``."""
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))


def filter_of(ids: DataFrame) -> np.ndarray:
    """A filter of fixed size, as 64-bit words, that holds all ``ids`` (id) and some others."""
    bits = (ids.select(spot("id").alias("at")).groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 AS int))")).alias("bits")).toPandas())
    held = np.zeros(FILTER_BITS // 64, np.int64)
    held[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return held


def bit_sketches(runs: list[np.ndarray]) -> np.ndarray:
    """A row of ``SKETCH_BYTES`` for each set, in which every run has flipped one bit."""
    width = 8 * SKETCH_BYTES
    flips = np.concatenate([x % np.uint32(width) for x in runs]) + np.repeat(np.arange(len(runs)) * width, [len(x) for x in runs])
    return np.packbits((np.bincount(flips, minlength=len(runs) * width) & 1).astype(bool)).reshape(len(runs), SKETCH_BYTES)


def run_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The runs of each text as packed sorted integers, their number, and a sketch: id, size, sketch, runs.

    Most texts whose id isn't among ``ids`` are left out, which saves shuffling whole texts.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(ids))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["at"].to_numpy()
            batch = batch[(wanted.value[at >> 6] >> (at & 63)) & 1 == 1]
            for first, held in groups_of_texts(batch["text"]):
                runs, owners, _ = counted(*shingle_hashes(held, RUN_WORDS))
                ends = np.cumsum(np.bincount(owners, minlength=len(held)))
                # Half of each hash is enough to count what two sets have in common.
                sets = [np.sort(x.astype(np.uint32)) for x in np.split(runs, ends[:-1])]
                yield pd.DataFrame({"id": batch["doc_id"].to_numpy()[first : first + len(held)], "size": [len(x) for x in sets],
                                    "sketch": [x.tobytes() for x in bit_sketches(sets)], "runs": [x.tobytes() for x in sets]})

    return (docs.select("doc_id", "text", spot("doc_id").alias("at"))
            .mapInPandas(pack, "id long, size long, sketch binary, runs binary").dropDuplicates(["id"]))


def are_alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are alike."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([are_alike(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), percent)
                          for a, b in zip(left, right, strict=True)], dtype=bool)

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("runs").alias("runs_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("runs").alias("runs_b")), "b")
            .where(alike("runs_a", "runs_b")).select("a", "b"))


def links_between_classes(shared: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of different classes that have a word in common.

    ``roots`` has the class (root) of linked ids.  Where a word has sets of several classes,
    those outside its largest class are compared with all others, in parts of bounded size.
    """
    known = (shared.select("band", "key", "id").join(roots.withColumnRenamed("id", "of"), F.col("id") == F.col("of"), "left")
             .select("band", "key", "id", F.coalesce("root", "id").alias("root")))
    classes = known.groupBy("band", "key", "root").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("held"))
    groups = (classes.groupBy("band", "key")
              .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.sum("n").alias("n"), F.max("n").alias("most"),
                   F.bit_xor("held").alias("held"), F.max_by("root", F.struct("n", "root")).alias("largest"))
              .where("low < high")
              # Words with the same sets are compared once.
              .groupBy("n", "held").agg(F.min(F.struct("band", "key", "largest", "most")).alias("g")).select("g.*", "n")
              .select("band", "key", "largest", F.ceil(F.col("n") / PART).cast("int").alias("parts"),
                      F.ceil((F.col("n") - F.col("most")) / PART).cast("int").alias("outer_parts")))
    members = written(known.join(groups, ["band", "key"]), "between-classes")
    own = F.pmod(F.xxhash64("id", "key"), F.col("parts")).cast("int")
    outer = F.pmod(F.xxhash64("id", "key"), F.col("outer_parts")).cast("int")
    place = lambda i, j: F.xxhash64("band", "key", i, j).alias("block")
    all_sets = (members.select("*", F.explode(F.sequence(F.lit(0), F.col("outer_parts") - 1)).alias("to"))
                .select("id", "root", F.lit(False).alias("is_outer"), place("to", own)))
    outsiders = (members.where("root <> largest").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("to"))
                 .select("id", "root", F.lit(True).alias("is_outer"), place(outer, "to")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        ids, roots, is_outer = (rows[c].to_numpy() for c in ("id", "root", "is_outer"))
        sizes = rows["size"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        others = np.flatnonzero(~is_outer)
        for i in np.flatnonzero(is_outer):
            low, high = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
            allowed = most_different(low, percent)
            to = (high - low <= allowed) & (roots[others] != roots[i])
            to[to] = np.bitwise_count(sketches[others[to]] ^ sketches[i]).sum(axis=1, dtype=np.int64) <= allowed[to]
            near = others[to]
            a.append(np.minimum(ids[i], ids[near]))
            b.append(np.maximum(ids[i], ids[near]))
        return pd.DataFrame({"a": np.concatenate([ids[:0], *a]), "b": np.concatenate([ids[:0], *b])})

    def compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            blocks = held["block"].to_numpy()
            *whole, last = np.split(np.arange(len(blocks)), np.flatnonzero(blocks[1:] != blocks[:-1]) + 1)
            for part in whole:
                yield compare(held.iloc[part])
            held = held.iloc[last]
        if held is not None and len(held):
            yield compare(held)

    close = (all_sets.union(outsiders).join(sets.select("id", "size", "sketch"), "id")
             .repartition("block").sortWithinPartitions("block").mapInPandas(compare_blocks, "a long, b long").distinct())
    return linked(written(close, "close-sets"), sets, percent)


def link_by_runs(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The component of each document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked if their common runs of three words are at least ``percent`` % of
    the runs that either has; ``component_id`` is the smallest doc_id that links lead to.  Words
    are compared without regard to ASCII case.  A text of one or two words has one run, all of
    it; one without words, NULL included, has none and is linked with nothing.  Repeated rows
    each return a row, other columns and rows without doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(sketched_sets(docs, percent), "sketches")
    # Equal sets are one from here on.
    distinct = written(signed.where("size > 0").groupBy("runs").agg(F.min("doc_id").alias("id")), "distinct-sets")
    sketches = (signed.join(distinct.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                .select(F.col("doc_id").alias("id"), F.inline("sketches")))
    shared = written(in_common(sketches), "words-in-common")
    pairs = shared.where("first <> id").select(F.least("first", "id").alias("a"), F.greatest("first", "id").alias("b")).distinct()
    sets = written(run_sets(docs, shared.select("id")), "run-sets")
    links = written(linked(pairs, sets, percent), "links")
    roots = connected(links)
    more = written(links_between_classes(shared, roots, sets, percent), "links")
    if not more.isEmpty():
        roots = connected(links.union(more))
    classes = distinct.join(roots.withColumnRenamed("id", "of"), F.col("id") == F.col("of"), "left").select(
        "runs", F.coalesce("root", "id").alias("component_id"))
    return (signed.select("doc_id", "size", "runs").join(written(classes, "classes"), "runs", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
