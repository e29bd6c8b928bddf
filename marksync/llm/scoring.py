"""Score texts with a language model over bytes: context-tree weighting.

A byte is eight binary decisions, each with its own counts in every context of
0 to 5 preceding bytes.  A Krichevsky-Trofimov estimate gives a probability for
each context's counts.  Context-tree weighting mixes the estimates of all depths:
a context is weighed against the contexts that extend it by how well either
explains the counts.

Spark counts all runs of six bytes.  A task takes runs whose last contexts agree in
their two latest bytes, so it holds that whole part of the tree and no task needs more.
What lies above, contexts of one byte and none, has a fixed size and is summed up on
the driver.  Every run of every text gets its probability that way.  The probabilities
of the most frequent runs go to all tasks; others are joined by Spark, so the size of
that table decides where a run is looked up, not what it scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksync.llm.shingles import groups_of_texts, word_hashes
from marksync.llm.tables import most_frequent, written

DEPTH = 5
#: Contexts of more bytes than this are weighed by the task that holds their runs.
UPPER = 1
END = b"\x03"
HALF = math.log(0.5)
#: Runs, and words, whose values every task holds: 16 bytes each.
HELD = 1 << 20
#: Runs that are weighed together, in whole parts of the tree.
PART_RUNS = 1 << 18

Levels = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and their end marks, it and the ``DEPTH`` before as one integer;
    and where each text begins.  Before a text stand line feeds."""
    lead = b"\n" * DEPTH
    joined = np.frombuffer(b"".join(lead + t + END for t in texts), np.uint8).astype(np.int64)
    runs = np.zeros(len(joined), np.int64)
    for k in range(DEPTH + 1):
        runs[DEPTH:] |= joined[DEPTH - k : len(joined) - k] << (8 * k)
    sizes = np.array([len(t) + 1 for t in texts])
    scored = np.ones(len(joined), bool)
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    scored[(starts[:, None] + np.arange(DEPTH)).reshape(-1)] = False
    return runs[scored], np.cumsum(sizes) - sizes


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after shifting the argument up by 6."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts, by Krichevsky and Trofimov."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def decisions(runs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary decisions of counted runs: keys (context and path of bits so far), counts of 0 and of 1."""
    keys, zeros, ones = [], [], []
    for bit in range(8):
        taken = runs >> (7 - bit)  # context, then the first bits of the byte
        new = np.flatnonzero(np.r_[True, taken[1:] != taken[:-1]])
        total, taken = np.add.reduceat(n, new), taken[new]
        node, first = np.unique(taken >> 1, return_index=True)
        whole = np.add.reduceat(total, first)
        one = np.add.reduceat(np.where(taken & 1, total, 0), first)
        path = (node & ((1 << bit) - 1)) | (1 << bit)
        keys.append(((node >> bit) << 8) | path)
        zeros.append(whole - one)
        ones.append(one)
    keys, zeros, ones = (np.concatenate(x) for x in (keys, zeros, ones))
    order = np.argsort(keys)
    return keys[order], zeros[order], ones[order]


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool))


def grow(runs: np.ndarray, n: np.ndarray, depths: range, below: tuple[np.ndarray, np.ndarray] | None = None,
         ) -> tuple[Levels, tuple[np.ndarray, np.ndarray]]:
    """The tree over counted runs at these depths, deepest first.

    A level has the keys of its decisions, the estimate that the next bit is 1, and the weight of
    each context against the longer ones.  ``below`` has the log probabilities of the level under
    the first, by the key of its parent; those of the last level are returned beside the levels.
    """
    levels = {}
    for depth in depths:
        found, which = np.unique(runs & ((1 << (8 * (depth + 1))) - 1), return_inverse=True)
        counts = np.bincount(which, n, minlength=len(found)).astype(np.int64)
        keys, zeros, ones = decisions(found, counts) if len(found) else (found, counts, counts)
        alone = log_estimate(zeros, ones)
        weighted, weights = alone, np.ones(len(keys))
        if below is not None:
            at, known = find(keys, below[0])
            split = np.bincount(at[known], below[1][known], minlength=len(keys))
            weighted = np.logaddexp(HALF + alone, HALF + split)
            weights = np.exp(HALF + alone - weighted)
        levels[depth] = keys, (ones + 0.5) / (zeros + ones + 1), weights
        # A key without its oldest byte is its parent's.
        below = ((keys >> 8) & ((1 << (8 * max(depth - 1, 0))) - 1)) << 8 | keys & 255, weighted
    return levels, below


def log10_of(levels: Levels, runs: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each run after the others."""
    total = np.zeros(len(runs))
    for bit in range(8):
        path = ((runs & 255) >> (8 - bit)) | (1 << bit)
        chance, known = np.full(len(runs), 0.5), np.zeros(len(runs), bool)
        for depth in sorted(levels, reverse=True):
            keys, ones, weights = levels[depth]
            at, found = find(keys, (((runs >> 8) & ((1 << (8 * depth)) - 1)) << 8) | path)
            if found.any():
                own = ones[at]
                chance = np.where(found, np.where(known, weights[at] * own + (1 - weights[at]) * chance, own), chance)
                known |= found
        total += np.log10(np.where((runs >> (7 - bit)) & 1, chance, 1 - chance))
    return total


def parts_of_tree(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs and their counts, sorted by ``part``, in whole parts of about ``PART_RUNS`` together."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= PART_RUNS:
            rows = pd.concat(held)
            last = np.searchsorted(rows["part"].to_numpy(), rows["part"].iloc[-1])
            if last:
                yield rows["run"].to_numpy()[:last], rows["n"].to_numpy()[:last]
            held = [rows.iloc[last:]]
    if held:
        rows = pd.concat(held)
        yield rows["run"].to_numpy(), rows["n"].to_numpy()


def count_runs(docs: DataFrame) -> DataFrame:
    """Every run of the texts of ``docs`` (text, held_out), and how often texts that aren't held out have it: run, n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []

        def counts() -> pd.DataFrame:
            marked = np.concatenate(held)
            marked.sort()
            runs = marked >> 1
            new = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
            return pd.DataFrame({"run": runs[new], "n": np.add.reduceat(marked & 1, new)})

        for batch in batches:
            for first, texts in groups_of_texts(batch["text"]):
                runs, _ = byte_runs(texts)
                learned = ~batch["held_out"].to_numpy(bool)[first : first + len(texts)]
                # The lowest bit tells whether the run counts.
                held.append(runs << 1 | np.repeat(learned, [len(t) + 1 for t in texts]))
                if sum(map(len, held)) > 8 << 20:
                    yield counts()
                    held.clear()
        if held:
            yield counts()

    return docs.select("text", "held_out").mapInPandas(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def rate_runs(runs: DataFrame) -> DataFrame:
    """The log10 probability of each run's last byte after the others, learned from all ``runs`` (run, n): run, n, value."""
    part = F.shiftright("run", 8).bitwiseAND((1 << (8 * (UPPER + 1))) - 1)
    lower = range(DEPTH, UPPER, -1)
    parted = runs.withColumn("part", part).repartition("part").sortWithinPartitions("part")

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found, n in parts_of_tree(batches):
            _, (above, logs) = grow(found[n > 0], n[n > 0], lower)
            nodes, which = np.unique(above, return_inverse=True)
            yield pd.DataFrame({"node": nodes, "log": np.bincount(which, logs, minlength=len(nodes))})

    # A context of one byte and a decision: 65,280 rows at most, and as many runs of two bytes.
    below = parted.mapInPandas(weigh, "node long, log double").groupBy("node").agg(F.sum("log").alias("log")).toPandas()
    short = (runs.where("n > 0").groupBy(F.col("run").bitwiseAND((1 << (8 * (UPPER + 1))) - 1).alias("run"))
             .agg(F.sum("n").alias("n")).toPandas())
    upper, _ = grow(short["run"].to_numpy(np.int64), short["n"].to_numpy(np.int64), range(UPPER, -1, -1),
                    (below["node"].to_numpy(np.int64), below["log"].to_numpy(float)))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found, n in parts_of_tree(batches):
            levels, _ = grow(found[n > 0], n[n > 0], lower)
            yield pd.DataFrame({"run": found, "n": n, "value": log10_of(levels | upper, found)})

    return parted.mapInPandas(rate, "run long, n long, value double")


class Held:
    """Values of the most frequent keys, in a hash table; ``is_all`` tells whether there are no others."""

    def __init__(self, table: DataFrame, key: str, value: str, limit: int) -> None:
        rows, self.is_all = most_frequent(table, limit)
        rows = rows.select(key, F.col(value).cast("double")).toArrow()
        self.keys, self.values = rows[0].to_numpy(), rows[1].to_numpy()
        # At most half of the slots are taken; a key whose slot is taken goes to the next free one.
        self.bits = max(1, (2 * len(self.keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        waiting, at = np.arange(len(self.keys), dtype=np.int32), self.first_slot(self.keys)
        while len(waiting):
            free = self.slots[at] < 0
            self.slots[at[free]] = waiting[free]
            left = self.slots[at] != waiting
            waiting, at = waiting[left], (at[left] + 1) % len(self.slots)

    def first_slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 for others, and which keys must be looked up elsewhere."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.full(len(keys), not self.is_all)
        at = self.first_slot(keys)
        place = self.slots[at]
        # An empty slot, -1, stands for the last key, which is never the one looked for.
        waiting = np.flatnonzero((self.keys[place] != keys) & (place >= 0))
        while len(waiting):
            at[waiting] = (at[waiting] + 1) % len(self.slots)
            place[waiting] = self.slots[at[waiting]]
            waiting = waiting[(self.keys[place[waiting]] != keys[waiting]) & (place[waiting] >= 0)]
        known = place >= 0
        return np.where(known, self.values[place], 0.0), np.zeros(len(keys), bool) if self.is_all else ~known


def score_texts(docs: DataFrame, held: int = HELD) -> DataFrame:
    """Score every document of ``docs`` (doc_id, text, held_out), learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and
    bits_per_byte.  ``base_score`` is the log10 probability under the counts of single
    words, ``score`` under the context tree.  NULL texts are empty; rows that share a
    doc_id are one document, whose scores add up.
    """

    def vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [word_hashes(texts)[0] for _, texts in groups_of_texts(batch["text"])]
            found, n = np.unique(np.concatenate(held), return_counts=True)
            yield pd.DataFrame({"word": found.view(np.int64), "n": n})

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
    learned = named.where(~F.col("held_out"))
    runs = written(rate_runs(written(count_runs(named), "byte-runs")), "rated-runs")
    words = written(learned.select("text").mapInPandas(vocabulary, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    in_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # The end of each text is one more token, the same for all.
    ends = learned.count()
    total, smooth = in_words + ends, in_words + ends + 0.1 * (distinct + bool(ends) + 1)
    tables = docs.sparkSession.sparkContext.broadcast((Held(runs, "run", "value", held), Held(words, "word", "n", held)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_run, of_word = tables.value
        for batch in batches:
            for first, texts in groups_of_texts(batch["text"]):
                part, rows = slice(first, first + len(texts)), np.arange(len(texts))
                found, starts = byte_runs(texts)
                logs, other_runs = of_run.look_up(found)
                in_text = np.repeat(rows, np.diff(np.r_[starts, len(found)]))
                hashes, owners = word_hashes(texts)
                counts, other_words = of_word.look_up(hashes.view(np.int64))
                here = ~other_words
                sums = lambda x: np.bincount(owners[here], x[here], minlength=len(texts))
                lists = lambda keys, of, others: np.split(keys[others], np.searchsorted(of[others], rows[1:]))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[part], "held_out": batch["held_out"].to_numpy()[part],
                    "n_bytes": [len(t) + 1 for t in texts], "score": np.add.reduceat(logs, starts),
                    "n_tokens": np.bincount(owners, minlength=len(texts)) + 1,
                    "n_known": sums((counts > 0).astype(float)).astype(np.int64) + (ends > 0),
                    "base_score": sums(np.log10((counts + 0.1) / smooth)) + math.log10((ends + 0.1) / smooth),
                    "runs": lists(found, in_text, other_runs), "words": lists(hashes.view(np.int64), owners, other_words)})

    scored = written(named.mapInPandas(
        score, "doc_id long, held_out boolean, n_bytes long, score double, n_tokens long, n_known long, base_score double, "
               "runs array<long>, words array<long>"), "scores")
    none = F.lit(0).cast("long")
    rest = (scored.select("doc_id", F.explode("runs").alias("run")).join(runs, "run")
            .select("doc_id", F.col("value").alias("score"), none.alias("n_known"), F.lit(0.0).alias("base_score")))
    counts = F.coalesce("n", F.lit(0))
    more = (scored.select("doc_id", F.explode("words").alias("word")).join(words, "word", "left")
            .select("doc_id", F.lit(0.0).alias("score"), (counts > 0).cast("long").alias("n_known"),
                    F.log10((counts + 0.1) / F.lit(smooth)).alias("base_score")))
    return (scored.drop("runs", "words").unionByName(rest, allowMissingColumns=True).unionByName(more, allowMissingColumns=True)
            .groupBy("doc_id").agg(F.max("held_out").alias("held_out"), F.sum("n_bytes").alias("n_bytes"), *(
                F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score",
                    "score", (F.col("score") * (-1 / math.log10(2)) / F.col("n_bytes")).alias("bits_per_byte")))
