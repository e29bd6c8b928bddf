"""Align the tokens of two tokenizers and count which ids stand for the same bytes.

Both tokenizers start a new token at a space that follows a word, so a text is cut
there and each distinct piece of a batch is encoded and aligned once.  Everything
after that works on Arrow columns: token lists are flattened with the index of their
piece, running sums of token lengths give the byte at which each token ends, and a
hash join on (piece, end) finds the tokens of both sides that end together.  Each
batch counts its pairs of ids; Spark adds the counts up.

The counts of the most frequent pairs go to every task.  All others are joined by
Spark, so the size of that table decides where a count is looked up, not its value.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksync.llm.tables import most_frequent, written

#: Pairs of ids whose counts every task holds, 17 bytes each.
FREQUENT_PAIRS = 1 << 20
#: Bytes of text that are aligned together; a longer text is aligned alone.
BATCH_BYTES = 1 << 22

#: Where a byte-level BPE of this kind cuts texts before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Encoder = tuple[Callable[[list[str]], list[list[int]]], pa.Array]


def byte_level_encoder(model: bytes) -> Encoder:
    """A byte-level BPE (a tokenizers JSON file): texts to ids, and the bytes of every id."""
    from tiktoken import Encoding

    held = json.loads(model)["model"]
    # Printable bytes stand for themselves, all others for the characters from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in held["merges"]]
    # Tokens in the order in which they are merged, bytes first; the encoder returns places in it.
    order = [*byte_of, *merged]
    tokens = {token: bytes(byte_of[c] for c in token) for token in order}
    encoding = Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens.values())}, special_tokens={})
    ids = [held["vocab"][token] for token in tokens]
    spelled = [b""] * (max(ids) + 1)
    for i, token in zip(ids, tokens.values(), strict=True):
        spelled[i] = token
    return lambda texts: [[ids[x] for x in encoding.encode_ordinary(t)] for t in texts], pa.array(spelled, pa.binary())


def piece_encoder(model: bytes) -> Encoder:
    """A sentencepiece model, which puts a space before each text: texts that start with that
    space to ids, and the bytes of every id."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    held = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i in range(pieces.vocab_size()) for p in [pieces.id_to_piece(i)]]
    return lambda texts: pieces.encode([t[1:] for t in texts], num_threads=1), pa.array(held, pa.binary())


def cut_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Each text, with a space before it, cut before every space between a word and more text."""
    texts = pc.binary_join_element_wise("", texts, " ").cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]]
    # Characters known not to be white space: those of ASCII, and those of two bytes from U+00C0 on.
    ends_word = (data > 32) & (data < 127)
    ends_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF) & (data[1:] >= 0x80) & (data[1:] < 0xC0)
    cuts = np.flatnonzero((data[1:] == 32) & ends_word[:-1]) + 1
    is_end = np.zeros(len(data) + 2, bool)
    is_end[offsets] = True
    is_cut = is_end[:-1].copy()
    is_cut[cuts[(cuts > offsets[0]) & ~is_end[cuts + 1]]] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), texts.buffers()[2])
    return pa.ListArray.from_arrays(np.searchsorted(cuts, offsets).astype(np.int32), pieces)


def tokens_with_ends(texts: list[str], whole: pa.Array, encoder: Encoder, name: str) -> tuple[pa.Table, np.ndarray]:
    """The tokens of all texts with the byte at which each ends, and which texts they spell exactly."""
    encode, held = encoder
    lists = pa.array(encode(texts), pa.list_(pa.int32()))
    ids = lists.flatten()
    spelled = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, held.take(ids)), b"")
    at = pc.list_parent_indices(lists)
    sums = np.r_[0, np.cumsum(pc.binary_length(held).take(ids).to_numpy())]
    ends = sums[1:] - sums[lists.offsets.to_numpy()][at.to_numpy()]
    table = pa.table({"piece": pc.cast(at, pa.int64()), "end": pa.array(ends, pa.int64()), name: ids})
    return table, pc.equal(spelled, whole.cast(pa.binary())).to_numpy(zero_copy_only=False)


class Aligned:
    """The aligned tokens of a batch of texts."""

    def __init__(self, texts: pa.Array, encoders: tuple[Encoder, Encoder]) -> None:
        lists = cut_at_spaces(texts)
        coded = lists.flatten().dictionary_encode()
        self.pieces, self.starts = coded.indices.to_numpy(), lists.offsets.to_numpy()
        n = len(coded.dictionary)
        distinct = coded.dictionary.to_pylist()
        a, a_right = tokens_with_ends(distinct, coded.dictionary, encoders[0], "a")
        b, b_right = tokens_with_ends(distinct, coded.dictionary, encoders[1], "b")
        right = a_right & b_right
        #: Texts with tokens: not NULL or empty, and spelled exactly by both sides.
        self.has_tokens = (pc.fill_null(pc.binary_length(texts), 0).to_numpy() > 0) & (self.sums(~right) == 0)
        a, b = (t.filter(pa.array(right[t["piece"].to_numpy()])) for t in (a, b))
        self.links = (a.join(b, ["piece", "end"], join_type="inner", use_threads=False)
                      .sort_by([("piece", "ascending"), ("end", "ascending")]))
        self.n_a, self.n_b, self.n_links = (np.bincount(t["piece"].to_numpy(), minlength=n) for t in (a, b, self.links))

        key = lambda t: (t["piece"].to_numpy() << 32) + t["end"].to_numpy()
        common = key(self.links)
        common = common[np.r_[True, common[1:] != common[:-1]][: len(common)]]
        sides = [pc.binary_join(pa.ListArray.from_arrays(
            np.r_[0, np.searchsorted(key(t), common, side="right")].astype(np.int32),
            t[name].combine_chunks().cast(pa.string())), ",") for t, name in ((a, "a"), (b, "b"))]
        self.n_groups = np.bincount(common >> 32, minlength=n)
        groups = pc.binary_join_element_wise(*sides, "|")
        self.groups = pc.binary_join(pa.ListArray.from_arrays(np.r_[0, np.cumsum(self.n_groups)].astype(np.int32), groups), ";")

    def sums(self, of_piece: np.ndarray) -> np.ndarray:
        """For each text, the sum of a value that each of its pieces has."""
        sums = np.r_[0, np.cumsum(of_piece.astype(np.int64)[self.pieces])]
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def pair_counts(self) -> pa.Table:
        used = np.repeat(self.has_tokens, np.diff(self.starts))
        times = np.bincount(self.pieces[used], minlength=len(self.n_a))
        links = self.links.append_column("n", pa.array(times[self.links["piece"].to_numpy()], pa.int64()))
        counts = links.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"])
        return counts.filter(pc.field("n") > 0)

    def rows(self, frequent: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[dict[str, pa.Array | np.ndarray]]:
        """Columns of ``align_tokens``, but for the counts of pairs that are not ``frequent``:
        those pairs are listed in ``others``."""
        keys, counts, best = frequent
        of = self.links["piece"].to_numpy()
        pair = (self.links["a"].to_numpy().astype(np.int64) << 32) + self.links["b"].to_numpy()
        at = np.minimum(np.searchsorted(keys, pair), max(0, len(keys) - 1))
        known = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)

        def by_piece(values: np.ndarray) -> np.ndarray:
            sums = np.r_[0, np.cumsum(values.astype(np.int64))]
            ends = np.cumsum(self.n_links)
            return sums[ends] - sums[ends - self.n_links]

        looked_up = [np.where(known, x[at], 0) if len(keys) else np.zeros(len(pair), np.int64) for x in (counts, best)]
        out = {name: np.where(self.has_tokens, self.sums(x), 0) for name, x in (
            ("n_a", self.n_a), ("n_b", self.n_b), ("n_groups", self.n_groups), ("n_links", self.n_links),
            ("n_best", by_piece(looked_up[1])), ("count_sum", by_piece(looked_up[0])))}

        # Every occurrence of a piece repeats its unknown pairs.
        pair, unknown = pair[~known], np.bincount(of[~known], minlength=len(self.n_a))
        firsts = np.cumsum(unknown) - unknown
        text = np.repeat(np.arange(len(self.has_tokens)), np.diff(self.starts))
        held = np.flatnonzero((unknown[self.pieces] > 0) & self.has_tokens[text])
        each = unknown[self.pieces[held]]
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        pair = pair[np.repeat(firsts[self.pieces[held]], each) + within]
        ends = np.cumsum(np.bincount(np.repeat(text[held], each), minlength=len(self.has_tokens)))
        others = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), pa.array(pair, pa.int64()))

        held = self.groups.to_pylist()
        groups = [";".join([held[p] for p in self.pieces[i:j].tolist()]) if has else ""
                  for i, j, has in zip(self.starts[:-1], self.starts[1:], self.has_tokens, strict=True)]
        return out | {"others": others, "groups": groups}


def in_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of a batch whose texts together hold about ``BATCH_BYTES``."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def id_pair_counts(docs: DataFrame, byte_bpe: bytes, piece_bpe: bytes) -> DataFrame:
    """How often tokens of each pair of ids end together in all of ``docs`` (text): a, b, n,
    and is_best, whether no other ``a`` has a higher count with the same ``b``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = byte_level_encoder(byte_bpe), piece_encoder(piece_bpe)
        for batch in batches:
            for part in in_groups(batch):
                yield from Aligned(part["text"], encoders).pair_counts().to_batches()

    counts = written(docs.select("text").mapInArrow(count, "a int, b int, n long")
                     .groupBy("a", "b").agg(F.sum("n").alias("n")), "id-pairs")
    # One row for each id of the second vocabulary at most.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("is_best"))


def align_tokens(docs: DataFrame, byte_bpe: bytes, piece_bpe: bytes, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """The aligned tokens of each document of ``docs`` (doc_id, text).

    ``byte_bpe`` and ``piece_bpe`` are the contents of the tokenizers' files.  Columns:
    doc_id; n_a and n_b, the tokens of each side; n_groups, the shortest stretches at whose
    ends tokens of both sides end; n_links, the pairs of tokens that end together; n_best,
    those whose pair of ids is the most frequent of all with the same second id; count_sum,
    the links' counts in all documents added up; groups_sha256, a digest of the groups,
    written ``a1,a2|b1;a3|b2`` with the ids of each side.

    A text that is NULL or empty, or that either side doesn't spell byte for byte, has no
    tokens: zeros and an empty digest.  Repeated rows each count and each return a row;
    other columns are left out.
    """
    counts = written(id_pair_counts(docs, byte_bpe, piece_bpe), "id-pair-counts")
    pair = F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")
    counts = counts.select(pair.alias("pair"), "n", "is_best")
    top = most_frequent(counts, frequent)[0].toArrow().sort_by("pair")
    held = docs.sparkSession.sparkContext.broadcast(
        (top["pair"].to_numpy(), top["n"].to_numpy(), top["is_best"].to_numpy()))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = byte_level_encoder(byte_bpe), piece_encoder(piece_bpe)
        for batch in batches:
            for part in in_groups(batch):
                rows = Aligned(part["text"], encoders).rows(held.value)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in rows["groups"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(rows[n], pa.int64()) for n in names), pa.array(digests, pa.string()),
                     rows["others"]], names=["doc_id", *names, "groups_sha256", "others"])

    schema = f"doc_id long, {', '.join(f'{n} long' for n in names)}, groups_sha256 string, others array<long>"
    rows = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema), "aligned")
    # Equal digests have equal pairs, so a repeated row needs its sum once.
    rare = (rows.where(F.size("others") > 0).dropDuplicates(["doc_id", "groups_sha256"])
            .select("doc_id", "groups_sha256", F.explode("others").alias("pair")))
    rest = (rare.join(counts, "pair")
            .groupBy(F.col("doc_id").alias("of"), F.col("groups_sha256").alias("digest"))
            .agg(F.sum("n").alias("more"), F.count_if("is_best").alias("more_best")))
    return (rows.join(rest, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("groups_sha256") == F.col("digest")), "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256"))
