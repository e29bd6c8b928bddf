"""Repair the structure of chats with as few edits as possible.

A repaired chat is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  Turns are kept, given another role, deleted, or inserted without text.
The cheapest edits come from a Viterbi search over the last role of the repaired chat.  The
best edits that lead to each role form a tree of back pointers; a branch goes once nothing
refers to it, and as soon as all that is left shares a beginning, that is final and leaves
memory.  Equally cheap edits are decided by their whole unresolved sequence: the order of
these sequences is carried from turn to turn, which saves comparing them anew.

Chats are sorted by range, so a very long one is spread over several tasks.  For each of its
parts, a first pass finds what it costs to get from every role to every other; from these few
numbers follows the role at which each part starts and ends.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marksync.llm.tables import written
from marksync.session import shared_root

BLANK = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: The roles that may follow each last role of the repaired chat; "" is its start.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Turns that must be inserted after each last role to end the chat well.
MISSING_AT_END = {"": 0, "s": 2, "u": 1, "a": 0}
ORDERED = ("su", "ua", "au")
MUST_GO = ("blank", "duplicate")
EDITED = ["conv_id", "part", "n_parts", "turn", "role", "text", "edit", "copies", "fault", "cost", "skipped", "clashes"]
SUMS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
#: Characters of a very long repaired chat that are handed on together.
STRETCH = 1 << 24


class Survivor(NamedTuple):
    """The cheapest edits that lead to a last role: their cost, and their place among the
    survivors' edits in alphabetical order."""
    role: str
    cost: int
    place: int


@lru_cache(maxsize=1 << 16)
def step(survivors: tuple[Survivor, ...], role: str, is_truncated: bool, must_go: bool,
         ) -> tuple[int, tuple[Survivor, ...], tuple[tuple[int, str], ...]]:
    """The survivors after one more turn: by how much all costs rose, the survivors with what
    they cost beyond that, and for each the index of its predecessor and the new edits."""
    best: dict[str, tuple[int, int, str, int]] = {}
    for i, (last, cost, place) in enumerate(survivors):
        options = [(last, DELETE, "D")]
        before = last
        for inserted in range(0 if must_go else 3):
            if inserted:
                before = FOLLOWING[before][-1]
            price, edits = INSERT * inserted + TRUNCATED * is_truncated, "I" * inserted
            if role and role in FOLLOWING[before]:
                options.append((role, price, edits + "K"))
            options.append((FOLLOWING[before][-1], price + REROLE, edits + "R"))
        for new, price, edits in options:
            option = (cost + price, place, edits, i)
            best[new] = min(best.get(new, option), option)
    rise = min(b[0] for b in best.values())
    order = sorted(best, key=lambda r: best[r][1:3])
    after = tuple(Survivor(r, best[r][0] - rise, order.index(r)) for r in best)
    return rise, after, tuple((b[3], b[2]) for b in best.values())


class Node:
    """Edits of one turn, with the edits of the next one that refer to them."""
    __slots__ = ("before", "edits", "following")

    def __init__(self, before: Node | None, edits: str) -> None:
        self.before, self.edits, self.following = before, edits, []
        if before is not None:
            before.following.append(self)


class Search:
    """The search over one chat, or over a part of it that starts after ``role``."""

    def __init__(self, role: str = "") -> None:
        self.survivors: tuple[Survivor, ...] = (Survivor(role, 0, 0),)
        self.root = Node(None, "")
        self.leaves = [self.root]

    def add(self, role: str, is_truncated: bool, must_go: bool) -> Iterator[str]:
        """Take the next turn; returns the edits of all turns that became final."""
        _, self.survivors, steps = step(self.survivors, role, is_truncated, must_go)
        before, self.leaves = self.leaves, [Node(self.leaves[i], edits) for i, edits in steps]
        return self.settled(before)

    def end(self, role: str | None = None) -> Iterator[str]:
        """End the chat, or this part of it after ``role``; returns the edits that are left,
        followed by those of turns inserted at the end."""
        final = min((s.cost + INSERT * MISSING_AT_END[s.role], s.place, i) for i, s in enumerate(self.survivors)
                    if role in (None, s.role))[-1]
        missing = "" if role is not None else "I" * MISSING_AT_END[self.survivors[final].role]
        before, self.leaves = self.leaves, [self.leaves[final]]
        yield from self.settled(before)
        yield missing

    def settled(self, before: list[Node]) -> Iterator[str]:
        for node in before:
            while not node.following and node not in self.leaves and node.before is not None:
                node.before.following.remove(node)
                node = node.before
        while len(self.root.following) == 1:
            self.root = self.root.following[0]
            self.root.before = None
            yield self.root.edits


class Part(NamedTuple):
    """A part of a chat: where the search over it starts and ends, and the turn before it."""
    number: int = 0
    n_parts: int = 1
    start: str = ""
    end: str | None = None
    role_before: str | None = None
    turn_before: int | None = None


class Ways:
    """The cheapest edits from every last role before a part of a chat to every one after it."""

    def __init__(self) -> None:
        self.found = {role: (0, (Survivor(role, 0, 0),)) for role in FOLLOWING}
        self.role, self.turn = None, None

    def add(self, role: str, fault: str | None, turn: float, copies: int) -> None:
        for start, (cost, survivors) in self.found.items():
            rise, survivors, _ = step(survivors, role, fault == "truncated", fault in MUST_GO)
            self.found[start] = cost + rise + DELETE * (copies - 1), survivors
        self.role, self.turn = role, self.turn if pd.isna(turn) else int(turn)

    def rows(self) -> list[dict]:
        return [{"start": start, "end": s.role, "cost": cost + s.cost, "place": s.place}
                for start, (cost, survivors) in self.found.items() for s in survivors]


def ways_through(turns: DataFrame) -> DataFrame:
    """For each part of a chat: piece, conv_id, its last role and turn, and the ways through it."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, ways = None, None
        for batch in batches:
            for piece, conv_id, turn, initial, fault, copies in batch.itertuples(index=False, name=None):
                if at != (piece, conv_id):
                    if ways:
                        yield pd.DataFrame([[*at, ways.role, ways.turn, ways.rows()]])
                    at, ways = (piece, conv_id), Ways()
                ways.add(initial, fault, turn, copies)
        if ways:
            yield pd.DataFrame([[*at, ways.role, ways.turn, ways.rows()]])

    return turns.select("piece", "conv_id", "turn", "initial", "fault", "copies").mapInPandas(
        search, "piece int, conv_id long, role string, turn long, "
                "ways array<struct<start string, end string, cost long, place int>>")


def plan_parts(found: list[Row]) -> dict[tuple[int, int], Part]:
    """Where the search starts and ends in each part, from the ways through all of them."""
    chats: dict[int, list[Row]] = {}
    for row in sorted(found, key=lambda r: r.piece):
        chats.setdefault(row.conv_id, []).append(row)
    plan = {}
    for conv_id, parts in chats.items():
        # What is still to pay after each part, by last role.
        lefts = [{role: INSERT * n for role, n in MISSING_AT_END.items()}]
        for row in reversed(parts):
            lefts.append({role: min(w.cost + lefts[-1][w.end] for w in row.ways if w.start == role) for role in FOLLOWING})
        role, role_before, turn_before = "", None, None
        for i, (row, left) in enumerate(zip(parts, lefts[-2::-1], strict=True)):
            end = min((w.cost + left[w.end], w.place, w.end) for w in row.ways if w.start == role)[-1]
            plan[row.piece, conv_id] = Part(i, len(parts), role, end if i < len(parts) - 1 else None, role_before, turn_before)
            role, role_before, turn_before = end, row.role, turn_before if row.turn is None else row.turn
    return plan


def sorted_turns(chats: DataFrame) -> DataFrame:
    """Distinct turns in order, with their faults and copies, fixed on shared storage.

    ``piece`` tells the task that holds a turn, and initial is the first letter of its role.
    """
    order = ["conv_id", "turn", "role", "text"]
    # Whole copies of a turn can only be deleted, all but the first, so they are counted.
    turns = (chats.where("conv_id IS NOT NULL")
             .groupBy(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
             .agg(F.count(F.lit(1)).alias("copies")).withColumn("said", F.md5(F.to_json(F.struct("role", "text")))))
    again = (turns.groupBy(F.col("conv_id").alias("of"), F.col("said").alias("same"))
             .agg(F.count(F.lit(1)).alias("n"), F.count("turn").alias("numbered"), F.min("turn").alias("first"))
             .where("n > 1"))
    said_before = F.col("turn").isNotNull() & ((F.col("turn") > F.col("first")) | (F.col("numbered") < F.col("n")))
    stripped = F.rtrim("text", F.lit(BLANK))
    fault = (F.when(F.coalesce(stripped, F.lit("")) == "", "blank").when(said_before, "duplicate")
             .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated"))
    shared_root(chats.sparkSession)  # checkpoints need a folder
    return (turns.join(again, (F.col("conv_id") == F.col("of")) & (F.col("said") == F.col("same")), "left")
            .select(*order, F.coalesce(F.left("role", F.lit(1)), F.lit("")).alias("initial"), fault.alias("fault"), "copies")
            .repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
            .withColumn("piece", F.spark_partition_id()))


class Repair:
    """Edits the turns of one chat, or of a part of it, as soon as they are final."""

    def __init__(self, conv_id: int, part: Part) -> None:
        self.conv_id, self.part = conv_id, part
        self.search, self.waiting = Search(part.start), deque()
        self.last, self.role, self.turn = part.start, part.role_before, part.turn_before

    def add(self, turn: float, role: str | None, text: str | None, initial: str, fault: str | None, copies: int,
            ) -> Iterator[tuple]:
        turn, skipped = None if pd.isna(turn) else int(turn), 0
        if turn is not None:
            skipped = max(0, turn - self.turn - 1) if self.turn is not None else 0
            self.turn = turn
        clashes = int(self.role is not None and self.role + initial not in ORDERED)
        self.role = initial
        self.waiting.append((turn, role, text, fault, copies, skipped, clashes))
        yield from self.edited(self.search.add(initial, fault == "truncated", fault in MUST_GO))

    def end(self) -> Iterator[tuple]:
        yield from self.edited(self.search.end(self.part.end))

    def edited(self, steps: Iterator[str]) -> Iterator[tuple]:
        at = (self.conv_id, self.part.number, self.part.n_parts)
        for edit in "".join(steps):
            if edit == "I":
                self.last = FOLLOWING[self.last][-1]
                yield *at, None, ROLES[self.last], "", "I", 1, None, INSERT, 0, 0
                continue
            turn, role, text, fault, copies, skipped, clashes = self.waiting.popleft()
            n = copies if fault in MUST_GO else 1
            if edit == "D":
                yield *at, turn, role, text, "D", n, fault, DELETE * n, skipped, clashes + n - 1
            else:
                cost = TRUNCATED * (fault == "truncated") + REROLE * (edit == "R")
                self.last = role[0] if edit == "K" else FOLLOWING[self.last][-1]
                yield *at, turn, role if edit == "K" else ROLES[self.last], text, edit, 1, fault, cost, skipped, clashes
            if copies > n:
                yield *at, turn, role, text, "D", copies - n, "duplicate", DELETE * (copies - n), 0, copies - n


def repair_chats(chats: DataFrame) -> DataFrame:
    """The edits that repair each chat of ``chats`` (conv_id, turn, role, text) most cheaply.

    Turns are taken by number, those without one first, then by role and text.  Keeping a turn
    is free, another role costs 1, deleting 2, inserting 5, and not deleting a truncated turn 5
    more; blank and repeated turns must go.  Equally cheap edits are decided by their first
    letters in alphabetical order.  Roles count by their first letter; a NULL or empty role must
    be replaced.  Rows without conv_id and other columns are left out.

    Returns, in order within each chat: conv_id; part and n_parts, for chats that are spread
    over several tasks; turn, role and text after the edit; edit (K, R, D or I); copies, how
    often it applies; fault (blank, duplicate, truncated); cost; skipped, the turn numbers
    missing before it; clashes, the pairs of turns in wrong order that it ended.
    """
    turns = sorted_turns(chats)
    # Sorted by range, only the first and last chat of a piece can go on in another one.
    edges = turns.groupBy("piece").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high")).collect()
    held = Counter(conv_id for row in edges for conv_id in {row.low, row.high})
    several = [conv_id for conv_id, n in held.items() if n > 1]
    plan = plan_parts(ways_through(turns.where(F.col("conv_id").isin(several))).collect()) if several else {}

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, chat, done = None, None, []
        for batch in batches:
            for piece, conv_id, *turn in batch.itertuples(index=False, name=None):
                if at != conv_id:
                    if chat:
                        done += chat.end()
                    at, chat = conv_id, Repair(conv_id, plan.get((piece, conv_id), Part()))
                done += chat.add(*turn)
            yield pd.DataFrame(done, columns=EDITED)
            done = []
        if chat:
            yield pd.DataFrame(list(chat.end()), columns=EDITED)

    return turns.select("piece", "conv_id", "turn", "role", "text", "initial", "fault", "copies").mapInPandas(
        repair, "conv_id long, part int, n_parts int, turn long, role string, text string, edit string, copies long, "
                "fault string, cost long, skipped long, clashes long")


class Report:
    """Sums over the edits of a chat or of a stretch of it, and the lines of its repaired text."""

    def __init__(self) -> None:
        self.sums, self.audit, self.lines, self.size = Counter(), [], [], 0

    def add(self, role: str, text: str, edit: str, copies: int, fault: str | None, cost: int, skipped: int, clashes: int) -> None:
        self.sums.update({"gaps": skipped, "illegal": clashes, "cost": cost})
        self.sums[fault] += copies
        self.audit.append(edit * copies)
        if edit != "D":
            self.lines.append(f"{role}:{text}\n")
            self.size += len(text)

    def row(self) -> list:
        return [*(self.sums[name] for name in SUMS), "".join(self.audit), "".join(self.lines).encode()]


def report_repairs(chats: DataFrame) -> DataFrame:
    """One row for each chat of ``repair_chats``: conv_id, gaps (missing turn numbers), blank,
    duplicate and truncated turns, illegal (pairs of turns in wrong order), cost, audit (all
    edits in order) and repaired_sha256, a digest of the repaired chat's lines ``role:text``."""

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, stretch = None, Report(), 0

        def row() -> list:
            *values, lines = held.row()
            is_whole = at[2] == 1
            return [*at, stretch, *values, hashlib.sha256(lines[:-1]).hexdigest() if is_whole else None, None if is_whole else lines]

        for batch in batches:
            rows = []
            for conv_id, part, n_parts, *edit in batch.itertuples(index=False, name=None):
                is_new = at != (conv_id, part, n_parts)
                if is_new or held.size > STRETCH and n_parts > 1:
                    if at:
                        rows.append(row())
                    at, held, stretch = (conv_id, part, n_parts), Report(), 0 if is_new else stretch + 1
                held.add(*edit)
            yield pd.DataFrame(rows, columns=columns)
        if at:
            yield pd.DataFrame([row()], columns=columns)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, sums, audit, digest, last = None, [], [], None, b""
        for batch in batches:
            for conv_id, *values, edits, lines in batch.itertuples(index=False, name=None):
                if at != conv_id:
                    if audit:
                        digest.update(last[:-1])
                        yield pd.DataFrame([[at, *sums, "".join(audit), digest.hexdigest()]])
                    at, sums, audit, digest, last = conv_id, [0] * len(SUMS), [], hashlib.sha256(), b""
                sums = [a + b for a, b in zip(sums, values, strict=True)]
                audit.append(edits)
                if lines:  # the last line has no line end, so one stretch waits
                    digest.update(last)
                    last = lines
        if audit:
            digest.update(last[:-1])
            yield pd.DataFrame([[at, *sums, "".join(audit), digest.hexdigest()]])

    columns = ["conv_id", "part", "n_parts", "stretch", *SUMS, "audit", "repaired_sha256", "lines"]
    result = ", ".join(["conv_id long", *(f"{name} long" for name in SUMS), "audit string, repaired_sha256 string"])
    edits = repair_chats(chats).select("conv_id", "part", "n_parts", "role", F.coalesce("text", F.lit("")), "edit", "copies",
                                       "fault", "cost", "skipped", "clashes")
    found = written(edits.mapInPandas(report, result.replace(
        "conv_id long", "conv_id long, part int, n_parts int, stretch int") + ", lines binary"), "repaired-chats")
    parts = (found.where("n_parts > 1").repartition("conv_id").sortWithinPartitions("conv_id", "part", "stretch")
             .select("conv_id", *SUMS, "audit", "lines").mapInPandas(join, result))
    return found.where("n_parts = 1").select(*parts.columns).union(parts)
