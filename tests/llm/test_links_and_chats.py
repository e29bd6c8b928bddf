"""Set joins, token alignment and chat repair against plain versions, on odd rows too."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from marksync.llm import alignment, conversations, set_joins

from .conftest import prose


@pytest.fixture(params=[10_000, 7])
def batch_rows(spark, request):
    """Rows that reach a Python function together; groups may be cut at any row."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, request.param)
    yield request.param
    spark.conf.unset(setting)


def runs_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components(texts):
    sets, root = {i: runs_of(t) for i, t in texts}, {i: i for i, _ in texts}
    for b in sets:
        for a in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 90 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_links_match_all_pairs(spark, odd_docs, no_docs, batch_rows):
    draw, texts = random.Random(5), []
    for _ in range(60):
        words = prose(draw.randrange(10**6), draw.choice([3, 9, 12, 30, 100, 300])).split()
        for _ in range(4):
            copy = list(words)
            for _ in range(draw.randrange(2 + len(words) // 60)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy[draw.randrange(2) :]))
    # Copies that are alike only through their original.
    base = [f"w{i}" for i in range(300)]
    texts.append(" ".join(base))
    for i in range(60):
        copy = list(base)
        for at in draw.sample(range(2, 298, 5), 4):
            copy[at] = f"new{i}"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    link = lambda df: {r.doc_id: (r.n_shingles, r.component_id) for r in set_joins.link_by_runs(df).collect()}
    assert link(docs) == components(rows)
    assert link(odd_docs) == components([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert set_joins.link_by_runs(odd_docs.union(odd_docs)).count() == 2 * odd_docs.count()
    assert link(no_docs) == {}


def alignment_of(rows, encoders):
    """Columns of align_tokens for (doc_id, text), token by token."""
    linked, found = Counter(), []
    for doc_id, text in rows:
        ends, spelled = [defaultdict(list), defaultdict(list)], []
        for (encode, held), side in zip(encoders, ends, strict=True):
            tokens = [(i, held[i].as_py()) for i in encode([f" {text}"])[0]] if text else []
            at = 0
            for i, token in tokens:
                at += len(token)
                side[at].append(i)
            spelled.append(b"".join(t for _, t in tokens))
        if not text or spelled != [f" {text}".encode()] * 2:
            found.append((doc_id, 0, 0, [], []))
            continue
        links, groups, held = [], [], ([], [])
        for end in sorted({*ends[0], *ends[1]}):
            for side, waiting in zip(ends, held, strict=True):
                waiting += side.get(end, [])
            if end in ends[0] and end in ends[1]:
                links += [(a, b) for a in ends[0][end] for b in ends[1][end]]
                groups.append("|".join(",".join(map(str, waiting)) for waiting in held))
                held = ([], [])
        linked.update(links)
        found.append((doc_id, *(sum(map(len, side.values())) for side in ends), groups, links))
    most = Counter()
    for (_, b), n in linked.items():
        most[b] = max(most[b], n)
    return Counter((doc_id, a, b, len(groups), len(links), sum(linked[x] == most[x[1]] for x in links),
                    sum(linked[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                   for doc_id, a, b, groups, links in found)


def test_alignment_matches_a_plain_version(spark, odd_docs, no_docs, batch_rows):
    files = Path(os.environ["TOKENIZER_DIR"])
    models = (files / "byte_bpe_50k.json").read_bytes(), (files / "piece_bpe_32k.model").read_bytes()
    texts = ["  two  blanks\t and \n lines ", "<|endoftext|> <s> </s> it's", "a▁b", "日本語 テキスト　x 😀 é", "\x00 a b",
             "a   b c", "the same", "the same", " "]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(100 + i // 2, t) for i, t in enumerate(texts)] + [(None, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokenizer = Tokenizer.from_str(models[0].decode())
    tokenizer.encode_special_tokens = True
    byte_level = lambda texts: [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    want = alignment_of(rows, ((byte_level, alignment.byte_level_encoder(models[0])[1]), alignment.piece_encoder(models[1])))
    for frequent in (1 << 20, 9, 0):  # wherever the counts of pairs are looked up
        assert Counter(map(tuple, alignment.align_tokens(docs, *models, frequent).collect())) == want
    assert alignment.align_tokens(no_docs, *models).count() == 0


def cheapest(turns):
    """Report on one chat's sorted (turn, role, text), from whole sequences of edits for each last role."""
    following, said, faults = {"": "su", "s": "u", "u": "a", "a": "u"}, set(), Counter()
    name = {"u": "user", "a": "assistant"}

    def with_inserts(best):
        for _ in range(2):
            for last, (cost, edits, kept) in list(best.items()):
                new = following[last][-1]
                option = (cost + 5, edits + "I", [*kept, f"{name[new]}:"])
                best[new] = min(best.get(new, option), option)
        return best

    best = {"": (0, "", [])}
    for _, role, text in turns:
        stripped = (text or "").strip(" \t\n\x0b\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in said else "truncated" if stripped[-1] not in ".!?" else ""
        said.add((role, text))
        faults[fault] += 1
        options = defaultdict(list)
        for last, (cost, edits, kept) in best.items():
            options[last].append((cost + 2, edits + "D", kept))
        for last, (cost, edits, kept) in with_inserts(best).items() if fault in ("", "truncated") else ():
            cost += 5 * (fault == "truncated")
            new = following[last][-1]
            options[new].append((cost + 1, edits + "R", [*kept, f"{name[new]}:{text}"]))
            if role and role[0] in following[last]:
                options[role[0]].append((cost, edits + "K", [*kept, f"{role}:{text}"]))
        best = {last: min(found) for last, found in options.items()}
    cost, edits, kept = min(best for last, best in with_inserts(best).items() if last in ("", "a"))
    numbers = sorted({t for t, _, _ in turns if t is not None})
    first = [(r or " ")[0] for _, r, _ in turns]
    return (numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"], faults["truncated"],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:], strict=False)), cost, edits,
            hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_repair_finds_the_cheapest_edits(spark, batch_rows):
    # Made-up turns; the longest chat is spread over several tasks.
    draw = random.Random(4)
    roles, texts = ["user", "assistant"] * 3 + ["system", "tool", None, ""], ["Hi.", "Yes?", "no", " \n", None, "t#.", "u#!", "v#"]
    schema = "conv_id long, turn long, role string, text string, cost string"
    rows = [(chat, draw.choice([None, i, i, i, i, i, draw.randrange(20)]), draw.choice(roles), (draw.choice(texts) or "").replace("#", str(i)) or None, "x")
            for chat in range(60) for i in range(1500 if chat == 7 else draw.randrange(1, 12))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = conversations.repair_chats(spark.createDataFrame(rows, schema))
    assert found.where("conv_id = 7").select("part").distinct().count() > 1
    got = {r[0]: tuple(r)[1:] for r in conversations.report_repairs(spark.createDataFrame(rows, schema)).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = lambda t: tuple((x is not None, x or type(x)()) if x is not None else (False,) for x in t)
    want = {chat: cheapest(sorted([r[1:4] for r in rows if r[0] == chat], key=order)) for chat in {r[0] for r in rows}}
    assert got == want
    assert conversations.report_repairs(spark.createDataFrame([], schema)).count() == 0
