"""Each operator against a plain version, a round trip or held-out texts, on odd rows too."""

import base64
import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marksync.llm import (archive, benchmarks, components, fingerprints, language, lines, mixing, near_duplicates, privacy, quality,
                          scoring)
from marksync.session import run_folder

from .conftest import COLUMNS, prose


def test_mix_meets_targets_and_limits(spark, odd_docs, no_docs):
    plan = mixing.mixing_plan(odd_docs).collect()
    assert len(plan) == odd_docs.count()
    sources = {r.doc_id: r.source for r in odd_docs.collect()}
    taken, target = Counter(), {}
    for r in plan:
        assert r.taken <= 2 * r.size and r.taken == sum(p.words for p in r.passes)
        assert all(0 <= p.position <= 1 for p in r.passes)
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    read = mixing.mix_documents(odd_docs)
    assert read.agg(F.sum(F.col("words").cast("long"))).first()[0] == sum(taken.values())
    assert mixing.mixing_plan(no_docs).count() == 0


def test_progress_inverts_the_schedule(spark):
    share = spark.range(11).select((F.col("id") / 10).alias("share"))
    got = [r[0] for r in share.select(mixing.progress_at(((0, 0.0), (1, 2.0)), F.col("share"))).collect()]
    assert got == pytest.approx([(i / 10) ** 0.5 for i in range(11)])


def test_repeated_lines_match_a_plain_version(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip(lines.BLANK).lower()].add(doc_id)
    for bits in (1 << 20, 1 << 6):  # with a filter that suspects nearly all lines, too
        for r in lines.drop_repeated_lines(odd_docs, bits=max(bits, 8 * 8)).collect():
            own = (texts[r.doc_id] or "").split("\n")
            kept = [x for x in own if len(k := x.strip(lines.BLANK).lower()) < 10 or min(holders[k]) == r.doc_id]
            assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_archive_gives_back_every_record(spark):
    html = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "", 5: "é\r\n\r\nWARC/1.1", 6: "<p>a</p>"}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://example.org/{i}", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    path = run_folder(spark, "test-warc")
    archive.write_archive(pages, path, "2026-01-01T00:00:00Z")
    rows = {r.page_id: r for r in archive.read_archive(spark, path).collect()}
    for i, h in html.items():
        payload = (h or "").encode()
        assert bytes(rows[i].payload) == payload
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = min(k for k, x in html.items() if (x or "") == (h or ""))
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if first == i else ("revisit", first))
    record = bytes({r.page_id: r.record for r in archive.warc_records(archive.read_archive(spark, path)).collect()}[5])
    head, _, body = record.partition(b"\r\n\r\n")
    assert f"Content-Length: {len(html[5].encode())}".encode() in head and body == html[5].encode() + b"\r\n\r\n"


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs):
    draw = random.Random(5)
    texts = []
    for group in range(12):
        base = prose(100 + group, 120).split()
        for _ in range(4):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    bags = [Counter(zip(*[t.split()[k:] for k in range(5)], strict=False)) for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(root))
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(odd_docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_copies_alike_only_through_their_original(spark):
    # Copies of one made-up text, each changed in places of its own.
    base = [f"w{i}" for i in range(200)]
    draw = random.Random(7)
    texts = [" ".join(base)]
    for copy in range(2_000):
        words = list(base)
        for at in draw.sample(range(2, 198, 5), 4):
            words[at] = f"new{copy}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_signatures_estimate_weighted_similarity():
    a, b = "a# b# c# d# e# " * 30 + "f# g# h# i# j# k# l# m# n# o#", "a# b# c# d# e# " * 20 + "f# g# h# i# j# k# l# m#"
    bags = [Counter(zip(*[t.split()[k:] for k in range(5)], strict=False)) for t in (a, b)]
    true = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
    rows = [near_duplicates.signatures([t.replace("#", str(i)).encode() for t in (a, b)]) for i in range(60)]
    assert sum((r[0] == r[1]).mean() for r in rows) / 60 == pytest.approx(true, abs=0.03)


def test_fingerprint_search_finds_edited_copies(spark):
    draw = random.Random(3)
    base = [prose(i, 300).split() for i in range(40)]
    texts = [" ".join(b) for b in base]
    for i in range(1_200):  # half of the copies belong to one text
        words = list(base[i % 40 if i % 2 else 0])
        for at in draw.sample(range(300), draw.randrange(12)):
            words[at] = "changed"
        texts.append(" ".join(words))
    held = fingerprints.fingerprints(texts)
    stored = spark.createDataFrame([(f,) for f in held], "fingerprint string")
    asked = stored.where(F.col("fingerprint").isin(held[::25]))
    values = [int(f, 16) for f in held]
    want = {f: sum((int(f, 16) ^ v).bit_count() <= fingerprints.RADIUS for v in values) for f in held[::25]}
    for at_once in (1 << 17, 10):
        got = {r.fingerprint: r.n_alike for r in fingerprints.count_within_radius(asked, stored, at_once=at_once).collect()}
        assert got == want


def test_fingerprints_of_edited_texts(odd_docs, no_docs):
    texts = [(r.doc_id, r.text or "") for r in odd_docs.orderBy(F.desc("doc_id")).collect()]
    for r in fingerprints.compare_with_edits(odd_docs).collect():
        at = [i for i, _ in texts].index(r.doc_id)
        text, following = texts[at][1], texts[(at + 1) % len(texts)][1]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed, other = (int(f, 16) for f in fingerprints.fingerprints([text, edited, following]))
        assert (r.near_edited, r.near_next) == (1 - (own ^ changed).bit_count() / 128, 1 - (own ^ other).bit_count() / 128)
        assert r.n_alike == (3 if r.doc_id == 0 else None)  # the three texts without words
    assert fingerprints.compare_with_edits(no_docs).count() == 0


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    # Two made-up languages of different letters.
    draw = random.Random(2)
    rows = [(i, " ".join("".join(draw.choices("abcde" if i % 2 else "vwxyé", k=6)) for _ in range(40)), "ab" if i % 2 else "vw")
            for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 60"))
    judged = language.identify_languages(docs.where("doc_id >= 60"), model)
    assert judged.where("lang = lang_pred AND score > 0.5").count() == 20
    odd = {r.doc_id: r for r in language.identify_languages(odd_docs, model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and odd[5].lang_pred in ("ab", "vw")
    untaught = language.identify_languages(odd_docs, language.learn_languages(no_docs))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_grades_of_held_out_texts(spark, odd_docs):
    marks = {0: "awful", 1: "dull", 2: "splendid"}
    docs = spark.createDataFrame([(i, f"{prose(i, 30)} {marks[i % 3]} {prose(i + 1, 5)}") for i in range(300)],
                                 "doc_id long, text string")
    ratings = docs.select("doc_id", (F.col("doc_id") % 3).alias("grade")).where("doc_id < 240")
    graded = quality.grade_documents(docs.where("doc_id >= 240"), quality.learn_grades(docs, ratings, 3)).collect()
    assert sum(round(r.expected_grade) == r.doc_id % 3 for r in graded) >= 54
    untaught = quality.learn_grades(docs, ratings.limit(0), 3)
    assert quality.grade_documents(odd_docs, untaught).count() == odd_docs.count()


def test_benchmark_items_also_with_other_numbers(spark, odd_docs, no_docs):
    item = "A train leaves Vienna at 9 and runs 80 km in an hour . When 9 trains leave , how far do they run ?"
    texts = [f"Before it. {item} After it.", item.replace("9", "7").replace("80", "65").replace("Vienna", "Prague"),
             item.replace("9", "7", 1), prose(1, 50), None, item.upper(), item.lower()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {r.doc_id: r.is_exact for r in benchmarks.find_items(docs, items).collect()}
    assert found == {0: True, 1: False, 5: True, 6: True}  # in the third text, one 9 became 7 and the other didn't
    assert benchmarks.find_items(odd_docs, items).count() == 0 == benchmarks.find_items(no_docs, items).count()


def test_scores_match_a_plain_version(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 60), i % 5 == 0) for i in range(60)] + [(60, None, False), (61, "", True), (62, "new  WORDS the", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    texts = {i: (t or "").lower() for i, t, _ in rows}
    # The whole tree in one place; a byte's chances after any context add up to 1.
    found = np.concatenate([scoring.byte_runs([texts[i].encode()])[0] for i, _, held_out in rows if not held_out])
    runs, n = np.unique(found, return_counts=True)
    levels, _ = scoring.grow(runs, n, range(scoring.DEPTH, -1, -1))
    for context in (b"\n\n\n\n\n", b"river", b"zzzzz"):
        start = int.from_bytes(context, "big") << 8
        assert (10 ** scoring.log10_of(levels, np.arange(start, start + 256))).sum() == pytest.approx(1)
    counts = Counter(w for i, _, held_out in rows if not held_out for w in [*texts[i].split(), None])
    total = counts.total()
    for held in (1 << 20, 50, 0):  # wherever runs and words are looked up
        scores = {r.doc_id: r for r in scoring.score_texts(docs, held).collect()}
        assert len(scores) == len(rows)
        for i, text in texts.items():
            tokens = [*text.split(), None]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
            score = scoring.log10_of(levels, scoring.byte_runs([text.encode()])[0]).sum()
            r = scores[i]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
            assert (r.base_score, r.score) == (pytest.approx(base), pytest.approx(score))
    assert scores[5].bits_per_byte < 4
    assert scoring.score_texts(odd_docs.withColumn("held_out", F.lit(True))).count() == odd_docs.count()
    assert scoring.score_texts(no_docs.withColumn("held_out", F.lit(False))).count() == 0


def test_private_data(spark, odd_docs, no_docs):
    # All addresses, numbers and keys are made up for the test.
    text = ("é mail a.b@example.org or +1 (212) 555-0100, host 10.0.0.1 not 10.0.0.256, card 4111 1111 1111 1111 "
            "not 4111 1111 1111 1112, password=3f9a0c77d1e24b65")
    more = [f"x {i} token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\" in abcdefg{i % 10} y" for i in range(40)]
    docs = spark.createDataFrame([(0, text), *enumerate(more, 1)], "doc_id long, text string")
    found = {r.doc_id: r for r in privacy.find_private_data(docs).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[0].spans] == [
        ("email", "a.b@example.org"), ("phone", "+1 (212) 555-0100"), ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"), ("credential", "3f9a0c77d1e24b65")]
    assert all([s.kind for s in found[i].spans] == ["credential"] for i in range(1, 41))
    assert privacy.find_private_data(odd_docs).count() == odd_docs.count()
    assert privacy.find_private_data(no_docs).count() == 0


def plain_spans(text):
    """Spans with exact rules, found by one simple pattern a kind."""
    def passes_luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found, digits: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found, digits: all(int(x) < 256 for x in found.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda found, digits: 14 <= len(digits) <= 19 and passes_luhn(digits)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found, digits: 10 <= len(digits) <= 15)}
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(rules.items())
                  for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0])))


def test_exact_spans_match_a_plain_version(spark):
    # Made-up pieces of addresses and numbers in random order, up to some thousand in a text.
    draw = random.Random(11)
    pieces = ["a.b@example.org", "x@y", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (212) 555-0100", "+12", "é", "😀", "key", "a1b2c3d4e5", "@", ".", "-", "12345678901234567890", "\n"]
    texts = ["".join(draw.choice(pieces) + draw.choice(["", " ", " ", ", "]) for _ in range(n))
             for n in [*range(60), 300, 3_000]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    candidate = privacy.matches(F.col("text"), privacy.CANDIDATE, privacy.CONTEXT)
    for r in docs.select("text", privacy.exact_spans(F.col("text")).alias("spans"), candidate.alias("candidates")).collect():
        assert [tuple(s) for s in r.spans] == plain_spans(r.text)
        for c in r.candidates:
            assert (c.value, c.before) == (r.text[c.start : c.end], r.text[max(0, c.start - privacy.CONTEXT) : c.start])


def test_private_data_in_a_text_full_of_numbers(spark):
    text = " ".join(f"{i} 10.0.{i % 256}.1" for i in range(50_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    assert privacy.find_private_data(docs).select(F.size("base")).first()[0] == 50_000
    assert time.monotonic() - started < 60


def test_pipeline_stages_keep_columns(spark, odd_docs, no_docs, tmp_path):
    import corpus_pipeline

    docs = spark.createDataFrame([tuple(r)[:5] for r in odd_docs.collect()], COLUMNS)
    own = {"score": F.lit(7.0), "lang_share": F.lit("mine"), "n_lines": F.lit(-1), "n_dropped": F.lit(-2)}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(2, 60))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, none = docs.withColumns(own), no_docs.withColumns(own)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept, none = stage(spark, kept, str(tmp_path)), stage(spark, none, str(tmp_path))
        assert kept.columns == none.columns == [*docs.columns, *own] and none.count() == 0
    assert {tuple(r) for r in kept.select(*own).collect()} == {(7.0, "mine", -1, -2)}
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {0, 1, 2, 7} and {5, 8} <= ids  # no words, a benchmark item; clean texts
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= ids


def test_links_that_close_loops_are_left_out():
    group = [(a, b) for a in range(60) for b in range(a)]
    links = pd.DataFrame(group + [(a + 100, b + 100) for a, b in group], columns=["a", "b"]).sample(frac=1, random_state=1)
    kept = pd.concat(components.without_loops(iter([links[:1000], links[1000:]])))
    assert len(kept) == 2 * 59
    assert kept["b"].is_unique and (kept["a"] < kept["b"]).all()
    for first in (0, 100):
        reached = {first}
        for _ in range(60):
            reached |= {x for pair in kept.itertuples(index=False) if reached & set(pair) for x in pair}
        assert reached == set(range(first, first + 60))


@pytest.mark.parametrize("limit", [0, 1, 3000, 10_000])
def test_held_values_are_those_of_the_table(spark, limit):
    table = spark.range(-2000, 2000).select((F.col("id") * 1_048_576).alias("run"), F.abs("id").alias("n"), F.col("id").alias("value"))
    held = scoring.Held(table, "run", "value", limit)
    asked = np.arange(-2100, 2100) * 1_048_576
    values, others = held.look_up(asked)
    known = dict(zip(held.keys.tolist(), held.values.tolist(), strict=True))
    assert len(known) <= limit and held.is_all == (limit == 10_000)
    assert all(value == key / 1_048_576 for key, value in known.items())
    assert values.tolist() == [known.get(key, 0.0) for key in asked.tolist()]
    assert others.tolist() == [not held.is_all and key not in known for key in asked.tolist()]


def test_links_within_a_connected_group_are_not_followed_again(spark, monkeypatch):
    draw = random.Random(11)
    ids = draw.sample(range(10**6), 3_000)
    links = [*zip(ids, ids[1:], strict=False), *(draw.sample(ids, 2) for _ in range(9_000)), (2_000_001, 2_000_000), (7_000_000, 7_000_000)]
    left, write = [], components.written

    def written(df, purpose):
        out = write(df, purpose)
        if purpose == "links":
            left.append(out.count())
        return out

    monkeypatch.setattr(components, "written", written)
    roots = components.connected(spark.createDataFrame([tuple(x) for x in links], "a long, b long").repartition(8))
    assert {r.id: r.root for r in roots.collect()} == dict.fromkeys(ids, min(ids)) | {2_000_000: 2_000_000, 2_000_001: 2_000_000}
    assert left[-1] == 0 and sum(left[1:]) < left[0] / 2
