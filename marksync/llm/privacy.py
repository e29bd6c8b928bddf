"""Find personal data and credentials in texts.

Mail addresses, IP addresses, card and phone numbers follow exact rules.
Credentials have no exact form, so several labelers vote on each candidate: a
pattern of known key formats, a gazetteer of words that announce a credential,
the characters just before it, and its shape.  Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is; the resulting
probabilities train the final classifier, which sees only features of the span.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksync.llm.tables import written

#: Kinds with exact rules, in the order in which spans at one place are listed.  The patterns never
#: step back, so a long run of digits or letters costs one pass.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word of at least 8 letters and digits with both among them.
CANDIDATE = (r"(?<![A-Za-z0-9@.])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{8,}+(?![@.][A-Za-z0-9])")
#: Words that announce a credential.
ANNOUNCING = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "access_key", "credential", "bearer")
#: Key formats: cloud access keys, and hexadecimal digests of 16 or more digits.
KEY_FORMATS = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr][A-Za-z0-9]{36}|[0-9a-f]{16,})$"
CONTEXT = 24
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
#: Matches whose places are added up together.
BLOCK = 128
EM_STEPS = 60
LEAST_PROBABILITY = 0.5


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Matches of ``pattern`` with their places: array of (start, end, value, before), ends exclusive.

    ``before`` is the ``context`` characters in front of a match.  Places add up inside blocks of
    ``BLOCK`` matches and then over the blocks, so that a text with very many matches takes time in
    proportion to them.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast(SPANS)

    def last(characters: Column) -> Column:
        return F.right(characters, F.lit(context)) if context else F.lit("")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        before = last(F.concat(done["tail"], pair["between"]))
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), last(F.concat(done["tail"], pair["between"], pair["found"])).alias("tail"),
                        F.concat(done["spans"], F.array(span)).alias("spans"))

    def block(pairs: Column, first: Column) -> Column:
        # No match is empty, so as many matches as ``context`` hold all the characters wanted.
        ahead = F.slice(pairs, F.greatest(first - context, F.lit(1)), F.least(first - 1, F.lit(context)))
        tail = F.array_join(F.transform(ahead, lambda p: F.concat(p["between"], p["found"])), "") if context else F.lit("")
        start = F.struct(F.lit(0).alias("at"), last(tail).alias("tail"), none.alias("spans"))
        return F.aggregate(F.slice(pairs, first, BLOCK), start, step)

    def placed(done: Column, one: Column) -> Column:
        moved = F.transform(one["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value"),
            s["before"].alias("before")))
        return F.struct((done["at"] + one["at"]).alias("at"), F.concat(done["blocks"], F.array(moved)).alias("blocks"))

    def spans(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda first: block(pairs, first))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        return F.aggregate(blocks, start, placed, lambda done: F.flatten(done["blocks"]))

    pairs = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between"))
    # The array of one element gives the pairs a name, so that they are found once and not for each block.
    return F.when(F.size(found) > 0, F.transform(F.array(pairs), spans)[0]).otherwise(none)


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        # The check digit rule: from the right, every second digit counts double, less 9 if above 9.
        doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
            i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
        total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
        return F.length(digits).between(14, 19) & (total % 10 == 0)
    return F.lit(True)


def exact_spans(text: Column) -> Column:
    """Spans with exact rules, sorted by start and kind: array of (start, rank, end, kind)."""
    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     m["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(PATTERNS)]))


def votes(value: Column, before: Column) -> list[Column]:
    """What each labeler says: 1 for a credential, -1 against, 0 if it has no opinion."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return [F.when(value.rlike(KEY_FORMATS), 1).otherwise(0),
            F.when(F.lower(before).rlike("|".join(ANNOUNCING)), 1).otherwise(0),
            F.when(before.rlike(r"[=:]\s?[\"']?$"), 1).otherwise(0),
            F.when((F.length(value) >= 16) & (digits >= 3), 1).otherwise(-1)]


def span_features(value: Column, before: Column) -> list[Column]:
    length, digits = F.length(value), F.length(F.regexp_replace(value, "[^0-9]", ""))
    case = F.when(value == F.lower(value), "lower").when(value == F.upper(value), "upper").otherwise("mixed")
    return [F.concat(F.lit("length "), F.least(F.floor(length / 8), F.lit(5)).cast("string")),
            F.concat(F.lit("digits "), F.floor(digits * 4 / length).cast("string")),
            F.concat(F.lit("case "), case),
            F.concat(F.lit("after "), F.when(before.rlike("[=\"']$"), "sign").when(before.rlike(r"\s$"), "blank")
                     .otherwise("other"))]


def reliability(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The probability of a credential for each pattern of votes, by expectation-maximisation.

    ``counts`` has at most one entry for each pattern.  A labeler is right with the same
    probability whenever it votes, whatever the others say; all start at 0.8.
    """
    right, share, belief = [0.8] * len(next(iter(counts))), 0.5, {}
    for _ in range(EM_STEPS):
        for pattern in counts:
            yes = share * math.prod(r if v > 0 else 1 - r for v, r in zip(pattern, right, strict=True) if v)
            no = (1 - share) * math.prod(1 - r if v > 0 else r for v, r in zip(pattern, right, strict=True) if v)
            belief[pattern] = yes / (yes + no)
        share = (sum(n * belief[p] for p, n in counts.items()) + 1) / (sum(counts.values()) + 2)
        for k in range(len(right)):
            agreed = sum(n * (belief[p] if p[k] > 0 else 1 - belief[p]) for p, n in counts.items() if p[k])
            right[k] = (agreed + 4) / (sum(n for p, n in counts.items() if p[k]) + 5)
    return belief


def classifier(candidates: DataFrame) -> Callable[[Column, Column], Column]:
    """Fit on ``candidates`` (value, before) what gives the probability that one is a credential."""
    pattern, own = F.array(*votes(F.col("value"), F.col("before"))), span_features(F.col("value"), F.col("before"))
    # One row for each pattern of votes and features: a bounded number.
    table = candidates.groupBy(pattern.alias("votes"), F.array(*own).alias("features")).count().collect()
    counts: dict[tuple[int, ...], int] = {}
    for row in table:
        counts[tuple(row["votes"])] = counts.get(tuple(row["votes"]), 0) + row["count"]
    if not counts:
        return lambda value, before: F.lit(0.0)
    belief = reliability(counts)
    mass: dict[str, list[float]] = {}
    total = [1.0, 1.0]
    for row in table:
        yes = belief[tuple(row["votes"])] * row["count"]
        for held in (total, *(mass.setdefault(name, [1.0, 1.0]) for name in row["features"])):
            held[0] += yes
            held[1] += row["count"] - yes
    odds = {name: math.log(yes / total[0]) - math.log(no / total[1]) for name, (yes, no) in mass.items()}
    lookup = F.create_map(*[F.lit(x) for x in itertools.chain.from_iterable(odds.items())])

    def probability(value: Column, before: Column) -> Column:
        known = (F.coalesce(F.element_at(lookup, name), F.lit(0.0)) for name in span_features(value, before))
        return F.lit(1.0) / (F.exp(-sum(known, F.lit(math.log(total[0] / total[1])))) + 1)

    return probability


def find_private_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data and credentials in each text: doc_id, base, spans.

    Both are arrays of (start, rank, end, kind) in code points, ends exclusive, sorted;
    ``base`` has the kinds with exact rules, ``spans`` also ``credential``.  A NULL text
    counts as empty; repeated rows are documents of their own.
    """
    text = F.coalesce("text", F.lit(""))

    found = written(docs.select("doc_id", exact_spans(text).alias("base"),
                                matches(text, CANDIDATE, CONTEXT).alias("candidates")), "spans")
    probability = classifier(found.select(F.explode("candidates").alias("c")).select("c.value", "c.before"))

    def is_credential(c: Column) -> Column:
        inside = F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
        return (probability(c["value"], c["before"]) >= LEAST_PROBABILITY) & ~inside

    added = F.transform(F.filter("candidates", is_credential), lambda c: F.struct(
        c["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), c["end"].alias("end"),
        F.lit("credential").alias("kind")))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def listing(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
