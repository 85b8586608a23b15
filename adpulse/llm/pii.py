"""Personal data by weak supervision: labelers vote, EM weighs them, a span classifier decides.

Candidate spans are strict matches (e-mail and IP addresses, card and phone
numbers) and looser ones (a number without its country code, an address
spelled out with "at" and "dot").  Three labelers vote on each: whether the
strict pattern holds, whether a gazetteer knows its parts, and whether the
words before it speak of such data.  Expectation-maximisation over the vote
patterns estimates how reliable each labeler is, and from the resulting
probabilities a naive Bayes classifier over span features is trained.  Strict
matches always stay; the classifier decides on the looser ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import stored

KINDS = ("email", "ip", "card", "phone")
# (kind, strict, pattern).  A match starts where its run of characters starts or where the last
# match ended; possessive repeats keep the time linear and the stack flat on very long runs.
PATTERNS = (
    ("email", True, r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", True, r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", True, r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", True, r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("email", False, r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]++)++"),
    ("phone", False, r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z.-])"),
)
# What a text has if the pattern finds a span in it that holds.  Most texts lack it, and it is far cheaper to look for.
SIGNS: dict[tuple[str, bool], Callable[[Column], Column]] = {
    ("email", True): lambda text: text.contains("@"),
    ("ip", True): lambda text: text.rlike(r"\.[0-9]++\.[0-9]"),
    ("card", True): lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"),
    ("phone", True): lambda text: text.contains("+"),
    ("email", False): lambda text: text.contains("(at") | text.contains("[at"),
    ("phone", False): lambda text: text.rlike("[0-9]{3}[ .-][0-9]{4}"),
}
# Endings of domain names, first digits of card numbers, and words that announce each kind of data.
DOMAIN_ENDINGS = "com|org|net|edu|gov|info|io|co|de|fr|es|uk|eu"
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38"
CUES = {
    "email": "e-?mail|mail|write|contact",
    "ip": "ip|host|server|address|login",
    "card": "card|visa|mastercard|credit|pay|payment",
    "phone": "phone|tel|telephone|call|mobile|fax|contact",
}
CONTEXT_CHARS = 30
# Appending to a list copies it, so the spans of a text gather in short lists first.
SPANS_AT_ONCE = 128
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])|0++"
_SPAN = "struct<kind: int, start: long, end: long, strict: boolean, value: string, before: string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """The checks on a strict match that its pattern cannot make."""
    if kind == "ip":
        return value.rlike(rf"^(?:{_BYTE})(?:\.(?:{_BYTE})){{3}}$")
    digits = _digits(value)
    if kind == "card":
        return F.when(F.char_length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, kind: str, strict: bool, pattern: str) -> Column:
    """The matches of a pattern that hold, as spans in code points: the pieces between the matches give their places.

    Matches that fail their checks are passed over at once, so that a text full
    of short numbers does not build up a long list of them.
    """
    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    lists = F.expr(f"cast(array() as array<array<{_SPAN}>>)")
    start_of_text = F.struct(F.lit(0).cast("long").alias("at"), lists.alias("lists"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        span = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            F.lit(strict).alias("strict"),
            pair["match"].alias("value"),
            F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
        )
        holds = pair["match"].isNotNull() & (_holds(kind, pair["match"]) if strict else F.lit(True))
        spans = F.when(holds, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    def all_spans(pairs: Column) -> Column:
        def add_list(done: Column, first: Column) -> Column:
            some = F.aggregate(
                F.slice(pairs, first, SPANS_AT_ONCE), F.struct(done["at"].alias("at"), none.alias("spans")), step
            )
            return _once(
                some, lambda x: F.struct(x["at"].alias("at"), F.array_append(done["lists"], x["spans"]).alias("lists"))
            )

        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(SPANS_AT_ONCE))
        return F.aggregate(firsts, start_of_text, add_list, lambda done: F.flatten(done["lists"]))

    def placed(found: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
        return F.when(F.size(found) > 0, _once(pairs, all_spans)).otherwise(none)

    found = _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(SIGNS[kind, strict](text), found).otherwise(none)


def candidate_spans(text: Column) -> Column:
    """Strict spans of every kind, and looser ones that overlap none of them."""
    strict, loose = (
        F.concat(*[_matches(text, kind, own, pattern) for kind, own, pattern in PATTERNS if own == is_strict])
        for is_strict in (True, False)
    )

    overlap = lambda x, y: (x["start"] < y["end"]) & (y["start"] < x["end"])

    def block(found: Column, first: Column) -> Column:
        return _once(
            F.slice(found, first, SPANS_AT_ONCE),
            lambda part: F.struct(
                F.array_min(part["start"]).alias("start"), F.array_max(part["end"]).alias("end"), part.alias("spans")
            ),
        )

    def with_loose(found: Column) -> Column:
        # A looser span is compared with the reach of each block first, and only then with its spans.
        blocks = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(SPANS_AT_ONCE)), lambda i: block(found, i))
        meets = lambda x, b: overlap(x, b) & F.exists(b["spans"], lambda y: overlap(x, y))
        apart = lambda some: _once(blocks, lambda all_: F.filter(some, lambda x: ~F.exists(all_, lambda b: meets(x, b))))
        rest = lambda some: F.when((F.size(found) > 0) & (F.size(some) > 0), apart(some)).otherwise(some)
        return F.concat(found, _once(loose, rest))

    return _once(strict, with_loose)


def _votes(span: Column) -> dict[str, Column]:
    """1 or 0 of each labeler."""
    value, kind = F.lower(span["value"]), span["kind"]
    known = {
        "email": value.rlike(rf"(?:\.|dot[\])] ?)(?:{DOMAIN_ENDINGS})$"),
        "ip": ~value.rlike(r"^(?:0|127|255)\."),
        "card": _digits(value).rlike(f"^(?:{CARD_ISSUERS})"),
        "phone": _digits(value).rlike("^1?[2-9][0-9]{9}$") | value.startswith("+"),
    }
    by_kind = lambda tests: reduce(lambda rest, k: F.when(kind == KINDS.index(k), tests[k]).otherwise(rest), KINDS, F.lit(False))
    cues = {k: F.lower(span["before"]).rlike(rf"\b(?:{words})\b") for k, words in CUES.items()}
    return {
        "pattern": span["strict"].cast("int"),
        "gazetteer": by_kind(known).cast("int"),
        "context": by_kind(cues).cast("int"),
    }


def labeler_reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal data, for each pattern of votes and its count.

    Expectation-maximisation for labelers that err independently, started from
    the share of votes in favour; one imaginary vote each way keeps every
    estimate off 0 and 1.
    """
    chance = {votes: (sum(votes) + 0.5) / (len(votes) + 1) for votes, _ in patterns}
    for _ in range(rounds):
        yes = sum(n * chance[v] for v, n in patterns)
        no = sum(n * (1 - chance[v]) for v, n in patterns)
        sizes = range(len(patterns[0][0])) if patterns else ()
        right = [(sum(n * chance[v] for v, n in patterns if v[i]) + 1) / (yes + 2) for i in sizes]
        wrong = [(sum(n * (1 - chance[v]) for v, n in patterns if v[i]) + 1) / (no + 2) for i in sizes]
        for votes, _ in patterns:
            a, b = yes + 1, no + 1
            for vote, r, w in zip(votes, right, wrong):
                a, b = a * (r if vote else 1 - r), b * (w if vote else 1 - w)
            chance[votes] = a / (a + b)
    return chance


def _features(span: Column) -> Column:
    """What the classifier sees of a span, as ``name=value`` strings with few values each."""
    value = span["value"]
    votes = _votes(span)
    return F.array(
        F.concat(F.lit("kind="), span["kind"]),
        F.concat(F.lit("known="), span["kind"], F.lit(":"), votes["gazetteer"]),
        F.concat(F.lit("cue="), span["kind"], F.lit(":"), votes["context"]),
        F.concat(F.lit("length="), F.least(F.floor(F.char_length(value) / 4), F.lit(10))),
        F.concat(F.lit("digits="), F.floor(F.char_length(_digits(value)) * 4 / F.char_length(value))),
        F.concat(F.lit("joined="), F.right(span["before"], F.lit(1)).rlike(r"[=:/\"']").cast("int")),
    )


def _accepted(candidates: DataFrame) -> DataFrame:
    """The looser spans that the classifier takes for personal data: ``text_hash``, ``span``."""
    voted = candidates.select("text_hash", "span", _features(F.col("span")).alias("features"), F.array(*_votes(F.col("span")).values()).alias("votes"))
    patterns = [(tuple(r.votes), r["count"]) for r in voted.groupBy("votes").count().collect()]
    chance = labeler_reliabilities(patterns)
    table = F.create_map(*[x for votes, p in chance.items() for x in (F.lit("".join(map(str, votes))), F.lit(p))]) if chance else F.expr("map('', 0.5D)")
    soft = F.coalesce(table[F.array_join(F.transform("votes", lambda v: v.cast("string")), "")], F.lit(0.5))
    weights = (
        voted.select(F.explode("features").alias("feature"), soft.alias("p"))
        .groupBy("feature")
        .agg((F.sum("p") + 1).alias("yes"), (F.sum(1 - F.col("p")) + 1).alias("no"))
    )
    yes, no = voted.agg(F.coalesce(F.sum(soft), F.lit(0)) + 2, F.coalesce(F.sum(1 - soft), F.lit(0)) + 2).first()
    prior = F.lit(yes / no)
    # The features have a few dozen values in all.
    odds = F.broadcast(weights.select("feature", F.log(F.col("yes") / yes / (F.col("no") / no)).alias("odds")))
    return (
        voted.where("not span.strict")
        .select("text_hash", "span", F.explode("features").alias("feature"))
        .join(odds, "feature")
        .groupBy("text_hash", "span")
        .agg((F.sum("odds") / F.count("*") * 6 + F.log(prior)).alias("odds"))
        .where("odds > 0")
        .select("text_hash", "span")
    )


def find_personal_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key`` and ``spans``, the personal data in its whole ``text``.

    A span has its ``kind`` (place in ``KINDS``), ``start`` and ``end`` in code
    points (end exclusive), ``strict`` and ``value``; spans are in order of
    start, then kind.  Null and empty texts have none; repeated rows stay.
    """
    scanned = stored(
        docs.select(key, F.xxhash64("text").alias("text_hash"), candidate_spans(F.coalesce("text", F.lit(""))).alias("spans")),
        "pii-candidates",
    )
    more = (
        _accepted(scanned.select("text_hash", F.explode("spans").alias("span")))
        .groupBy("text_hash")
        .agg(F.collect_set("span").alias("more"))
    )
    strict = F.filter("spans", lambda span: span["strict"])
    all_spans = F.when(F.col("more").isNull(), strict).otherwise(F.concat(strict, "more"))
    ordered = F.array_sort(F.transform(all_spans, lambda s: F.struct(*[s[n].alias(n) for n in ("start", "kind", "end", "strict", "value")])))
    return scanned.join(more, "text_hash", "left").select(key, ordered.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    part = lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, part), ",")
