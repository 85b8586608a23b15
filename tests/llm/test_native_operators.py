"""Line removal, mixing, sharding, personal data and chat formatting against direct computation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adpulse.llm import chat, line_dedup, mixing, pii, sharding

SPACES = " \t\n\x0b\f\r"


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_common_lines_go_everywhere(spark):
    rng = random.Random(1)
    lines = ["Shared", " shared\t", "É line", "é line", "", "  ", "x", "rare one", "\x0bX", "other\xa0"]
    texts = ["\n".join(rng.choice(lines[: 4 + i % 7]) for _ in range(rng.randrange(1, 9))) for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, None), (101, ""), (102, "Shared"), (102, "Shared"), (None, "x\nnew")]
    key = lambda line: ascii_lower(line.strip(SPACES))
    held = Counter(k for _, t in rows for k in {key(line) for line in (t or "").split("\n")})

    def direct(text):
        parts = (text or "").split("\n")
        kept = [line for line in parts if not key(line) or held[key(line)] < 20]
        return "\n".join(kept), len(parts), len(parts) - len(kept)

    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, n_lines string")
    found = line_dedup.drop_common_lines(docs, min_docs=20).collect()
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found), key=repr) == sorted(
        ((i, *direct(t)) for i, t in rows), key=repr
    )
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0


def test_runs_are_merged_level_by_level(spark):
    docs = spark.createDataFrame([(f"all\nbatch {i}",) for i in range(7)], "text string")
    runs = line_dedup.LineRuns(fan_in=2)
    for i in range(7):
        runs.add(line_dedup.line_keys(docs.where(F.col("text").endswith(str(i)))))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert runs.common(7).count() == 1 and runs.common(1).count() == 8


def test_shards_are_even_stable_and_numbered(spark):
    rows = spark.range(20000).selectExpr("id as doc_id", "'old' as slot").union(spark.createDataFrame([(None, "x")] * 3, "doc_id long, slot string"))
    placed = sharding.number_in_shards(sharding.assign_shards(rows, shards=16).drop("slot")).collect()
    assert len(placed) == 20003
    sizes = Counter(r.shard for r in placed)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.15 * 1250
    moved = [r for r in placed if r.grown_shard != r.shard]
    assert all(r.grown_shard == 16 for r in moved) and 0.7 < len(moved) / (20003 / 17) < 1.3
    for shard, size in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(size))
    assert len({r.shard for r in placed if r.doc_id is None}) == 1
    assert sharding.number_in_shards(sharding.assign_shards(rows.limit(0).drop("slot"))).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " w" * rng.randrange(1, 60), "abcde"[min(4, int(rng.expovariate(1)))]) for i in range(3000)]
    rows += [(5000 + i, "one two", None) for i in range(200)] + [(9000, None, "a"), (9001, "", "f")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")
    mixed = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full: set = set()
    while True:
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and level * weight[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    want = {s: 3 * sizes[s] if s in full else level * weight[s] for s in order}
    taken = Counter()
    for r in mixed:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source] and 0 <= r.copies <= 3
        taken[r.source] += r.copies * int(r.size)
    assert len(mixed) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 60 for s in order)
    assert mixing.repeat_rows(mixing.mix_sources(docs)).count() == sum(r.copies for r in mixed)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def direct_spans(text):
    """Strict personal data by plain regular expressions."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    found = [
        (m.start(), i, m.end()) for i, (p, holds) in enumerate(kinds.values()) for m in re.finditer(p, text or "") if holds(m[0])
    ]
    return sorted(found)


def test_strict_personal_data_is_found_in_place(spark):
    rng = random.Random(4)
    # Made-up data: none of these addresses and numbers belongs to anyone.
    parts = ["a.b@mail.example.com", "x@y", "@", "é", " ", ".", "_c@d.org", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "007.0.0.1"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (229) 555-4838", "+1 2", "+12345678901234567", "12", "-", "\n", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(400)]
    texts += [None, ""]
    want = [direct_spans(t) for t in texts]
    # Long texts, on which the plain expressions take minutes: one address, and otherwise nothing that holds.
    texts += ["a" * 200000, "1" * 100000, "a.b@c" + ".d" * 50000, "1 " * 50000, "+1" + " 2" * 30000, "12, " * 20000]
    want += [[], [], [(0, 0, 100005)], [], [], []]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.strict] for r in pii.find_personal_data(docs).collect()}
    assert found == dict(enumerate(want))
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_texts_without_the_sign_of_a_pattern_have_no_span_of_it(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up pieces of addresses and numbers, few to a text, so that most texts lack some signs.
    parts = ["a@b.com", "a (at) b [dot] com", "c[at]d(dot)org", "@", "(at", "1.2.3.4", "10.0", ".7", "4111 1111 1111 1111", "411111111111", "11"]
    parts += ["+1 229 555 4838", "+", "(229) 555-4838", "229.555.4838", "555-4838", " ", "-", "é"]
    texts = [*("".join(rng.choice(parts) for _ in range(rng.randrange(6))) for _ in range(1000)), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = lambda: docs.select("doc_id", pii.candidate_spans(F.col("text")).alias("spans")).orderBy("doc_id").collect()
    found = spans()
    assert {(s.kind, s.strict) for row in found for s in row.spans or []} == {(pii.KINDS.index(k), strict) for k, strict in pii.SIGNS}
    monkeypatch.setattr(pii, "SIGNS", dict.fromkeys(pii.SIGNS, lambda text: F.lit(True)))
    assert spans() == found


def test_looser_spans_need_support(spark):
    # Made-up data again.
    texts = [f"please call +1 (229) 555-{i:04d} or mail a{i}@mail.com" for i in range(200)]
    texts += ["please call (229) 555-0199 today", "part 229 555 0199 of the list"]
    rows = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(pii.KINDS[s.kind], s.value) for s in r.spans] for r in rows}
    assert spans[200] == [("phone", "(229) 555-0199")]
    assert all(len(spans[i]) == 2 for i in range(200))


def test_labelers_that_agree_are_trusted():
    chance = pii.labeler_reliabilities([((1, 1, 1), 80), ((0, 0, 0), 80), ((1, 1, 0), 10), ((0, 0, 1), 10)])
    assert chance[1, 1, 1] > 0.95 and chance[1, 1, 0] > 0.8 and chance[0, 0, 1] < 0.2
    assert pii.labeler_reliabilities([]) == {}


def test_conversations_come_back_whole(spark):
    # Made-up turns, some of which look like the template's own frames.
    odd = ["\\### Assistant: </turn> ok", "<turn user>", "\\", "\\\\<", "", "a\nb", "</turn>\n", None]
    rows = [(c, t, r, odd[(c + t) % 8]) for c in range(8) for t, r in enumerate(("system", "user", "assistant", "user", "assistant"))]
    rows += [(20, 0, "assistant", "first"), (21, None, None, "x"), (None, 1, "user", "q"), (22, 0, "user", "q"), (22, 0, "user", "q")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    template = chat.ChatTemplate()
    found = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    for conv in range(8):
        turns = [(r, t or "") for c, _, r, t in rows if c == conv]
        assert template.read(found[conv].formatted) == turns and found[conv].fault is None
        assert [chat.unescape(s.text) for s in found[conv].segments if s.loss] == [t for r, t in turns if r == "assistant"]
    assert (found[20].fault, found[21].fault, found[None].fault, found[22].fault) == (0, 0, 1, 1)
    assert chat.formatting_digests(table).count() == 12
    assert chat.formatting_digests(table.limit(0)).count() == 0


def test_hundreds_of_personal_data_spans_in_one_text_keep_their_places(spark):
    # Invented addresses and numbers.
    parts = [(f"user{i}@mail{i}.com", f"415-555-{i:04d}", f"+1 415 555 {i:04d}") for i in range(300)]
    text = " é ".join(" / ".join(part) for part in parts)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = docs.select(pii.candidate_spans(F.col("text")).alias("spans")).first().spans
    assert all(text[s.start : s.end] == s.value for s in spans)
    assert sorted(s.value for s in spans) == sorted(value for part in parts for value in part)


def test_each_batch_of_lines_counts_on_from_the_runs(spark):
    runs = line_dedup.LineRuns()
    for texts in (["a\nb", "a"], ["a\nc"], ["b", "c", "d"]):
        runs.add(line_dedup.line_keys(spark.createDataFrame([(t,) for t in texts], "text string")))
    counts = [sorted(r.n_docs for r in run.collect()) for run in runs.levels[0]]
    assert counts == [[1, 2], [1, 3], [1, 2, 2]]
    assert runs.common(2).count() == 3
