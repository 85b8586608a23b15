"""The suffix tree is a probability distribution and matches direct counts; toxicity is learnt."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from adpulse.llm import hamming_search, suffix_tree, toxicity


def corpus(n, seed=1):
    """Sentences in which some words all but fix the next one."""
    rng = random.Random(seed)
    after = {"a": "bbbc", "b": "cccd", "c": "abcd", "d": "aaab"}
    out = []
    for _ in range(n):
        words = [rng.choice("abcd")]
        for _ in range(rng.randrange(30)):
            words.append(rng.choice(after[words[-1]]))
        out.append(" ".join(words).upper())
    return out


def test_base_score_counts_and_gain(spark):
    train = corpus(300) + [None, "", "once only"]
    asked = [(1, "a b c"), (2, None), (2, None), (3, "once unheard-of A"), (None, " ")]
    asked += [(100 + i, t) for i, t in enumerate(corpus(50, seed=2))]
    tree = suffix_tree.fit_suffix_tree(spark.createDataFrame([(t,) for t in train], "text string"))
    rows = suffix_tree.score_texts(spark.createDataFrame(asked, "doc_id long, text string"), tree).collect()
    seen = Counter(w for t in train for w in [*(t or "").lower().split(), "\n"])
    total = sum(seen.values()) + len(seen) + 1

    def direct(text):
        words = [*(text or "").lower().split(), "\n"]
        return len(words), sum(w in seen for w in words), sum(math.log10((seen[w] + 1) / total) for w in words)

    want = sorted(((i, *direct(t)) for i, t in asked), key=repr)
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows), key=repr)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])
    later = [r for r in rows if (r.doc_id or 0) >= 100]
    assert sum(r.score for r in later) > sum(r.base_score for r in later) * 0.8


@pytest.mark.parametrize("texts, longest", [(corpus(300), 1), (["a b c", "d b a", "c c d"] * 50, 2)])
def test_next_word_probabilities_add_up(spark, texts, longest):
    tree = suffix_tree.fit_suffix_tree(spark.createDataFrame([(t,) for t in texts], "text string"))
    grams = {row.code: row for row in tree.grams.collect()}
    words = [code for code, row in grams.items() if row.base is not None]
    gram = lambda a, b: int(suffix_tree._gram(np.array([a]), np.array([b]))[0])
    part = lambda code, name: getattr(grams[code], name) if code in grams else 0.0
    assert any(grams[word].rest for word in words)
    assert longest == 1 or grams[gram(suffix_tree._key(b"a"), suffix_tree._key(b"b"))].rest
    for history in (["a"], ["a", "b"], ["d"], ["c", "c"]):
        before, last = [suffix_tree._BEGIN, *(suffix_tree._key(word.encode()) for word in history)][-2:]
        context = gram(before, last)
        total = 0.0
        for word in words:
            pair = gram(last, word)
            added = part(last, "rest") + part(pair, "adds") + part(context, "rest") + part(gram(context, pair), "adds")
            total += math.exp(grams[word].base - tree.log_total + added)
        assert 0.98 < total <= 1.001


def test_contexts_do_not_depend_on_the_size_of_the_corpus(spark):
    # "left" is always followed by "right", eight times in ten million words.
    filler = spark.range(100).selectExpr("repeat('x ', 100000) as text")
    rare = spark.createDataFrame([("left right",)] * 8, "text string")
    asked = spark.createDataFrame([(1, "left right")], "doc_id long, text string")
    row = suffix_tree.score_texts(asked, suffix_tree.fit_suffix_tree(filler.unionByName(rare))).first()
    assert row.score > row.base_score + 5


def test_joined_and_held_contexts_score_alike(spark, monkeypatch):
    tree = suffix_tree.fit_suffix_tree(spark.createDataFrame([(t,) for t in corpus(300)], "text string"))
    asked = spark.createDataFrame(list(enumerate([*corpus(20, seed=2), None, "new a b"])), "doc_id long, text string")
    scores = lambda: [tuple(r) for r in suffix_tree.score_texts(asked, tree).orderBy("doc_id").collect()]
    held = scores()
    for most in (0, 10):
        monkeypatch.setattr(suffix_tree, "HELD_GRAMS", most)
        assert [x for row in scores() for x in row] == pytest.approx([x for row in held for x in row])


def test_scores_are_summed_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "HELD_GRAMS", 10)
    tree = suffix_tree.fit_suffix_tree(spark.createDataFrame([(t,) for t in corpus(300)], "text string"))
    asked = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    scored = suffix_tree.score_texts(asked, tree)
    assert "SortAggregate" not in scored._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in scored.collect()) == [(0, 1, 1), (1, 3, 3), (1, 3, 3)]


def test_empty_training_table(spark):
    tree = suffix_tree.fit_suffix_tree(spark.createDataFrame([], "text string"))
    row = suffix_tree.score_texts(spark.createDataFrame([(1, "x")], "doc_id long, text string"), tree).first()
    assert (row.n_tokens, row.n_known, row.score) == (2, 0, 0.0)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    # Made-up words; those starting with "grub" stand for insults.
    def text(toxic):
        words = ["".join(rng.choice(["ta", "mi", "lo", "ne"]) for _ in range(rng.randrange(1, 4))) for _ in range(40)]
        for i in range(0, 40 if toxic else 0, 10):
            words[i] = "grub" + rng.choice(["ta", "mi", "lo", "ne"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)] + [(600, None, 0), (601, "", None), (None, "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").where("doc_id is null or doc_id % 3 > 0")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), labels)
    scored = toxicity.score_toxicity(table, model).where("doc_id % 3 = 0 or text is null").collect()
    assert all(0 <= r.toxicity <= 1 for r in scored)
    assert sum((r.toxicity >= 0.3) == (r.toxic == 1) for r in scored) >= 0.97 * len(scored)
    none = toxicity.fit_toxicity(table.select("doc_id", "text"), labels.limit(0))
    assert toxicity.score_toxicity(table, none).where("toxicity > 0").count() == 0


def test_few_toxic_labels_leave_empty_texts_ordinary(spark):
    # Made-up texts. The ids are such that their hashes alone would put all toxic texts into one part.
    ids = [r.id for r in spark.range(100).where("pmod(xxhash64(id), 15) < 12").limit(3).collect()]
    rows = [(i, "grubta lomi grubne" if i in ids else f"tami lo{'ne' * (i % 5)} milo", int(i in ids)) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for labels in (table, table.where(f"toxic = 0 or doc_id = {ids[0]}")):
        model = toxicity.fit_toxicity(table.select("doc_id", "text"), labels.select("doc_id", "toxic"))
        assert model.score("") < toxicity.THRESHOLD and model.score(None) < toxicity.THRESHOLD


def test_nearest_codes_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "CODE_BLOCK", 150)
    monkeypatch.setattr(hamming_search, "QUERY_BLOCK", 20)
    rng = random.Random(5)
    codes = [(i, rng.getrandbits(64) - (1 << 63)) for i in range(400)] + [(i, 7) for i in range(400, 430)]
    odd = [(None, 3), (5000, None), codes[0]]
    table = spark.createDataFrame(codes + odd, "id long, code long")
    found = hamming_search.nearest_codes(table.where("id % 20 = 0"), table, k=6).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    distance = lambda a, b: ((a ^ b) % (1 << 64)).bit_count()
    assert got == {i: sorted((distance(c, d), j) for j, d in codes)[:6] for i, c in codes if i % 20 == 0}
    assert hamming_search.nearest_codes(table.limit(0), table).count() == 0


def test_sign_code(spark):
    rows = [([1.0, -1.0, 0.0, 2.0] + [-1.0] * 59 + [3.0],), (None,), ([],)]
    codes = spark.createDataFrame(rows, "v array<float>").select(hamming_search.sign_code(hamming_search.F.col("v"))).collect()
    assert [c[0] for c in codes] == [[9 - (1 << 63)], None, [0]]


def test_wide_vectors_are_compared_whole(spark):
    # The first 64 numbers are all alike.
    rng = random.Random(7)
    signs = {i: [1.0] * 64 + [rng.choice([-1.0, 1.0]) for _ in range(70)] for i in range(60)}
    vectors = spark.createDataFrame(list(signs.items()), "id long, v array<double>")
    codes = vectors.select("id", hamming_search.sign_code(hamming_search.F.col("v")).alias("code"))
    got = {}
    for r in sorted(hamming_search.nearest_codes(codes.where("id < 5"), codes, k=4).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    distance = lambda a, b: sum(x != y for x, y in zip(a, b))
    assert got == {i: sorted((distance(signs[i], v), j) for j, v in signs.items())[:4] for i in range(5)}
