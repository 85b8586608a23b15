"""Runs equal those found by trying every period at every place."""

from __future__ import annotations

import random

import pytest

from adpulse.llm.periodic_runs import collapse_runs, find_runs


def direct(words, min_length, min_repeats):
    """All runs, by extending every period from every place; the smallest period of a stretch wins."""
    smallest = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_repeats * period):
                smallest.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((*stretch, period) for stretch, period in smallest.items())


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_brute_force(min_length, min_repeats):
    rng = random.Random(min_repeats)
    for _ in range(1500):
        words = []
        for _ in range(rng.randrange(6)):
            part = [rng.choice("abcd"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 7))]
            words += part * rng.randrange(1, 7) + part[: rng.randrange(len(part))]
        got = [tuple(run) for run in find_runs(words, min_length, min_repeats).tolist()]
        assert got == direct(words, min_length, min_repeats), words


def test_collapsed_texts(spark):
    # Made-up texts with clashing column names.
    texts = ["so it it it it it it is", "x a b a b\ta b a b a y", "a b a b a b", None, "", " \n ", "A a a a a a", "A a a a a a"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = collapse_runs(docs).orderBy("doc_id").collect()
    assert [r.collapsed for r in rows] == ["so it is", "x a b y", "a b a b a b", "", "", "", "A a a a a a", "A a a a a a"]
    assert [[tuple(run) for run in r.runs] for r in rows[:3]] == [[(1, 6, 1)], [(1, 9, 2)], []]
    assert [r.n_words for r in rows] == [8, 11, 6, 0, 0, 0, 6, 6]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_a_very_long_text():
    words = [f"w{i % 5000}" for i in range(30000)] + ["z"] * 10000
    assert find_runs(words).tolist() == [[0, 30000, 5000], [30000, 10000, 1]]
