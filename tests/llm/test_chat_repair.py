"""Repairs are as cheap as the best of all edits, tried one by one.

All conversations are made up for the test.
"""

from __future__ import annotations

import itertools
import random
import re
import time

from adpulse.llm.chat_repair import apply_edits, cheapest_edits, first_faults, repair_conversations


def direct(turns, faults):
    """Least (cost, audit) over every edit of every turn, with up to two added turns at each place."""
    found = []
    added = [("I" * n, 3 * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    options = [added]
    for (role, _), fault in zip(turns, faults):
        edits = [("D", 4, "")]
        if fault in (None, "truncated"):
            more = 3 if fault else 0
            edits += [("K", more, role[:1]), ("R", 3 + more, "u"), ("R", 3 + more, "a")]
        options += [edits, added]
    for edits in itertools.product(*options):
        if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
            found.append((sum(e[1] for e in edits), "".join(e[0] for e in edits)))
    return min(found)


def made_up(rng, n):
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "One. ", "Two."]
    return [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool"]), rng.choice(texts)) for _ in range(n)]


def test_edits_equal_brute_force():
    rng = random.Random(5)
    for n in [0, 1, 1, 1, *[2] * 60, *[3] * 25]:
        turns = made_up(rng, n)
        faults = first_faults(turns)
        cost, audit = cheapest_edits(turns, faults)
        assert (cost, audit) == direct(turns, faults), turns
        roles = "".join(role[0] for role, _ in apply_edits(turns, audit))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversations_take_little_time():
    began = time.process_time()
    turns = [(role, f"{i} {text}") for i, (role, text) in enumerate(made_up(random.Random(6), 3000))]
    cost, audit = cheapest_edits(turns, first_faults(turns))
    assert len(audit.replace("I", "")) == 3000 and cost > 0
    assert time.process_time() - began < 20


def test_faults_gaps_and_repairs(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "I am"), (1, None, "system", "\t"),
        (2, None, None, None), (None, 1, "user", "Hm?"), (3, 1, "system", "Be kind."), (3, 2, "user", "Hm?"), (3, 3, "assistant", "Ah."),
    ]
    table = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    figures = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert figures(got[1]) == (2, 1, 1, 1, 1, 11, "DKDK")
    assert [tuple(t) for t in got[1].repaired] == [("user", "Hi."), ("assistant", "I am")]
    assert figures(got[2]) == (0, 1, 0, 0, 0, 4, "D") and got[2].repaired == []
    assert figures(got[None]) == (0, 0, 0, 0, 0, 3, "KI")
    assert figures(got[3]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert repair_conversations(table.limit(0)).count() == 0
