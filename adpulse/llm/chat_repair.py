"""The cheapest edits that turn damaged conversations into valid ones.

A valid conversation is empty, or user and assistant turns in alternation, the
user first and the assistant last, after one system turn or none.  Turns may be
kept, deleted, given another role, or added with an empty text.  A depth-first
branch-and-bound search finds the edits of least cost for each conversation.
"""

from __future__ import annotations

from collections import Counter
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import SPACES, with_arrow_columns

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
# Where a valid conversation can stand, and which role's initial leads on from there to where.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (BEGIN, ASSISTANT)
NAMES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")


def first_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """Each (role, text)'s first fault: blank, a duplicate of an earlier turn, truncated, or None."""
    seen: set[tuple[str, str]] = set()
    faults: list[str | None] = []
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        if not text:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append(None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


@cache
def _edits(state: int, initial: str, fault: str | None) -> list[tuple[str, int, int]]:
    """(initial of the edit, its cost, where it leads) for what can be done with a turn whose role begins with ``initial``."""
    edits = [("D", DELETE_COST, state)]
    if fault not in ("blank", "duplicate"):
        unfinished = TRUNCATED_COST if fault else 0
        if initial in NEXT[state]:
            edits.append(("K", unfinished, NEXT[state][initial]))
        edits += [("R", REROLE_COST + unfinished, to) for new, to in NEXT[state].items() if new in NAMES]
    return edits


@cache
def _inserts(state: int) -> list[tuple[str, int, int]]:
    return [("I", INSERT_COST, to) for new, to in NEXT[state].items() if new in NAMES]


def _least_costs(turns: list[tuple[str, str]], faults: list[str | None]) -> list[list[int]]:
    """Lower bounds on the cost of all turns from each place on, by where the conversation stands.

    They are tight, so the search goes straight to a best solution and then only
    has to show that nothing left on its stack is better.
    """
    bounds = [[0, 2 * INSERT_COST, INSERT_COST, 0]]
    for (role, _), fault in zip(reversed(turns), reversed(faults)):
        costs = [min(cost + bounds[-1][to] for _, cost, to in _edits(state, role[:1], fault)) for state in range(4)]
        # Turns may be added first: at most one after a user or assistant turn, so these come first.
        for state in (USER, ASSISTANT, SYSTEM, BEGIN):
            costs[state] = min(costs[state], *(cost + costs[to] for _, cost, to in _inserts(state)))
        bounds.append(costs)
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str]:
    """Cost and audit: the initials of Delete, Insert, Keep and Rerole in order, the least text among equal costs."""
    bounds = _least_costs(turns, faults)
    best: tuple[float, str] = (float("inf"), "")
    # The best way found so far to each place and state; a worse one can't end better.
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(bounds[0][BEGIN], "", 0, 0, BEGIN)]
    while stack:
        bound, audit, cost, at, state = stack.pop()
        if (bound, audit) >= best or reached.get((at, state), best) <= (cost, audit):
            continue
        reached[at, state] = (cost, audit)
        if at == len(turns) and state in COMPLETE:
            best = min(best, (cost, audit))
            continue
        ahead = [(at, *edit) for edit in _inserts(state)]
        if at < len(turns):
            ahead += [(at + 1, *edit) for edit in _edits(state, turns[at][0][:1], faults[at])]
        ways = [(cost + more + bounds[then][to], audit + name, cost + more, then, to) for then, name, more, to in ahead]
        # The most promising edit is on top of the stack.
        stack += sorted(ways, reverse=True)
    return int(best[0]), best[1]


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation that the edits of ``audit`` make of ``turns``."""
    state, rest, out = BEGIN, iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = next(NAMES[new] for new in NEXT[state] if new in NAMES)
        state = NEXT[state][role[:1]]
        out.append((role, text))
    return out


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, the cheapest edits and the ``repaired`` turns.

    Turns are the rows of a conversation by ``turn`` (null first), then role and
    text; a null role or text is empty.  ``gaps`` counts the numbers missing
    between the least and greatest ``turn``.  ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` the neighbours
    whose roles may not follow each other.  Rows without a ``conv_id`` form one
    conversation.  A conversation is one row of the result, so it must fit in a
    task.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, costs, audits, repaired = [], [], [], []
        for rows in batch.column("turns").to_pylist():
            turns = [(row["role"], row["text"]) for row in rows]
            faults = first_faults(turns)
            illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
            found = Counter(faults)
            numbers = {row["turn"] for row in rows} - {None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            counts.append([gaps, *(found[fault] for fault in FAULTS), illegal])
            cost, audit = cheapest_edits(turns, faults)
            costs.append(cost)
            audits.append(audit)
            repaired.append([{"role": role, "text": text} for role, text in apply_edits(turns, audit)])
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return [
            *(pa.array(column, pa.int64()) for column in zip(*counts)),
            pa.array(costs, pa.int64()),
            pa.array(audits, pa.string()),
            pa.array(repaired, kind),
        ]

    added = (
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired array<struct<role: string, text: string>>"
    )
    return with_arrow_columns(grouped, added, lambda: compute).drop("turns")


def repair_digests(conversations: DataFrame) -> DataFrame:
    """:func:`repair_conversations` with the SHA-256 of the repaired ``role:text`` lines instead of the turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    found = repair_conversations(conversations)
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
