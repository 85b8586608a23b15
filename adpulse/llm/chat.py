"""Chat formatting: a role state machine, a declarative template and per-segment loss flags."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import with_arrow_columns

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation becomes one text.

    ``opening`` (with the role in place of ``{role}``) and ``closing`` frame each
    turn.  ``next_roles`` names the roles that may follow each role, beginning
    with ``start``; ``final_roles`` may end a conversation.  The texts of
    ``learned_roles`` carry loss.  Inside roles and texts, ``<``, ``>`` and the
    backslash are preceded by a backslash, so they never look like a frame.
    """

    opening: str = "<turn {role}>"
    closing: str = "</turn>\n"
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final_roles: tuple[str, ...] = ("assistant",)
    learned_roles: tuple[str, ...] = ("assistant",)

    def first_fault(self, roles: list[str]) -> int | None:
        """Index of the first turn out of order, the number of turns if the end comes too soon, else None."""
        state = START
        for i, role in enumerate(roles):
            if role not in self.next_roles.get(state, ()):
                return i
            state = role
        return None if state in self.final_roles else len(roles)

    def segments(self, turns: list[tuple[str, str]]) -> list[tuple[str, bool]]:
        """(text, carries loss) for the frames and texts of all turns, in order; joined, they are the output."""
        out = []
        for role, text in turns:
            out += [
                (self.opening.replace("{role}", escape(role)), False),
                (escape(text), role in self.learned_roles),
                (self.closing, False),
            ]
        return out

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The turns of a formatted conversation, exactly as they went in."""
        inside = r"((?:[^<>\\]|\\.)*+)"
        before, after = map(re.escape, self.opening.split("{role}"))
        turn = re.compile(before + inside + after + inside + re.escape(self.closing), re.DOTALL)
        turns, at = [], 0
        while at < len(formatted):
            match = turn.match(formatted, at)
            if not match:
                raise ValueError(f"no turn at character {at}")
            turns.append((unescape(match[1]), unescape(match[2])))
            at = match.end()
        return turns


def escape(text: str) -> str:
    return re.sub(r"[<>\\]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, its ``segments`` and ``fault``, the first turn out of order.

    Turns are the rows of a conversation by ``turn`` (null first), then role and
    text; repeated rows are repeated turns.  A null role or text is empty.
    Conversations whose roles are out of order are formatted too and carry the
    place of their first fault; it is null for valid ones.  Rows without a
    ``conv_id`` form one conversation.  A conversation is one row of the result,
    so it must fit in a task.
    """
    template = template or ChatTemplate()
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        formatted, segments, faults = [], [], []
        for turns in batch.column("turns").to_pylist():
            parts = template.segments([(t["role"], t["text"]) for t in turns])
            formatted.append("".join(text for text, _ in parts))
            segments.append([{"text": text, "loss": loss} for text, loss in parts])
            faults.append(template.first_fault([t["role"] for t in turns]))
        kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
        return [pa.array(formatted, pa.string()), pa.array(segments, kind), pa.array(faults, pa.int32())]

    added = "formatted string, segments array<struct<text: string, loss: boolean>>, fault int"
    return with_arrow_columns(grouped, added, lambda: compute).drop("turns")


def formatting_digests(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Digests of what a reader gets back from the formatted conversations.

    Per ``conv_id``: the number of turns, the SHA-256 of the turns read back
    (role, line feed, text, line feed), code points and SHA-256 of the text
    under the loss flags, length of the formatted text, and ``fault``.
    """
    template = template or ChatTemplate()
    read = format_conversations(conversations, template)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        turns = [template.read(text) for text in batch.column("formatted").to_pylist()]
        learned = [
            "".join(unescape(s["text"]) for s in segments if s["loss"])
            for segments in batch.column("segments").to_pylist()
        ]
        return [
            pa.array([len(t) for t in turns], pa.int64()),
            pa.array(["".join(f"{role}\n{text}\n" for role, text in t) for t in turns], pa.string()),
            pa.array(learned, pa.string()),
        ]

    read = with_arrow_columns(read, "n_turns long, turns string, learned string", lambda: compute)
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "fault",
    )
