"""Chat formatting: conversations become training text with a loss flag for each segment.

A template declares the strings around a turn, the roles that bear loss and the allowed order of
roles as a finite-state machine. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a turn is written, which roles are learned, and which order of roles is valid.

    A turn reads ``before``, role, ``between``, text, ``after``. ``moves`` maps a state and a role
    to the next state; a conversation is valid if it ends in one of ``final``.
    """

    before: str = "### "
    between: str = ": "
    after: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "told",
            ("start", "user"): "asked",
            ("told", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )

    @property
    def controls(self) -> list[str]:
        return [self.before, self.between, self.after.rstrip("\n")]


def escape(text: Column, controls: list[str]) -> Column:
    """Double every backslash, and put one after the first character of each control string."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    for control in controls:
        found = f"{_quoted(control[0])}(?={_quoted(control[1:])})"
        text = F.regexp_replace(text, found, re.sub(r"([\\$])", r"\\\1", control[0]) + r"\\")
    return text


def unescape(text: Column) -> Column:
    """Undo escape()."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _quoted(text: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", text)


def format_chats(turns: DataFrame, conversation: str, turn: str, role: str, text: str, template: Template | None = None) -> DataFrame:
    """One row per conversation: its id, ``valid``, and ``segments`` of text with a loss flag.

    Turns go by number, then role, then text; repeated rows stay. Null roles and texts count as
    empty. A conversation whose roles break the template's order is formatted as well and has
    ``valid`` false. The segments joined in order are the training text.
    """
    t = template or Template()
    moves = F.create_map(*(F.lit(x) for (state, who), then in t.moves.items() for x in (f"{state}\n{who}", then)))
    grouped = turns.groupBy(F.col(conversation).alias("conversation")).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col(turn).alias("turn"),
                    F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    end = F.aggregate(
        "turns", F.lit(t.start), lambda state, x: F.coalesce(F.try_element_at(moves, F.concat_ws("\n", state, x["role"])), F.lit("broken"))
    )
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda x: F.array(
                segment(F.concat(F.lit(t.before), escape(x["role"], t.controls), F.lit(t.between)), F.lit(False)),
                segment(escape(x["text"], t.controls), x["role"].isin(*t.learned)),
                segment(F.lit(t.after), F.lit(False)),
            ),
        )
    )
    return grouped.select("conversation", end.isin(*t.final).alias("valid"), segments.alias("segments"))


def formatted(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(text: Column, template: Template | None = None) -> Column:
    """The turns (role, text) that a training text was made from."""
    t = template or Template()
    parts = F.filter(F.split(text, _quoted(t.after)), lambda part: part != "")

    def turn(part: Column) -> Column:
        body = F.substring(part, len(t.before) + 1, 2**31 - 1)
        at = F.instr(body, t.between)
        return F.struct(
            unescape(F.substring(body, F.lit(1), at - 1)).alias("role"),
            unescape(F.substring(body, at + len(t.between), F.lit(2**31 - 1))).alias("text"),
        )

    return F.transform(parts, turn)
