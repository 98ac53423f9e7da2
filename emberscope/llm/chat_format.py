"""Conversations as training text with a loss flag per segment.

A template declares how a turn opens and closes, which role may follow which,
and whose texts the model learns from. A finite-state machine walks through
the turns of each conversation in that order. Partitions are sorted, not
grouped, and only the state of the current conversation is held, so the
length of a conversation doesn't matter.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = ""  # state before the first turn


@dataclass(frozen=True)
class Template:
    """Marks around a turn, and the roles that may follow each role.

    ``opens`` and ``closes`` enclose a turn, ``between`` parts its role from
    its text; each has two characters or more. Where one of them occurs inside
    a role or text, ``\\.`` after its first character breaks it up. Backslashes
    are doubled.
    """

    opens: str = "### "
    between: str = ": "
    closes: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)

    def _escaped(self, text: str, marks: tuple[str, ...]) -> str:
        found = "|".join(re.escape(m.rstrip("\n") or m) for m in marks)
        return re.sub(rf"\\|(?=(?:{found})).", lambda m: r"\\" if m[0] == "\\" else m[0] + r"\.", text, flags=re.S)

    def heading(self, role: str) -> str:
        return self.opens + self._escaped(role, (self.opens, self.between, self.closes)) + self.between

    def body(self, text: str) -> str:
        return self._escaped(text, (self.opens, self.closes))

    @staticmethod
    def plain(text: str) -> str:
        """The text that was escaped."""
        return re.sub(r"\\([\\.])", lambda m: m[1].strip("."), text)


def format_conversations(turns: DataFrame, template: Template = Template(), conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conv_id, turn_no, segment, loss, allowed, complete)``: the segments of each conversation in order.

    Joined, the segments of a conversation are its training text. ``loss``
    marks those to learn from. ``allowed`` is false for turns whose role may
    not come there, and ``complete`` is true on the last segment of a
    conversation without such turns that ends as it should. All turns are
    formatted, also where the order is wrong. Null roles and texts are empty;
    turns without a number come first, equal numbers in order of role and
    text. Turns without a conversation id form one conversation.
    """
    rows = turns.select(F.col(conversation).cast("bigint").alias("conv_id"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "turn_no", "segment", "loss", "allowed", "complete"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_()]
        current, state, number, in_order, closing = object(), START, 0, True, None
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv_id != current:
                    if closing:
                        out.append((*closing, in_order and state in template.ends))
                    current, state, number, in_order, closing = conv_id, START, 0, True, None
                if closing:
                    out.append((*closing, False))
                allowed = role in template.follows.get(state, ())
                in_order, state = in_order and allowed, role
                out.append((conv_id, number, template.heading(role), False, allowed, False))
                out.append((conv_id, number, template.body(text), role in template.learned, allowed, False))
                closing = (conv_id, number, template.closes, False, allowed)
                number += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * len(names), kinds)], names=names)
        if closing:
            last = (*closing, in_order and state in template.ends)
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(last, kinds)], names=names)

    return rows.mapInArrow(emit, "conv_id bigint, turn_no bigint, segment string, loss boolean, "
                                 "allowed boolean, complete boolean")


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation with digests of what its training text says.

    Turns are found by the marks of the template, not by the columns. The
    segments of a conversation have to come together and in order, as
    ``format_conversations`` returns them; they are read one at a time.
    """
    heading = re.compile(rf"{re.escape(template.opens)}(.*?){re.escape(template.between)}\Z", re.S)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        current, seen = None, None
        row = lambda: (current, seen["turns"], seen["all"].hexdigest(), seen["loss_chars"],
                       seen["loss"].hexdigest(), seen["chars"], seen["valid"])
        table = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 7, (
                pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()))], names=names)
        for batch in batches:
            out = []
            for conv_id, segment, loss, complete in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 5))):
                if seen is None or conv_id != current:
                    if seen:
                        out.append(row())
                    current = conv_id
                    seen = {"turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(), "loss_chars": 0,
                            "chars": 0, "valid": False, "inside": False}
                seen["chars"] += len(segment)
                seen["valid"] = complete
                if segment == template.closes:
                    seen["inside"] = False
                    seen["all"].update(b"\n")
                elif not seen["inside"]:
                    seen["inside"] = True
                    seen["turns"] += 1
                    seen["all"].update(template.plain(heading.match(segment)[1]).encode() + b"\n")
                else:
                    text = template.plain(segment)
                    seen["all"].update(text.encode())
                    if loss:
                        seen["loss"].update(text.encode())
                        seen["loss_chars"] += len(text)
            yield table(out)
        if seen:
            yield table([row()])

    return segments.mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                       "loss_sha256 string, formatted_chars bigint, valid boolean")
