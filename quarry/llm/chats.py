"""Chat transcripts as training text: a declarative template, turn order and loss flags."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# State before a conversation's first turn.
START = "start"
# Characters of text that a task gathers before it hands rows on.
BATCH_CHARS = 4 << 20


@dataclass(frozen=True)
class Template:
    """How turns are written, which of them are learnt and in what order they may come.

    ``markers`` opens the turns of each role; ``other`` and ``named`` stand around the name of any
    other role; ``end`` closes every turn. Texts of the roles in ``learnt`` are under the loss.
    ``moves`` has the state that a role leads to from each state; a role without a move from the
    current state is out of order, and the state stays. A control string inside a text is
    written with a backslash before it, and so is every backslash.
    """

    markers: Mapping[str, str] = field(
        default_factory=lambda: {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "}
    )
    other: str = "### Role: "
    named: str = "</role>"
    end: str = "</turn>\n"
    learnt: frozenset[str] = frozenset(["assistant"])
    moves: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            START: {"system": "told", "user": "asked"},
            "told": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that mean something outside texts, without white space at their ends."""
        return tuple(x.strip() for x in (*self.markers.values(), self.other, self.named, self.end))

    def escape(self, text: str) -> str:
        return re.sub("|".join(map(re.escape, ("\\", *self.controls))), lambda m: "\\" + m[0], text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    def turn(self, role: str | None, text: str | None) -> tuple[str, str, str]:
        """What stands before a turn's text, the text as written, and what closes it."""
        opening = self.markers.get(role) or f"{self.other}{self.escape(role or '')}{self.named}"
        return opening, self.escape(text or ""), self.end

    def read(self, written: str) -> list[tuple[str, str]]:
        """Role and text of every turn in a formatted text."""

        def until(mark: str, at: int) -> tuple[str, int]:
            """The plain text up to ``mark``, and where it ends; what follows a backslash is no mark."""
            for found in re.compile(rf"\\.|{re.escape(mark)}", re.S).finditer(written, at):
                if found[0] == mark:
                    return self.unescape(written[at : found.start()]), found.end()
            raise ValueError(f"no {mark!r} after character {at}")

        turns, at = [], 0
        while at < len(written):
            role = next((role for role, marker in self.markers.items() if written.startswith(marker, at)), None)
            if role is None:
                role, at = until(self.named, at + len(self.other))
            else:
                at += len(self.markers[role])
            text, at = until(self.end, at)
            turns.append((role, text))
        return turns


def format_chats(
    turns: DataFrame,
    template: Template | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Write every turn of every conversation by ``template``; one row per segment of text.

    Returned are ``conv_id``, ``place`` (the turn's number in its conversation, from 0), ``segment`` (number
    in the turn), ``text``, ``loss`` (whether the model learns to write it) and ``in_order``
    (whether the template's moves allow the turn there). A conversation's segments by place and
    number, joined without anything between, are its formatted text; rows come in this order.

    Turns are ordered by ``turn_col``, null first, then by role and text, so repeated rows are
    repeated turns. Null texts are empty; a null role is written as a role without a name and is
    never in order. Turns out of order are written too. Rows with a null ``conv_id`` form one
    conversation. Other columns are not read.

    The state runs from turn to turn, so one task walks a conversation, but it holds no more than a
    few megabytes of it. Sorting before that spills to disk.
    """
    template = template or Template()
    kind = turns.schema[conv_col].dataType.simpleString()
    names = ["conv_id", "place", "segment", "text", "loss", "in_order"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, place, state = object(), 0, START
        rows, size = [], 0
        for batch in batches:
            ids = batch.column(0)

            def out(ids: pa.Array = ids) -> pa.RecordBatch:
                at, *columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_())
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                return pa.RecordBatch.from_arrays([ids.take(pa.array(at)), *arrays], names=names)

            for i, (own, role, text) in enumerate(zip(*(batch.column(k).to_pylist() for k in (0, 1, 2)), strict=True)):
                if own != conv:
                    conv, place, state = own, 0, START
                after = template.moves.get(state, {}).get(role)
                opening, written, end = template.turn(role, text)
                learnt = role in template.learnt
                parts = [(opening, False), (written, True), (end, False)] if learnt else [(opening + written + end, False)]
                rows += [(i, place, k, part, loss, after is not None) for k, (part, loss) in enumerate(parts)]
                place, state, size = place + 1, after or state, size + len(written)
                if size > BATCH_CHARS:
                    yield out()
                    rows, size = [], 0
            if rows:
                yield out()
                rows, size = [], 0

    ordered = (
        turns.select(
            F.col(conv_col).alias("conv_id"),
            F.col(role_col).cast("string").alias("role"),
            F.col(text_col).cast("string").alias("text"),
            F.col(turn_col).alias("turn"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(run, f"conv_id {kind}, place long, segment int, text string, loss boolean, in_order boolean")
