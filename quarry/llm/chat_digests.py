"""Digests of formatted conversations, read back from their segments."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.chats import Template


class _Digest:
    """What is known of one conversation so far."""

    def __init__(self, conv: object) -> None:
        self.conv, self.n_turns, self.loss_chars, self.formatted_chars = conv, 0, 0, 0
        self.turns, self.loss, self.written = hashlib.sha256(), hashlib.sha256(), []

    def add(self, template: Template, text: str, loss: bool) -> None:
        self.formatted_chars += len(text)
        self.written.append(text)
        if loss:
            plain = template.unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode("utf-8", "replace"))

    def close_turn(self, template: Template) -> None:
        for role, text in template.read("".join(self.written)):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
        self.written = []

    def row(self) -> tuple:
        return (self.conv, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars)


def digest_chats(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation, from the segments of ``format_chats`` in the order it returns them.

    ``turns_sha256`` is the digest of each turn's role and text, both followed by a line feed, as read
    back from the formatted text; ``loss_sha256`` that of all text under the loss. One turn is held
    at a time.
    """
    template = template or Template()
    kind = formatted.schema["conv_id"].dataType
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, last = None, None
        for batch in batches:
            done = []
            for conv, place, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is not None and (conv, place) != last:
                    now.close_turn(template)
                if now is None or conv != now.conv:
                    done += [now.row()] if now else []
                    now = _Digest(conv)
                now.add(template, text, loss)
                last = conv, place
            if done:
                yield table(done, batch.schema.types[0])
            first = batch.schema.types[0]
        if now:
            now.close_turn(template)
            yield table([now.row()], first)

    def table(rows: list[tuple], first: pa.DataType) -> pa.RecordBatch:
        types = (first, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return formatted.select("conv_id", "place", "text", "loss").mapInArrow(
        run, f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
