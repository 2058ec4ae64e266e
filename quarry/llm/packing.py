"""Packing of tokenized documents into training sequences of several context sizes."""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import text_slices

# Context sizes, longest first.
TIERS = (1024, 512, 256)
# Tokens of one step group: as many sequences of one context size as give this sum.
STEP_TOKENS = 16_384
# Id that closes each document.
END_ID = 0

# How the public byte-level vocabulary cuts text before merging bytes, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

ID_BYTES = 4


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes; the special token's text gets its own id."""

    def __init__(self, ranks_file: str) -> None:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {SPECIAL: len(ranks)}
        self.model = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return self.model.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@dataclass
class Piece:
    """Consecutive ids of one document: its row, where the piece starts and the document's length."""

    row: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` ids and the rest."""
        at = n * ID_BYTES
        return Piece(self.row, self.start, self.ids[:at], self.doc_tokens), Piece(
            self.row, self.start + n, self.ids[at:], self.doc_tokens
        )


@dataclass
class Packer:
    """Packs pieces into full windows; keeps what doesn't fill one for the pieces to come."""

    tiers: tuple[int, ...] = TIERS
    waiting: dict[int, list[Piece]] = field(default_factory=lambda: defaultdict(list))
    lengths: int = 0  # bit n is set while pieces of n tokens wait
    tokens: int = 0

    def add(self, piece: Piece) -> None:
        if len(piece):
            self.waiting[len(piece)].append(piece)
            self.lengths |= 1 << len(piece)
            self.tokens += len(piece)

    def _take(self, n: int) -> Piece:
        piece = self.waiting[n].pop()
        if not self.waiting[n]:
            self.lengths &= ~(1 << n)
        self.tokens -= n
        return piece

    def _longest(self, most: int) -> int:
        return (self.lengths & ((2 << most) - 1)).bit_length() - 1

    def windows(self, row: object, ids: bytes) -> Iterator[tuple[int, list[Piece]]]:
        """Full longest windows of one document; its rest waits in the tier of its length."""
        rest, n = Piece(row, 0, ids, len(ids) // ID_BYTES), self.tiers[0]
        while len(rest) >= n:
            window, rest = rest.cut(n)
            yield n, [window]
        self.add(rest)

    def packed(self) -> Iterator[tuple[int, list[Piece]]]:
        """Windows that can be filled now, tier by tier from the longest.

        A piece of the tier opens a window. The longest pieces that fit fill it,
        which for long windows come from the shorter tiers; a last gap takes the
        start of the shortest piece that is longer than the gap.
        """
        for size, next_size in zip(self.tiers, [*self.tiers[1:], 0], strict=True):
            while self.tokens >= size and (n := self._longest(size)) > next_size:
                window, gap = [self._take(n)], size - n
                while gap:
                    if (n := self._longest(gap)) > 0:
                        window.append(self._take(n))
                    else:
                        above = self.lengths >> (gap + 1)
                        n = gap + (above & -above).bit_length()
                        head, rest = self._take(n).cut(gap)
                        window.append(head)
                        self.add(rest)
                    gap -= len(window[-1])
                yield size, window

    def last(self) -> Iterator[tuple[int, list[Piece]]]:
        """What is left: less than the longest window, padded to it."""
        if left := [piece for n in sorted(self.waiting) for piece in self.waiting[n]]:
            yield self.tiers[0], left


def pack(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tiers: tuple[int, ...] = TIERS,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize every row of ``docs`` and pack the ids into sequences; one row per piece.

    A document is cut into windows of the longest tier; the rest is routed to the
    tier of its length. Each tier is packed into full windows, gaps of long ones
    being filled from shorter tiers. Only the last sequence of each task can have
    padding. ``step_group`` numbers groups of sequences of one context size with
    equal token sums, the unit of a balanced training step.

    Returned per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens`` (with the closing id), ``sequence_id``, ``offset`` in the
    sequence, ``context`` and ``step_group``; with ``keep_ids`` also ``input_ids``.

    Null and empty texts consist of the closing id; null ids stay null; repeated
    rows are packed each on their own. Packing needs no shuffle: each task packs
    the documents it reads, holding a few megabytes of ids at a time.
    ``ranks_file`` must be readable where the tasks run.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long, context int, step_group long" + ", input_ids array<int>" * keep_ids
    )
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(ranks_file), Packer(tiers)
        base = TaskContext.get().partitionId() << 40
        sequences, per_tier = 0, dict.fromkeys(tiers, 0)

        def rows(windows: Iterator[tuple[int, list[Piece]]], id_type: pa.DataType) -> pa.RecordBatch:
            nonlocal sequences
            out = []
            for size, window in windows:
                group = (per_tier[size] // max(1, STEP_TOKENS // size)) * len(tiers) + tiers.index(size)
                per_tier[size] += 1
                offset = 0
                for p in window:
                    place = (base + sequences, offset, size, base + group)
                    out.append((p.row, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, *place, *[p.ids] * keep_ids))
                    offset += len(p)
                sequences += 1
            columns = list(zip(*out, strict=True)) or [()] * (9 + keep_ids)
            types = [id_type, *[pa.int64()] * 6, pa.int32(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=False)]
            if keep_ids:
                at = np.concatenate([[0], np.cumsum([len(x) // ID_BYTES for x in columns[9]])]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(at), pa.array(np.frombuffer(b"".join(columns[9]), "<i4"))))
            return pa.RecordBatch.from_arrays(arrays, names=[part.split()[0] for part in schema.split(", ")])

        id_type = None
        for batch in text_slices(batches):
            id_type = batch.column(0).type
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            full = (w for row, text in zip(ids, texts, strict=True) for w in packer.windows(row, encoder.encode(text or "") + end))
            yield rows(full, id_type)
            yield rows(packer.packed(), id_type)
        if id_type is not None:
            yield rows(packer.last(), id_type)

    rows_in = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows_in.mapInArrow(run, schema)
