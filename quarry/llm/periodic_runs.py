"""Periodic runs of words: stretches that repeat one after another, found through a run-length grammar."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, mix, split_words, text_slices

# Shortest run that counts, in words.
MIN_WORDS = 12
# Places of the grid that are looked at together; bounds a task's memory.
GRID_CHUNK = 1 << 20


@dataclass
class Level:
    """A sequence of symbols and how they are grouped into the symbols of the next level.

    ``parent`` is each symbol's group, ``first`` whether it opens that group, ``start`` where
    each group begins, and ``left`` the symbols from one to the end of its block of equal
    ones; it is None on a level that groups pairs.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    start: np.ndarray
    left: np.ndarray | None

    @classmethod
    def of(cls, symbols: np.ndarray, start: np.ndarray, blocks: bool) -> Level:
        first = np.zeros(len(symbols), dtype=bool)
        first[start] = True
        parent = np.cumsum(first) - 1
        left = np.append(start[1:], len(symbols))[parent] - np.arange(len(symbols)) if blocks else None
        return cls(symbols, parent, first, start, left)

    def backwards(self) -> Level:
        """The same level read from its end."""
        ends = np.append(self.start[1:], len(self.symbols))
        return Level.of(self.symbols[::-1], len(self.symbols) - ends[::-1], self.left is not None)


def _name(rules: np.ndarray, named: int) -> tuple[np.ndarray, int]:
    """New symbols for right-hand sides, equal ones for equal sides, and how many symbols there are then."""
    found, symbols = np.unique(rules, return_inverse=True)
    return symbols + named, named + len(found)


def grammar(symbols: np.ndarray) -> list[Level]:
    """Compress a sequence until the stretches between its marks are single symbols.

    Negative symbols are marks that never join a group. Blocks of equal symbols become
    one, then pairs whose first symbol falls on one side of a random partition and whose
    second on the other. Where a group ends depends on the two symbols around that place only,
    so equal stretches are grouped alike but for their edges.
    """
    levels: list[Level] = []
    named = int(symbols.max(initial=0)) + 1
    turn = 0
    while (joined := (symbols[1:] >= 0) & (symbols[:-1] >= 0)).any():
        same = symbols[1:] == symbols[:-1]
        if same.any():
            start = np.flatnonzero(np.append(True, ~same))
            size = np.diff(start, append=len(symbols))
            levels.append(Level.of(symbols, start, blocks=True))
            symbols = symbols[start]
            many = size > 1
            symbols[many], named = _name(symbols[many] * (int(size.max()) + 1) + size[many], named)
            joined = (symbols[1:] >= 0) & (symbols[:-1] >= 0)
        turn += 1
        side = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(joined & side[:-1] & ~side[1:])
        if len(pair):
            alone = np.ones(len(symbols), dtype=bool)
            alone[pair + 1] = False
            levels.append(Level.of(symbols, np.flatnonzero(alone), blocks=False))
            symbols = symbols.copy()
            symbols[pair], named = _name(symbols[pair] * named + symbols[pair + 1], named)
            symbols = symbols[alone]
    return levels


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols of the lowest level agree from each ``a`` and ``b`` on.

    Both places climb as long as they open groups, after at most one step to the next group,
    and come down again at the first difference. Every stretch must end at a mark.
    """
    begin, who, stops = a, np.arange(len(a)), []
    for level in levels:
        inside = np.flatnonzero(~(level.first[a] & level.first[b]))
        equal = inside[level.symbols[a[inside]] == level.symbols[b[inside]]]
        step = 1 if level.left is None else np.minimum(level.left[a[equal]], level.left[b[equal]])
        a, b = a.copy(), b.copy()
        a[equal] += step
        b[equal] += step
        up = level.first[a] & level.first[b]
        stops.append((who[~up], a[~up], b[~up]))
        who, a, b = who[up], level.parent[a[up]], level.parent[b[up]]
    for level, (stopped, at, other) in zip(reversed(levels), reversed(stops), strict=True):
        a, b = level.start[a], level.start[b]
        equal = np.flatnonzero(level.symbols[a] == level.symbols[b])
        step = 1 if level.left is None else np.minimum(level.left[a[equal]], level.left[b[equal]])
        a[equal] += step
        b[equal] += step
        who, a, b = np.concatenate([who, stopped]), np.concatenate([a, at]), np.concatenate([b, other])
    found = np.empty(len(begin), dtype=np.int64)
    found[who] = a
    return found - begin


def _grid(first: np.ndarray, sizes: np.ndarray, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try: for each period a grid so narrow that every run covers one of its places."""
    periods = np.where(sizes >= min_words, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(min_words - period, period)
    count = (sizes[text] - period - 1) // step + 1
    total = np.cumsum(count)
    begin = 0
    while begin < len(text):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + GRID_CHUNK, side="right")))
        own = slice(begin, end)
        n = count[own]
        turn = np.arange(n.sum()) - np.repeat(total[own] - n - done, n)
        yield np.repeat(first[text[own]], n) + turn * np.repeat(step[own], n), np.repeat(period[own], n)
        begin = end


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all runs, in this order.

    ``first`` has the index of each text's first word and, at its end, the number of words. A run is a
    longest stretch of at least two periods and ``min_words`` in which words one period apart are equal.
    """
    sizes = np.diff(first)
    # Marks stand before each text and after the last one.
    opening = first[:-1] + np.arange(len(sizes)) + 1
    symbols = np.arange(-1, -len(words) - len(sizes) - 2, -1)
    symbols[np.arange(len(words)) + np.repeat(opening - first[:-1], sizes)] = np.unique(words, return_inverse=True)[1]
    last = len(symbols) - 1
    forwards: list[Level] = []
    backwards: list[Level] = []
    found = [np.zeros((3, 0), dtype=np.int64)]
    for place, period in _grid(opening, sizes, min_words):
        hit = symbols[place] == symbols[place + period]
        place, period = place[hit], period[hit]
        if len(place) and not forwards:
            forwards = grammar(symbols)
            backwards = [level.backwards() for level in forwards]
        after = common_extension(forwards, place, place + period)
        before = common_extension(backwards, last - place - period + 1, last - place + 1)
        length = before + after + period
        long = length >= np.maximum(min_words, 2 * period)
        found.append(np.stack([place - before, length, period])[:, long])
    # A stretch is found with multiples of its period too; the smallest one counts.
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((length, period, start))
    start, length, period = start[order], length[order], period[order]
    text = np.searchsorted(opening, start, side="right") - 1
    return text, start - opening[text], length, period


def _collapse(w: Words, dropped: np.ndarray) -> pa.Array:
    """The words of each text but the ``dropped`` ones, joined by one space."""
    kept = np.flatnonzero(~dropped)
    edge = np.zeros(len(w.data) + 1, dtype=np.int8)
    edge[w.start[kept]] += 1
    edge[w.end[kept]] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    # A kept word's next byte becomes its space, unless no kept word of the text follows.
    gap = w.end[kept[:-1]][w.doc[kept[1:]] == w.doc[kept[:-1]]]
    inside[gap] = True
    data = w.data.copy()
    data[gap] = ord(" ")
    at = np.concatenate([[0], np.cumsum(inside)])[w.text_at].astype(np.int32)
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data[inside]))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Find the periodic runs of words in every row of ``docs`` and write each repeated stretch once.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (an array of ``start``, ``length`` and
    ``period`` in words, by start and period) and ``collapsed``, the text's words joined by one space
    without those that any run holds after its first period. Words end at ASCII white space.

    Texts of a slice share one run-length grammar. Places on a grid for each period, one period
    apart, are compared in it, which gives the exact extent of a run in a few steps however long it is.

    Null and empty texts have no words, no runs and an empty ``collapsed``; null ids stay null; repeated
    rows are treated each on their own. Only the two named columns are read, and nothing is shuffled.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            w = split_words(batch.column(1))
            text, start, length, period = find_runs(w.hash, w.first, min_words)
            edge = np.zeros(len(w.hash) + 1, dtype=np.int64)
            np.add.at(edge, w.first[text] + start + period, 1)
            np.add.at(edge, w.first[text] + start + length, -1)
            own = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            at = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            columns = [pa.array(np.diff(w.first)), pa.ListArray.from_arrays(pa.array(at), own), _collapse(w, np.cumsum(edge[:-1]) > 0)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
