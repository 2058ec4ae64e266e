"""Quality rules for web text: length, symbols and repetition found by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import byte_set, mix, split_words, text_slices

# Shortest text that is kept, in words.
MIN_WORDS = 10
# Words of a repeated window, and the share of a text, in percent, that such windows may cover.
WINDOW_WORDS = 5
MAX_WINDOW_PERCENT = 20
# Repeated substrings are reported from this length on.
MIN_REPEAT_WORDS = 10
# Repeats of a whole passage count against a text from this length on; shares of it that all of
# them together and the longest one alone may have. Good texts do repeat a sentence of up to 13 words.
PASSAGE_WORDS = 25
MAX_PASSAGE_SHARE = 0.1
MAX_LONGEST_SHARE = 0.05

SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeat_share double, longest_repeat long"
)


def longest_matches(words: np.ndarray) -> np.ndarray:
    """For each position, the longest run of values from there on that also starts elsewhere.

    ``words`` are 64-bit values of which at least the last occurs once. The suffix
    array comes from prefix doubling: ranks by the first 1, 2, 4, ... values, where
    only suffixes that still tie are sorted again. The kept ranks then give the
    common prefix of suffixes that are neighbours in the array.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.ones(n, dtype=bool)
    new[1:] = words[order][1:] != words[order][:-1]
    starts = np.flatnonzero(new)
    group = np.repeat(starts, np.diff(np.append(starts, n)))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = group
    ranks = [rank]
    tied = order[np.repeat(np.diff(np.append(starts, n)) > 1, np.diff(np.append(starts, n)))]
    step = 1
    while len(tied):
        key = rank[tied] * n + rank[tied + step]
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        old = rank[tied]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(tied)))
        # A tie's new rank is its old one plus its place among those that shared it.
        fresh = np.ones(len(tied), dtype=bool)
        fresh[1:] = old[1:] != old[:-1]
        began = np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))
        rank = rank.copy()
        rank[tied] = np.repeat((old + np.arange(len(tied)) - began)[starts], sizes)
        ranks.append(rank)
        tied = tied[np.repeat(sizes > 1, sizes)]
        step *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    above, below = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(ranks[0][above] == ranks[0][below])
    a, b = above[near].copy(), below[near].copy()
    shared = np.zeros(len(near), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        jump = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        a += jump
        b += jump
        shared += jump
    longest = np.zeros(n, dtype=np.int64)
    np.maximum.at(longest, above[near], shared)
    np.maximum.at(longest, below[near], shared)
    return longest


def _covered(longest: np.ndarray, least: int, span: int | None = None) -> np.ndarray:
    """Positions inside some repeat of at least ``least`` words (only ``span`` words of each if given)."""
    begin = np.flatnonzero(longest >= least)
    edges = np.bincount(begin, minlength=len(longest) + 1)
    edges = edges - np.bincount(begin + (span or longest[begin]), minlength=len(longest) + 1)
    return np.cumsum(edges)[:-1] > 0


def _dup_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        w = split_words(batch.column(1))
        n_docs, n_words = len(w.first) - 1, np.diff(w.first)
        # One closing value after each text keeps repeats inside it, as does mixing in its number.
        at = np.arange(len(w.hash)) + w.doc
        words = np.empty(len(w.hash) + n_docs + 1, dtype=np.uint64)
        salt = mix(np.arange(1, n_docs + 2, dtype=np.uint64))
        words[at] = mix(w.hash + salt[w.doc])
        words[w.first[1:] + np.arange(n_docs)] = mix(salt[:-1])
        words[-1] = mix(salt[-1:])[0]
        longest = longest_matches(words)
        bounds = w.first + np.arange(n_docs + 1)

        def total(flags: np.ndarray) -> np.ndarray:
            run = np.concatenate([[0], np.cumsum(flags)])
            return run[bounds[1:]] - run[bounds[:-1]]

        repeated = total(_covered(longest, WINDOW_WORDS, WINDOW_WORDS))
        share = total(_covered(longest, MIN_REPEAT_WORDS)) / np.maximum(n_words, 1)
        most = np.maximum.reduceat(longest, bounds[:-1]) if n_docs else n_words
        inside = np.zeros(len(w.data) + 1, dtype=np.int8)
        inside[w.start] += 1
        np.subtract.at(inside, w.end, 1)
        chars = w.per_text((np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((w.data & 0xC0) != 0x80))
        raw = w.data.tobytes()
        lines = [_dup_lines(raw[a:b]) for a, b in zip(w.text_at[:-1], w.text_at[1:], strict=True)]
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_WINDOW_PERCENT * n_words)
        passages = total(_covered(longest, PASSAGE_WORDS))
        too_long = (most >= PASSAGE_WORDS) & (most > MAX_LONGEST_SHARE * n_words)
        kept = ~failed & (passages <= MAX_PASSAGE_SHARE * n_words) & ~too_long
        found = [n_words, chars, w.per_text(SYMBOLS[w.data]), lines, repeated, failed, kept, share, most]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64(), pa.int64()]
        own = [batch.column(i) for i in range(batch.num_columns - 1)]
        names = [*batch.schema.names[:-1], *(part.split()[0] for part in SCHEMA.split(", "))]
        yield pa.RecordBatch.from_arrays([*own, *map(pa.array, found, kinds)], names=names)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, word statistics and whether it should be kept.

    A text fails on fewer than ten words, on repeated five-word windows over more
    than a fifth of its words, on repeated passages of 25 words or more that
    cover more than 10 % of it, or on a single such repeat longer than 5 % of it.
    ``repeat_share`` is the share that repeats of ten words or more cover.
    Null and empty texts have no words and are not kept; null ids stay null and
    repeated rows are measured each on its own. Only the two named columns are read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_measure, f"doc_id {kind}, {SCHEMA}")
