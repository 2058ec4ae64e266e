"""Secrets in documents: known formats and strings of high local entropy."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known formats in the order in which spans with the same start are listed: name, pattern,
# the group whose length counts, and the least length of it.
FORMATS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)

# Strings that may be keys whatever stands around them.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# Characters in the sliding window, and the entropy in bits that some window of a string
# must reach, by the characters that the whole string is made of. The first class that matches
# counts, and the last one takes every string. Names in program code reach 3.8 bits, and words
# joined by dashes or slashes 3.9.
WINDOW = 20
CLASSES = (
    (r"^(?=.*[0-9])([0-9a-f]+|[0-9A-F]+)$", 3.0),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.7),
    (r"^(?=.*[0-9])[0-9a-z]+$", 3.5),
    (r"^(?=.*[0-9])[0-9A-Z]+$", 3.4),
    (r"^[A-Za-z]+$", 3.9),
    (r"", 4.0),
)
# Strings that look random but are no secrets: placeholders, counting sequences and UUIDs.
ALLOWED = (
    r"(?i)example|placeholder|changeme|0123456789|abcdefghij",
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
)


# Matches whose places are summed up together; the array of a text with very many is copied that much less often.
BLOCK = 256

# Characters that are counted each on its own; all others count as one.
ALPHABET = "".join(map(chr, range(33, 127)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern`` from left to right as an array of structs.

    Each has ``start`` and ``end`` in characters, ``kind`` and ``value``, the text of
    ``group``. The texts between matches, which splitting gives, tell where each one lies:
    their lengths are summed up in blocks of matches, then those of the blocks.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.coalesce(F.length(step["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), step["value"].alias("value"))
        spans = F.when(step["hit"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.alias("spans"))

    def blocks(steps: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))
        begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.transform(numbers, lambda b: F.aggregate(F.slice(steps, b * BLOCK + 1, BLOCK), begin, place))

    def joined(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, b: F.concat(ends, F.array(F.element_at(ends, -1) + b["at"])))

        def moved(by: Column, span: Column) -> Column:
            return F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["kind"].alias("kind"), span["value"].alias("value"))

        return _let(ends, lambda ends: F.flatten(F.transform(blocks, lambda b, i: F.transform(b["spans"], lambda s: moved(F.get(ends, i), s)))))

    return F.when(text.rlike(pattern), _let(_let(steps, blocks), joined)).otherwise(none)


def window_entropy(text: Column) -> Column:
    """Highest Shannon entropy in bits of any ``WINDOW`` characters in a row; 0 for shorter texts.

    Entropy is log2(w) - sum(c log2 c) / w over the counts c of the characters in a
    window of w. Counts and sum are carried along: a character that leaves or enters changes
    its own count and the term of that. The counts are the letters of a string, "A" for none.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)))

    def change(state: Column, char: Column, by: int) -> tuple[Column, Column]:
        """Counts and sum after one more or one less of a character."""
        slot = F.position(char, F.lit(ALPHABET)) + 1
        code = F.ascii(F.substr(state["counts"], slot, F.lit(1)))
        counts = F.overlay(state["counts"], F.char(code + by), slot)
        return counts, state["sum"] + F.element_at(terms, code - 64 + by) - F.element_at(terms, code - 64)

    def leave(state: Column) -> Column:
        counts, total = change(state, F.substr(text, state["at"] - WINDOW + 1, F.lit(1)), -1)
        return F.when(
            state["at"] >= WINDOW, F.struct(state["at"].alias("at"), counts.alias("counts"), total.alias("sum"), state["best"].alias("best"))
        ).otherwise(state)

    def enter(state: Column, char: Column) -> Column:
        counts, total = change(state, char, 1)
        entropy = F.lit(math.log2(WINDOW)) - total / WINDOW
        best = F.when(state["at"] >= WINDOW - 1, F.greatest(state["best"], entropy)).otherwise(state["best"])
        return F.struct((state["at"] + 1).alias("at"), counts.alias("counts"), total.alias("sum"), best.alias("best"))

    start = F.struct(F.lit(0).alias("at"), F.lit("A" * (len(ALPHABET) + 1)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    # Each character takes two steps, first the one that leaves the window, then the one that enters.
    chars = F.flatten(F.transform(F.split(text, ""), lambda c: F.array(F.lit(""), c)))
    return F.aggregate(
        chars, start, lambda state, c: F.when(c == "", leave(state)).otherwise(enter(state, c)), lambda state: state["best"]
    )


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: tuple[str, ...] = ALLOWED
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``found``, the spans that may hold secrets.

    ``found`` is an array of ``start``, ``end`` (in characters, exclusive), ``kind`` and ``value``:
    the known formats, then strings of kind ``entropy`` in which a sliding window is too
    even for text of its character class. Strings that match a pattern of ``allowed`` are
    no entropy spans. Null and empty texts have no spans; null ids stay null; repeated rows are
    scanned each on their own. Only the two named columns are read.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )

    def known(kind: str, pattern: str, group: int, least: int) -> Column:
        return F.filter(find_spans(F.col("text"), kind, pattern, group), lambda s: F.length(s["value"]) >= least)

    def random(span: Column) -> Column:
        value = span["value"]
        least = F.coalesce(*(F.when(value.rlike(chars), F.lit(bits)) for chars, bits in CLASSES))
        even = window_entropy(value) >= least
        for pattern in allowed:
            even = ~value.rlike(pattern) & even
        return even

    entropy = F.filter(find_spans(F.col("text"), "entropy", CANDIDATE), random)
    return rows.select("doc_id", F.concat(*(known(*f) for f in FORMATS), entropy).alias("found"))


def span_list(found: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, by start and then in the order of ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    keys = F.transform(
        F.filter(found, lambda s: F.array_contains(order, s["kind"])),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return F.array_join(F.transform(F.array_sort(keys), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
