"""Toxicity scores for texts whose words may be disguised."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import text_bytes, text_slices

# Characters of the language model: a word boundary, a-z and the letters of Latin-1; all others are one class.
LETTERS = " abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
OTHER = len(LETTERS)
N_CHARS = OTHER + 1

# Letters that digits and symbols stand for.
LEET = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
# Log probabilities of the channel: writing a sign for a letter, repeating a letter, putting a
# separator between letters, and a sign that stands for no letter.
SIGN, REPEAT, SPACED, DROPPED = -1.0, -0.5, -0.5, -6.0

# Labelled documents that the classifier learns from, at most; smallest number of toxic ones
# that a clue must occur in, and how much likelier it must make a toxic text.
TRAINING_ROWS = 20_000
MIN_TOXIC_DOCS = 8
MIN_ODDS = 8.0
# Distinct words whose clues a task keeps; bounds its memory.
MAX_WORDS = 400_000

_EDGES = re.compile(r"^(\W)\1+|^[\"'(\[<]+|(\W)\2+$|[.,;:?!)\]>\"']+$")
# A word of letters without a doubled one has only one reading.
_SEVERAL_READINGS = re.compile(r"[\W\d_]|(.)\1")
_LETTER = re.compile(r"[^\W\d_]")
_SPELLED = re.compile(r"(?<!\S)(?:\S[ .*_-]){3,}\S(?!\S)")


def char_classes(text: str) -> np.ndarray:
    """Class of each character in :data:`LETTERS`, capitals as small letters; white space is a boundary."""
    table = np.full(0x250, OTHER, dtype=np.int64)
    for i, char in enumerate(LETTERS):
        table[[ord(char), ord(char.upper()) if len(char.upper()) == 1 and ord(char.upper()) < 0x250 else ord(char)]] = i
    table[[9, 10, 11, 12, 13]] = 0
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    return table[np.minimum(codes, 0x24F)]


def character_model(texts: DataFrame) -> np.ndarray:
    """Log probability of each character after the two before it, from all rows of ``texts``.

    A character written more than twice in a row counts twice, so that stretched words teach nothing.
    Tasks sum up their counts first; at most one row per triple of classes reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_CHARS**3, dtype=np.int64)
        for batch in text_slices(batches, text=0):
            data, _ = text_bytes(batch.column(0))
            c = char_classes(data.tobytes().decode("utf-8", "replace"))
            c = c[np.concatenate([[True] * min(2, len(c)), (c[2:] != c[1:-1]) | (c[1:-1] != c[:-2])])]
            counts += np.bincount((c[:-2] * N_CHARS + c[1:-1]) * N_CHARS + c[2:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["chars", "n"])

    found = texts.mapInArrow(count, "chars long, n long").groupBy("chars").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(N_CHARS**3, 0.1)
    counts[found.column("chars").to_numpy()] += found.column("n").to_numpy()
    counts = counts.reshape(N_CHARS, N_CHARS, N_CHARS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Decoder:
    """Restores disguised words: the likeliest path through the lattice of what each character may stand for."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model.tolist()
        self.classes = {char: i for i, char in enumerate(LETTERS)}

    def _arcs(self, text: str, i: int) -> list[tuple[str, float]]:
        """What the character at ``i`` may stand for: a letter, a boundary or nothing."""
        char = text[i]
        if char.isalpha():
            again = i > 0 and text[i - 1] == char
            return [(char, 0.0), ("", REPEAT)] if again else [(char, 0.0)]
        if char in LEET:
            arcs = [(letter, SIGN) for letter in LEET[char]]
            # A sign that is repeated stands for one letter as well as for two.
            return [*arcs, ("", REPEAT if i > 0 and text[i - 1] == char else DROPPED)]
        return [("", SPACED), (" ", 0.0)]

    def decode(self, text: str) -> str:
        """The likeliest plain text, in small letters."""
        text = text.lower()
        # Of each state the best score and the letters written so far, as a chain from the last one back.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(OTHER, 0): (0.0, None)}
        for i in range(len(text) + 1):
            arcs = self._arcs(text, i) if i < len(text) else [(" ", 0.0)]
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, out) in paths.items():
                for char, cost in arcs:
                    c = self.classes.get(char, OTHER) if char else b
                    state = (b, c) if char else (a, b)
                    total = score + cost + (self.model[a][b][c] if char else 0.0)
                    if state not in after or total > after[state][0]:
                        after[state] = (total, (out, char) if char else out)
            paths = after
        out, letters = max(paths.values(), key=lambda path: path[0])[1], []
        while out:
            out, char = out
            letters.append(char)
        return "".join(reversed(letters)).strip()

    def words(self, word: str) -> list[str]:
        """The plain words that a word between white space stands for."""
        word = _EDGES.sub("", _EDGES.sub("", word)).lower()
        return self.decode(word).split() if _SEVERAL_READINGS.search(word) else [word]


class Clues(dict):
    """Clues of each word, worked out when first asked for: hashes of the restored word and its beginnings."""

    def __init__(self, decoder: Decoder, known: frozenset[int] | None = None) -> None:
        super().__init__()
        self.decoder, self.known = decoder, known

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = {
            zlib.crc32(part.encode("utf-8", "replace"))
            for plain in self.decoder.words(word)
            if len(plain) > 2
            for part in (plain, f"{plain[:4]}-", f"{plain[:5]}-")
        }
        self[word] = clues = tuple(found if self.known is None else found & self.known)
        return clues

    def of(self, text: str) -> set[int]:
        """Distinct clues of a whole text, with words that are spelled letter by letter."""
        if len(self) > MAX_WORDS:
            self.clear()
        found = set(chain.from_iterable(map(self.__getitem__, set(text.split()))))
        for spelled in filter(_LETTER.search, _SPELLED.findall(text)):
            for plain in self.decoder.decode(spelled).split():
                found.update(self[plain])
        return found


def _clue_counts(training: DataFrame, decoder: Decoder) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clues = Clues(decoder)
        for batch in text_slices(batches, size=16 << 20):
            toxic, clean = Counter(), Counter()
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                (toxic if label else clean).update(clues.of(text or ""))
            keys = list(toxic)  # others can't be clues to toxic texts
            columns = [pa.array(keys, pa.int64()), pa.array([toxic[k] for k in keys], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([0] * len(keys), pa.int64())], names=["clue", "toxic", "clean"])
            keys = [k for k, n in clean.items()]
            columns = [pa.array(keys, pa.int64()), pa.array([0] * len(keys), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([clean[k] for k in keys], pa.int64())], names=["clue", "toxic", "clean"])

    counted = training.mapInArrow(count, "clue long, toxic long, clean long")
    return counted.groupBy("clue").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _measures(clues: Clues, weights: dict[int, float], text: str) -> tuple[float, float, float]:
    """What the classifier sees of a text: sum of its clues' weights, their number and its length."""
    found = [weights[clue] for clue in clues.of(text)]
    return sum(found), float(len(found)), float(np.log1p(len(text)))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the last coefficient is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    A character model of the whole corpus restores words that are written with
    digits and symbols, stretched, broken up, or spelled letter by letter, whatever their length; it
    also decides whether a word is meant as it is written. Clues are restored words
    and their beginnings that are much likelier in toxic documents; a logistic regression
    weighs what a text has of them. Both learn from at most ``training_rows`` labelled
    documents. Documents whose id has a CRC-32 divisible by 5 are never among them
    and serve as held-out rows. Only texts enter a score.

    Null and empty texts get the score of a text without clues; rows with a null id are
    held out; without both kinds of labels every score is 0. Repeated rows get equal scores.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = (
        labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .where(~held_out & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    training = rows.join(F.broadcast(known), "doc_id").select("label", "text").distinct().persist()
    decoder = Decoder(character_model(rows.select("text")))

    counts = _clue_counts(training, decoder)
    sizes = {row["label"]: row["count"] for row in training.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    weight = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1)))
    clues = (
        counts.where(F.col("toxic") >= min(MIN_TOXIC_DOCS, max(1, n_toxic // 4)))
        .select("clue", weight.alias("weight"))
        .where(F.col("weight") >= float(np.log(MIN_ODDS)))
        .collect()
    )
    weights = {row["clue"]: row["weight"] for row in clues}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_clues = Clues(decoder, frozenset(weights))
        for batch in text_slices(batches):
            found = [_measures(known_clues, weights, text or "") for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), *(pa.array(c, pa.float64()) for c in zip(*found, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[0], "weight", "clues", "length"])

    seen = "weight double, clues double, length double"
    fitted = np.zeros(4)
    if n_toxic and n_clean:
        table = training.mapInArrow(measure, f"label int, {seen}").toArrow()
        fitted = _fit(np.column_stack([table.column(i).to_numpy() for i in (1, 2, 3)]), table.column(0).to_numpy())
    training.unpersist()

    kind = docs.schema[id_col].dataType.simpleString()
    scored = rows.mapInArrow(measure, f"doc_id {kind}, {seen}")
    a, b, c, constant = map(float, fitted)
    chance = 1 / (1 + F.exp(-(F.col("weight") * a + F.col("clues") * b + F.col("length") * c + constant)))
    score = chance if n_toxic and n_clean else F.lit(0.0)
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
