"""Licence statements in documents, found through a positional index of rare words."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, byte_set, split_words, text_slices

# Words are runs of digits, letters and bytes outside ASCII.
SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

# Phrases that name a licence wherever they occur, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording of licence notices: label, text and the phrase that must be there word by word.
TEMPLATES = (
    ("Apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("CC-BY-4.0", "licensed under creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("CC-BY-NC-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("CC-BY-SA-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("GPL-3.0", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("LGPL-3.0", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    ("MIT", "released under the mit license", "mit license"),
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    # The BSD licences open alike; the clause on endorsement, or its absence before the disclaimer, tells them apart.
    ("BSD-2-Clause", "in the documentation and or other materials provided with the distribution this software is provided by", "provided with the distribution this software is provided by"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "endorse or promote products derived from this software"),
    ("ISC", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is", "with or without fee is hereby granted the software is provided"),
    ("Zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "in no event will the authors be held liable"),
    ("Unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("Apache-2.0", "apache license version 2 0 january 2004", "apache license version 2 0"),
    ("MPL-2.0", "mozilla public license version 2 0", "mozilla public license version 2 0"),
    ("EPL-2.0", "eclipse public license v 2 0", "eclipse public license v 2 0"),
    ("BSL-1.0", "boost software license version 1 0", "boost software license version 1 0"),
    *(
        (label, text, text)
        for label, name, version in (
            ("GPL-2.0", "general", "2"),
            ("GPL-3.0", "general", "3"),
            ("LGPL-2.0", "library general", "2"),
            ("LGPL-2.1", "lesser general", "2 1"),
            ("LGPL-3.0", "lesser general", "3"),
            ("AGPL-3.0", "affero general", "3"),
        )
        # The title, and the header that programs carry.
        for text in (
            f"gnu {name} public license version {version}",
            f"gnu {name} public license as published by the free software foundation either version {version}",
        )
    ),
)

# Rarest words of each template that lead to it, share of them that must stand at the
# right distances, and share of all the template's words that a find must have there.
ANCHORS = 4
MIN_ANCHOR_SHARE = 0.5
MIN_SCORE = 0.6

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def _hashes(words: list[str]) -> np.ndarray:
    return split_words(pa.array([" ".join(words)]), SEPARATORS, lower=True).hash


def _vocabulary() -> list[str]:
    return sorted({word for text in [*PHRASES, *(t[1] for t in TEMPLATES)] for word in text.split()})


class _Codes:
    """Numbers the words of a slice: from 1 for licence words, 0 for all others."""

    def __init__(self) -> None:
        self.words = _vocabulary()
        hashes = _hashes(self.words)
        order = np.argsort(hashes)
        self.sorted, self.codes = hashes[order], order + 1
        self.of = {word: i + 1 for i, word in enumerate(self.words)}

    def __call__(self, w: Words) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.sorted, w.hash), len(self.sorted) - 1)
        return np.where(self.sorted[at] == w.hash, self.codes[at], 0)


def document_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word``, ``n_docs`` for each licence word that occurs, over all rows of ``docs``.

    At most one row per word of the templates comes out, summed up inside tasks first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        n_docs, total = np.zeros(len(codes.words) + 1, dtype=np.int64), 0
        for batch in text_slices(batches, text=0):
            w = split_words(batch.column(0), SEPARATORS, lower=True)
            own = codes(w)
            pairs = np.unique(w.doc[own > 0] * len(n_docs) + own[own > 0])
            n_docs += np.bincount(pairs % len(n_docs), minlength=len(n_docs))
            total += batch.num_rows
        n_docs[0] = total
        yield pa.RecordBatch.from_arrays([pa.array(["", *codes.words]), pa.array(n_docs)], names=["word", "n_docs"])

    rows = docs.select(F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, "word string, n_docs long").groupBy("word").agg(F.sum("n_docs").alias("n_docs"))


@dataclass
class _Template:
    label: str
    words: np.ndarray
    key: tuple[int, int]


class PositionalIndex:
    """Postings of the rarest words of each template: word to (template, position)."""

    def __init__(self, codes: _Codes, idf: dict[str, float]) -> None:
        self.templates, self.anchors = [], []
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, (label, text, key) in enumerate(TEMPLATES):
            words = text.split()
            begin = f" {text} ".index(f" {key} ")
            first = text[:begin].count(" ")
            self.templates.append(_Template(label, np.array([codes.of[x] for x in words]), (first, first + len(key.split()))))
            rare = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))[:ANCHORS]
            self.anchors.append(len(rare))
            for i in rare:
                self.postings[codes.of[words[i]]].append((number, i))

    def find(self, words: np.ndarray) -> dict[str, float]:
        """Best score of each label in a document of coded words."""
        votes: dict[tuple[int, int], int] = defaultdict(int)
        for at in np.flatnonzero(np.isin(words, list(self.postings))).tolist():
            for number, i in self.postings[int(words[at])]:
                votes[number, at - i] += 1
        found: dict[str, float] = {}
        for (number, begin), n in votes.items():
            template = self.templates[number]
            first, last = template.key
            if n < MIN_ANCHOR_SHARE * self.anchors[number] or begin + first < 0:
                continue
            if not np.array_equal(words[begin + first : begin + last], template.words[first:last]):
                continue
            there = words[max(begin, 0) : begin + len(template.words)]
            wanted = template.words[max(-begin, 0) :][: len(there)]
            score = float((there == wanted).sum() / len(template.words))
            if score >= MIN_SCORE:
                found[template.label] = max(score, found.get(template.label, 0.0))
        return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its words, named licences and recognised notices.

    ``n_base`` counts the places of the plain phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start (null without one).
    ``labels`` adds the notices found through the index; ``score`` is the best
    share of a notice's words found in place, half where only a phrase is named, else 0.
    Null and empty texts have no words; null ids stay null; repeated rows are scanned
    each on their own. Only the two named columns are read. How rare a licence word is,
    is counted over all rows first; that count has one row per word of the templates.
    """
    n_docs = {row["word"]: row["n_docs"] for row in document_frequencies(docs, text_col).collect()}
    total = n_docs.get("", 0)
    idf = {word: math.log((total + 1) / (n_docs.get(word, 0) + 1)) for word in _vocabulary()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        index = PositionalIndex(codes, idf)
        phrases = [([codes.of[word] for word in phrase.split()], label) for phrase, label in PHRASES.items()]
        for batch in text_slices(batches):
            w = split_words(batch.column(1), SEPARATORS, lower=True)
            own = codes(w)
            places = []
            for words, label in phrases:
                at = np.flatnonzero(own == words[0])
                at = at[at + len(words) <= w.first[w.doc[at] + 1]]
                for i, word in enumerate(words[1:], 1):
                    at = at[own[at + i] == word]
                places += [(int(w.doc[i]), int(i - w.first[w.doc[i]]), label) for i in at]
            starts, named = defaultdict(list), defaultdict(set)
            for doc, at, label in places:
                starts[doc].append(at)
                named[doc].add(label)
            notices = {}
            for doc in np.unique(w.doc[np.isin(own, list(index.postings))]).tolist():
                notices[doc] = index.find(own[w.first[doc] : w.first[doc + 1]])
            rows = range(batch.num_rows)
            columns = [
                np.diff(w.first),
                [len(starts.get(i, ())) for i in rows],
                [min(starts[i]) if i in starts else None for i in rows],
                [max(starts[i]) if i in starts else None for i in rows],
                [",".join(sorted(named.get(i, ()))) for i in rows],
                [",".join(sorted({*named.get(i, ()), *notices.get(i, ())})) for i in rows],
                [max([0.5 * (i in named), *notices.get(i, {}).values()]) for i in rows],
            ]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            names = ["doc_id", *(part.split()[0] for part in SCHEMA.split(", "))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"doc_id {kind}, {SCHEMA}")
