"""Token counts of documents under a unigram model, shared over a trie of words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import text_bytes, text_slices

# Marks the start of a word in the vocabulary.
WORD_START = "▁"
# Log probability of one byte of a character that no piece holds; below that of every piece.
BYTE_SCORE = -25.0
# Words whose counts a task keeps for later documents; bounds its memory.
MAX_WORDS = 500_000
# Bytes of text whose distinct words share one trie.
TRIE_BYTES = 8 << 20


def read_pieces(model_file: str) -> dict[str, float]:
    """Text pieces of a sentencepiece vocabulary with their unigram log probabilities.

    The vocabulary is ordered by how early a piece was learnt, which follows its
    frequency, so the piece of rank r gets a probability in proportion to 1 / r.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    pieces = [model.id_to_piece(i) for i in ids if not any(test(i) for test in special)]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(r) - total for r, p in enumerate(pieces, 1)}


def ends_trie(pieces: dict[str, float]) -> dict:
    """Trie over the reversed pieces; the empty key of a node holds the score of the piece that ends there."""
    root: dict = {}
    for piece, score in pieces.items():
        node = root
        for char in reversed(piece):
            node = node.setdefault(char, {})
        node[""] = score
    return root


def trie_counts(words: Iterable[str], ends: dict) -> dict[str, int]:
    """Number of tokens of each distinct word in the likeliest way to cut it into pieces.

    Words in sorted order are a depth-first walk of their trie, so ``forward``
    holds, for each node on the way to the current word, the best score of that
    prefix and its tokens. A prefix that several words share is worked out once.
    Characters outside the vocabulary cost one token for each of their bytes.
    """
    counts, before = {}, ""
    forward = [(0.0, 0)]
    for word in sorted(words):
        shared = len(commonprefix((before, word)))
        del forward[shared + 1 :]
        for i in range(shared, len(word)):
            width = len(word[i].encode("utf-8", "replace"))
            best, tokens = forward[i][0] + width * BYTE_SCORE, forward[i][1] + width
            node = ends
            for begin in range(i, -1, -1):
                node = node.get(word[begin])
                if node is None:
                    break
                if "" in node:
                    score, n = forward[begin]
                    score += node[""]
                    if score > best:
                        best, tokens = score, n + 1
            forward.append((best, tokens))
        counts[word] = forward[-1][1]
        before = word
    return counts


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for each row of ``docs``.

    Words are runs between ASCII white space, each with the mark for a word's
    start; every line feed is a token of its own. Null and empty texts have no
    tokens, repeated rows are counted each on their own, and only the two named
    columns are read. ``model_file`` must be readable where the tasks run.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = ends_trie(read_pieces(model_file))
        counts: dict[bytes, int] = {}
        for batch in text_slices(batches, size=TRIE_BYTES):
            data, at = text_bytes(batch.column(1))
            raw, n_words, n_tokens = data.tobytes(), [], []
            if len(counts) > MAX_WORDS:
                counts.clear()
            split = [raw[a:b].split() for a, b in zip(at[:-1], at[1:], strict=True)]
            new = {WORD_START + word.decode("utf-8", "replace"): word for word in set().union(*split) - counts.keys()}
            counts.update((new[word], n) for word, n in trie_counts(new, ends).items())
            for a, b, words in zip(at[:-1], at[1:], split, strict=True):
                n_words.append(len(words))
                n_tokens.append(sum(map(counts.__getitem__, words)) + raw.count(b"\n", a, b))
            columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
